"""Utilities for half-open ranges of offsets within a text."""

from __future__ import annotations

from collections.abc import Iterable

Range = tuple[int, int]


def merge_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged: list[Range] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def complement_ranges(ranges: Iterable[Range], length: int) -> list[Range]:
    """Return the gaps in [0, `length`) that no range covers, in sorted order."""
    boundaries = [
        0,
        *(offset for span in merge_ranges(ranges) for offset in span),
        length,
    ]
    return [
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if start < end
    ]
