"""Fault injection that fails a job after its rows are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from wickline.sources.store import StoredTable


class Stopped(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def stopping_before(*commits: tuple[Path, int]) -> Iterator[None]:
    """Fail the commits given as (table path, version) pairs and let all others proceed."""
    original_commit = StoredTable._commit
    failing_commits = {(str(path), version) for path, version in commits}

    def commit_or_fail(table: StoredTable, *args) -> None:
        if (table.path, table.version + 1) in failing_commits:
            raise Stopped(table.path)
        original_commit(table, *args)

    with patch.object(StoredTable, "_commit", commit_or_fail):
        yield
