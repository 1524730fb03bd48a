"""Rolling statistics over the last n rows of a series, using native Spark window functions.

Spark recomputes a sliding window frame for every row, so a 168-row standard deviation costs 168
steps per row. This module instead merges partial aggregates over a few shorter windows (tiles),
each fetched with a single `lag`: 168 rows are 7 tiles of 24, each of which is 6 tiles of 4, each of
which is 4 single rows. Tiles are reused across window lengths.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from typing import Literal

from pyspark.sql import DataFrame

from wickline.functions.values import quoted
from wickline.operators.timeline import Timeline

_TILE_LENGTHS = (1536, 192, 24, 4, 1)


@dataclass(frozen=True)
class RollingStat:
    """A statistic of `column` over the last `length` rows; null if any value is null or missing.

    `squares` is the sum of squared deviations from the mean. When formatted into SQL, an instance
    renders as a reference to the column added by `add_rolling_stats`.
    """

    statistic: Literal["mean", "squares", "min", "max"]
    column: str
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"A frame needs at least one row, not {self.length}")

    def __str__(self) -> str:
        return self.ending(0)

    def ending(self, offset: int) -> str:
        """Return SQL for this statistic as of `offset` rows before the current row."""
        if self.length > 1:
            return quoted(f"_{self.statistic}_{self.column}_{self.length}_{offset}")
        if self.statistic == "squares":
            return "0d"
        return f"double({quoted(f'_row_{self.column}_{offset}' if offset else self.column)})"

    @property
    def tile_lengths(self) -> list[int]:
        """The lengths of the tiles that cover the window, newest and longest first."""
        lengths, remaining = [], self.length
        for length in (length for length in _TILE_LENGTHS if length < self.length):
            count, remaining = divmod(remaining, length)
            lengths += [length] * count
        return lengths

    def tiles(self, statistic: str) -> list[tuple[RollingStat, int]]:
        """Return `statistic` for each tile, paired with the tile's lag offset."""
        lengths = self.tile_lengths
        tile_stats = [
            replace(self, statistic=statistic, length=length) for length in lengths
        ]
        return list(zip(tile_stats, accumulate(lengths, initial=0)))

    @property
    def parts(self) -> list[tuple[RollingStat, int]]:
        """All the `tiles` needed to compute this statistic."""
        means = self.tiles("mean") if self.statistic == "squares" else []
        return self.tiles(self.statistic) + means


def sample_stddev(sum_squares: RollingStat) -> str:
    """Return SQL for the sample standard deviation, given a `squares` statistic."""
    return (
        f"sqrt({sum_squares} / {sum_squares.length - 1})"
        if sum_squares.length > 1
        else "double(null)"
    )


def add_rolling_stats(
    df: DataFrame, timeline: Timeline, stats: Iterable[RollingStat]
) -> DataFrame:
    """Add one column per rolling statistic, using one window pass per tile length.

    The timeline must be unsplit or padded.
    """
    requested_stats = [stat for stat in dict.fromkeys(stats) if stat.length > 1]
    result_df, over_clause = df, timeline.over()
    for _, level_stats in groupby(
        _expand_with_tiles(requested_stats), key=lambda stat: stat.tile_lengths[0]
    ):
        lag_exprs, merge_exprs = {}, []
        for stat in level_stats:
            lag_exprs |= {
                _build_lag_sql(tile, offset, over_clause): None
                for tile, offset in stat.parts
                if offset
            }
            merge_exprs.append(f"{_merge(stat)} as {stat}")
        result_df = result_df.selectExpr("*", *lag_exprs).selectExpr(
            *map(quoted, result_df.columns), *merge_exprs
        )
    return result_df.selectExpr(*map(quoted, df.columns), *map(str, requested_stats))


def _expand_with_tiles(stats: list[RollingStat]) -> list[RollingStat]:
    """Return `stats` and all multi-row tiles they transitively depend on, shortest first."""
    expanded = list(stats)
    for stat in expanded:
        expanded += {
            tile: None
            for tile, _ in stat.parts
            if tile.length > 1 and tile not in expanded
        }
    return sorted(expanded, key=lambda stat: stat.length)


def _build_lag_sql(tile: RollingStat, offset: int, over_clause: str) -> str:
    if tile.length > 1:
        return f"lag({tile}, {offset}) {over_clause} as {tile.ending(offset)}"
    alias = quoted(f"_row_{tile.column}_{offset}")
    return f"lag({quoted(tile.column)}, {offset}) {over_clause} as {alias}"


def _merge(stat: RollingStat) -> str:
    """Return SQL that computes `stat` by merging its tiles (Chan, Golub and LeVeque, 1983).

    Means are centered on the newest tile's mean. This avoids catastrophic cancellation on large
    prices, and gives an exact mean and exactly zero variance for constant input.
    """
    tile_exprs = [tile.ending(offset) for tile, offset in stat.tiles(stat.statistic)]
    if stat.statistic in ("min", "max"):
        sql_func = "least" if stat.statistic == "min" else "greatest"
        return f"if({' + '.join(tile_exprs)} is null, null, {sql_func}({', '.join(tile_exprs)}))"
    (newest_mean, _), *older_means = stat.tiles("mean")
    deltas = [
        (tile.length, f"({tile.ending(offset)} - {newest_mean})")
        for tile, offset in older_means
    ]
    delta_sum = _weighted_sum(deltas)
    if stat.statistic == "mean":
        return f"{newest_mean} + {delta_sum} / {stat.length}"
    squared_delta_sum = _weighted_sum(
        [(n_rows, f"pow({delta}, 2)") for n_rows, delta in deltas]
    )
    within_tile_terms = [term for term in tile_exprs if term != "0d"]
    return " + ".join(
        [
            f"({squared_delta_sum} - pow({delta_sum}, 2) / {stat.length})",
            *within_tile_terms,
        ]
    )


def _weighted_sum(terms: list[tuple[int, str]]) -> str:
    groups = groupby(terms, key=lambda term: term[0])
    sums = [
        f"{weight} * ({' + '.join(sql for _, sql in group)})"
        for weight, group in groups
    ]
    return f"({' + '.join(sums)})"
