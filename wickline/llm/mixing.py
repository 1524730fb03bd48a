"""Sample a corpus to target token shares by iterative proportional fitting, in pure Spark SQL.

Documents are aggregated into cells, one per combination of levels (such as source, language and
topic). A cell's weight is the product of one factor per level, and a document is sampled with
probability min(1, weight). The fit (raking) rescales the factors of each margin in turn until the
expected token count of every level meets its target.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    create_map,
    expr,
    greatest,
    least,
    lit,
    nvl,
    replace,
    shiftrightunsigned,
    size,
    split,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wickline.llm.rows import unwrap_row, wrap_row
from wickline.operators.lookup import lookup_join
from wickline.session import BLOCK_ROWS_KEY, materialize, get_setting

UNKNOWN = "unknown"

_SWEEPS_PER_JOB = 6
# Cap the weights, since conflicting targets would drive them to zero or infinity.
_WEIGHT_LIMIT = 1e30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarginalTarget:
    """Target token shares for the levels of one column.

    Shares are proportional to `weights`, where a missing level has weight 0. Without `weights`,
    they are proportional to each level's token count raised to `exponent`: 1 preserves the
    distribution and 0 makes it uniform. If `within` names the column of an earlier margin, the
    shares apply within each level of that margin.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0
    within: str | None = None

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the target weight of a level, given its token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        pairs = [
            (lit(name), lit(float(weight))) for name, weight in self.weights.items()
        ]
        weight_map = create_map(*(value for pair in pairs for value in pair))
        return nvl(try_element_at(weight_map, level), lit(0.0))


def split_words(text: Column) -> Column:
    """Split text on spaces, tabs and line breaks. Null yields an empty array."""
    for separator in "\t\n\r":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(nvl(text, lit("")), " "), "")


def word_count(text: Column) -> Column:
    """Count the words from `split_words`, as a proxy for a tokenizer's token count."""
    return size(split_words(text)).cast("long")


def mix_to_targets(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    token_share: float = 0.5,
    tokens_col: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    most_sweeps: int = 60,
) -> DataFrame:
    """Add each document's sampling `probability` and a `selected` flag.

    The sample contains about `token_share` of the tokens in `tokens_col`, distributed according to
    `margins`. Sampling is without replacement: a level with too few tokens is taken in full, and
    the remaining budget is redistributed to the other levels. Raking converges when no margin's
    total error exceeds `tolerance` times the budget. If the targets are infeasible, it stops after
    `most_sweeps` iterations and logs a warning, with the last margin closest to its targets.

    The random draw depends only on `doc_id` and `seed`, so duplicate rows share one draw, as do
    rows with a null id. Null levels map to `unknown`, and null or negative token counts are treated
    as 0. A cell with no tokens, such as one with only empty texts, has probability 0. Empty input
    yields empty output. Existing `probability` and `selected` columns are overwritten, and all
    other columns pass through.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError("Mixing needs at least one margin and a token share in (0, 1]")
    levels = {}
    for i, margin in enumerate(margins):
        level = nvl(col(margin.column).cast("string"), lit(UNKNOWN))
        if margin.within:
            level = to_json(
                array(levels[f"level_{_parent_margin_index(margins, i)}"], level)
            )
        levels[f"level_{i}"] = level
    level_cols = [level.alias(name) for name, level in levels.items()]
    token_counts = docs.select(
        *level_cols, greatest(col(tokens_col), lit(0)).cast("double").alias("tokens")
    )
    cells = (
        token_counts.groupBy(*levels)
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0")
    )
    solver = _RakingSolver.of(materialize(cells), margins, token_share)
    probabilities = solver.probabilities(tolerance, most_sweeps)

    wrapped = wrap_row(docs, "doc_id", *level_cols)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    probability = nvl("probability", lit(0.0))
    joined = lookup_join(
        wrapped, probabilities, list(levels), "left", spread_by=["doc_id"]
    )
    return unwrap_row(
        joined, probability=probability, selected=uniform_draw < probability
    )


def _parent_margin_index(margins: Sequence[MarginalTarget], i: int) -> int:
    preceding_columns = [margin.column for margin in margins[:i]]
    if margins[i].within not in preceding_columns:
        raise ValueError(
            f"No margin on {margins[i].within} comes before that within it"
        )
    return preceding_columns.index(margins[i].within)


@dataclass(frozen=True)
class _RakingSolver:
    """Fits the cell weights. Small cell tables are raked in one partition to avoid shuffles."""

    cells: DataFrame
    margins: Sequence[MarginalTarget]
    budget: float
    is_small: bool

    @classmethod
    def of(
        cls, cells: DataFrame, margins: Sequence[MarginalTarget], token_share: float
    ) -> _RakingSolver:
        n_cells, total_tokens = cells.selectExpr(
            "count(*)", "nvl(sum(tokens), 0)"
        ).first()
        is_small = n_cells <= get_setting(cells.sparkSession, BLOCK_ROWS_KEY)
        weighted_cells = cells.withColumn("weight", lit(float(token_share)))
        return cls(weighted_cells, margins, token_share * total_tokens, is_small)

    def probabilities(self, tolerance: float, most_sweeps: int) -> DataFrame:
        cells = self._with_targets()
        for sweeps_done in range(0, most_sweeps, _SWEEPS_PER_JOB):
            for _ in range(min(_SWEEPS_PER_JOB, most_sweeps - sweeps_done)):
                cells = reduce(self._rescaled, range(len(self.margins)), cells)
            cells = self._kept(cells)
            if self._misplaced(cells) <= tolerance * self.budget:
                break
        else:
            log.warning(
                "The mix misses its targets by %.0f tokens", self._misplaced(cells)
            )
        level_cols = (f"level_{i}" for i in range(len(self.margins)))
        return cells.selectExpr(*level_cols, "least(weight, 1) as probability")

    def _with_targets(self) -> DataFrame:
        """Add `target_i` for each level: its scaled weight, capped at its available tokens."""
        cells = self.cells.coalesce(1) if self.is_small else self.cells
        for i, margin in enumerate(self.margins):
            cells = self._with_total(cells, i, "tokens", f"stock_{i}")
            target_weight = margin.weight(col(f"level_{i}"), col(f"stock_{i}"))
            cells = cells.withColumn(f"wish_{i}", target_weight)
        cells = self._kept(cells)

        # Each iteration redistributes the unused budget of exhausted levels to the other levels.
        scales, prev_scales = [0.0] * len(self.margins), None
        while scales != prev_scales:
            new_scales = cells.select(
                *(self._scale(*pair) for pair in enumerate(scales))
            ).first()
            prev_scales = scales
            scales = [
                new if (new or 0) > old * (1 + 1e-9) else old
                for new, old in zip(new_scales, prev_scales)
            ]
        cells = cells.withColumns(
            {
                f"target_{i}": least(col(f"stock_{i}"), col(f"wish_{i}") * scale)
                for i, scale in enumerate(scales)
            }
        )
        nested_indices = (i for i, margin in enumerate(self.margins) if margin.within)
        return reduce(self._with_nested_targets, nested_indices, cells)

    def _with_nested_targets(self, cells: DataFrame, i: int) -> DataFrame:
        """Split each parent level's target among its nested levels, capped at available tokens."""
        parent_index = _parent_margin_index(self.margins, i)
        is_exhausted = f"target_{i} >= stock_{i}"
        share = (
            f"nvl(try_divide(wish_{i}, wished), 0) * (target_{parent_index} - spent)"
        )
        target = expr(f"if({is_exhausted}, stock_{i}, least(stock_{i}, {share}))")
        cells = cells.withColumn(f"target_{i}", lit(0.0))
        n_exhausted = 0
        prev_n_exhausted = None
        while n_exhausted != prev_n_exhausted:
            active_weight = f"if({is_exhausted}, 0, wish_{i} * tokens / stock_{i})"
            cells = self._with_total(
                cells, parent_index, f"if({is_exhausted}, tokens, 0)", "spent"
            )
            cells = self._with_total(cells, parent_index, active_weight, "wished")
            cells = self._kept(
                cells.withColumn(f"target_{i}", target).drop("spent", "wished")
            )
            prev_n_exhausted = n_exhausted
            n_exhausted = cells.where(is_exhausted).count()
        return cells

    def _scale(self, i: int, scale: float) -> Column:
        target_weight = col(f"wish_{i}")
        level_tokens = col(f"stock_{i}")
        cell_tokens = col("tokens")
        is_exhausted = target_weight * scale >= level_tokens
        remaining_budget = self.budget - F.sum(
            when(is_exhausted, cell_tokens).otherwise(0)
        )
        return try_divide(
            remaining_budget,
            F.sum(when(~is_exhausted, target_weight * cell_tokens / level_tokens)),
        )

    def _rescaled(self, cells: DataFrame, i: int) -> DataFrame:
        factor = f"nvl(try_divide(target_{i}, expected_{i}), 0)"
        weight = expr(f"least(weight * {factor}, {_WEIGHT_LIMIT})")
        rescaled = (
            self._with_expected(cells, i)
            .withColumn("weight", weight)
            .drop(f"expected_{i}")
        )
        return rescaled if self.is_small else materialize(rescaled)

    def _misplaced(self, cells: DataFrame) -> float:
        """Return the worst margin's absolute error in tokens, summed over its levels."""
        margin_indices = range(len(self.margins))
        error_exprs = (
            f"sum(abs(expected_{i} - target_{i}) * tokens / stock_{i})"
            for i in margin_indices
        )
        errors = (
            reduce(self._with_expected, margin_indices, cells)
            .selectExpr(*error_exprs)
            .first()
        )
        return max(error or 0.0 for error in errors)

    def _with_expected(self, cells: DataFrame, i: int) -> DataFrame:
        return self._with_total(cells, i, "tokens * least(weight, 1)", f"expected_{i}")

    def _with_total(
        self, cells: DataFrame, i: int, value_expr: str, output_col: str
    ) -> DataFrame:
        level_col = f"level_{i}"
        total = F.sum(expr(value_expr))
        if self.is_small:
            return cells.withColumn(
                output_col, total.over(Window.partitionBy(level_col))
            )
        totals = cells.groupBy(level_col).agg(total.alias(output_col))
        level_cols = [f"level_{n}" for n in range(len(self.margins))]
        return lookup_join(cells, totals, [level_col], "inner", spread_by=level_cols)

    def _kept(self, cells: DataFrame) -> DataFrame:
        return materialize(cells).coalesce(1) if self.is_small else materialize(cells)
