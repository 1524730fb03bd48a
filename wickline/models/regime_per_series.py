"""Fitting a separate regime model to every series.

A series whose packed rows are of a bounded size makes all its passes inside one task. Longer ones
make the same passes together, a few jobs each, with their blocks spread over the cluster and their
progress held in a DataFrame. A series gets the same model either way, up to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from wickline.models.baum_welch import BaumWelch, Progress
from wickline.models.markov import GaussianHmm
from wickline.models.regime_fitting import pack_blocks, unpack
from wickline.models.regime_model import HMM_SCHEMA, hmm_to_row
from wickline.operators.blockwise import (
    Block,
    get_block_timeline,
    extend_blocks,
    reduce_blocks,
)
from wickline.operators.cuts import BLOCK, IS_CUT
from wickline.operators.timeline import Timeline
from wickline.session import BLOCK_ROWS_KEY, materialize, get_setting, choose_task_count

_FIT_SCHEMA = f"{HMM_SCHEMA}, log_likelihood double, iterations int"
_STATE_SCHEMA = "progress binary, needs_edges boolean, done boolean"

# A packed row is only a few doubles, so a task holds this many times `blockRows` of them. It passes
# over that many in about the time that it takes to start the jobs of a spread pass.
_PACKED_BLOCKS = 32


def fit_regime_models(
    df: DataFrame,
    timeline: Timeline,
    inputs: Sequence[str],
    scalers: DataFrame,
    settings: BaumWelch = BaumWelch(),
) -> DataFrame:
    """Extend each row of the per-series `scalers` by that series' model and its log-likelihood.

    The scalar `inputs` of the rows that have them all form one sequence. State 1 has the highest
    mean of the first input and state 2 the lowest.
    """
    steps = _FitSteps(settings, len(inputs))
    packed = timeline.pinned(pack_blocks(df, timeline, inputs, scalers))
    series, fits = get_block_timeline(timeline), []
    if timeline.cuts:
        most_rows = _PACKED_BLOCKS * get_setting(df.sparkSession, BLOCK_ROWS_KEY)
        sizes = (
            packed.where(IS_CUT)
            .groupBy(*timeline.keys)
            .agg(F.sum("n_rows").alias("_rows"))
        )
        long = materialize(sizes.where(col("_rows") > most_rows))
        if n_rows := long.agg(F.sum("_rows")).first()[0]:
            sized = timeline.cuts.join(packed, long, timeline.keys, spread_by=[BLOCK])
            n_tasks = choose_task_count(df.sparkSession, n_rows, _PACKED_BLOCKS)
            fits.append(
                _fit_distributed(
                    sized.where("_rows is not null"), timeline, steps, n_tasks
                )
            )
            packed = sized.where("_rows is null").drop("_rows")
    fits.append(
        reduce_blocks(series.spread(packed), series, steps.fit_whole, _FIT_SCHEMA)
    )
    return scalers.join(reduce(DataFrame.unionByName, fits), list(timeline.keys))


def _fit_distributed(
    packed: DataFrame, timeline: Timeline, steps: _FitSteps, n_tasks: int
) -> DataFrame:
    """Make passes until every series is done. A finished series takes no part in later ones."""
    keys = list(timeline.block_keys)
    blocks = get_block_timeline(timeline)
    packed = packed.select(*keys, "observations").repartition(n_tasks, *keys).persist()

    def per_block(state: DataFrame, function: Callable[..., np.ndarray]) -> DataFrame:
        known = [name for name in ("progress", "edges") if name in state.columns]
        value = _make_rowwise_udf(function)(struct("observations", *known)).alias(
            "value"
        )
        return packed.join(state.hint("shuffle_hash"), keys).select(
            *keys, "progress", value
        )

    first = steps.state(steps.settings.begin(steps.n_inputs), 1)
    state = packed.select(
        *keys, *(lit(value).alias(name) for name, (value,) in first.items())
    )
    try:
        finished = [(state := materialize(state)).where("done")]
        while kinds := set(
            map(tuple, state.select("done", "needs_edges").distinct().collect())
        ):
            if (True, False) in kinds:
                finished.append(state.where("done"))
            if kinds == {(True, False)}:
                break
            state = state.where("not done")
            if (False, True) in kinds:
                transfers = per_block(state, steps.transfer)
                state = extend_blocks(
                    transfers, blocks, steps.link, "edges array<double>"
                )
            totals = per_block(state.drop("value"), steps.count)
            advanced = extend_blocks(
                totals, blocks, steps.advance, _STATE_SCHEMA, drop=["value"]
            )
            state = materialize(advanced)
    finally:
        packed.unpersist()
    return reduce_blocks(
        reduce(DataFrame.unionByName, finished), blocks, steps.finish, _FIT_SCHEMA
    )


def _make_rowwise_udf(function: Callable[..., np.ndarray]) -> Callable:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [function(**row.as_py()) for row in batch], pa.list_(pa.float64())
            )

    return arrow_udf(apply, "array<double>")


@dataclass(frozen=True)
class _FitSteps:
    """What the tasks do, with one packed block or with the per-block results of one series."""

    settings: BaumWelch
    n_inputs: int

    def fit_whole(self, packed: Block) -> dict[str, list]:
        """The whole fit of a series whose blocks are all at hand."""
        blocks = [
            unpack(block.as_buffer(), self.n_inputs)
            for block in packed.rows["observations"]
        ]
        return _build_fit_result(*self.settings.fit_blocks(blocks))

    def transfer(self, observations: bytes, progress: bytes) -> np.ndarray:
        """What the other blocks need to know about this one."""
        return self._progress(progress).asked.transfer(
            unpack(observations, self.n_inputs)
        )

    def link(self, blocks: Block) -> dict[str, list]:
        """The edges of all blocks of a series."""
        hmm = self._progress(blocks["progress"][0]).asked
        return {"edges": hmm.link(blocks.matrix("value"))[0].tolist()}

    def count(
        self, observations: bytes, progress: bytes, edges: list | None = None
    ) -> np.ndarray:
        """One block's share of a pass."""
        return self._progress(progress).statistics(
            unpack(observations, self.n_inputs), edges
        )

    def advance(self, blocks: Block) -> dict[str, list]:
        """A series' progress after a pass, once for each of its blocks."""
        progress = self._progress(blocks["progress"][0])
        totals = blocks.matrix("value").sum(axis=0)
        return self.state(self.settings.advance(progress, totals), blocks.rows.num_rows)

    def finish(self, blocks: Block) -> dict[str, list]:
        """The result of a cut series' fit."""
        progress = self._progress(blocks["progress"][0])
        return _build_fit_result(progress.asked, progress.history)

    def state(self, progress: Progress, n_blocks: int) -> dict[str, list]:
        """The columns of `_STATE` for so many blocks."""
        return {
            "progress": [progress.to_vector().tobytes()] * n_blocks,
            "needs_edges": [not (progress.is_clustering or progress.done)] * n_blocks,
            "done": [progress.done] * n_blocks,
        }

    def _progress(self, stored: bytes) -> Progress:
        return Progress.from_vector(
            np.frombuffer(stored), self.settings.n_states, self.n_inputs
        )


def _build_fit_result(hmm: GaussianHmm, history: Sequence[float]) -> dict[str, list]:
    fitted = {"log_likelihood": history[-1], "iterations": len(history) - 1}
    return {
        name: [value] for name, value in (hmm_to_row(hmm.ranked_by(0)) | fitted).items()
    }
