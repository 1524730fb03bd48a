"""Shared utilities for watermarked streams: an idempotent sink and state store access.

Spark silently drops rows that are behind the watermark. These streams therefore also route a copy
of every row past their stateful operators, so the sink can record the dropped rows as late. This
only happens when files arrive further out of order than the stream is configured to tolerate.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.functions.times import MINUTE
from wickline.sources.files import HadoopDirectory
from wickline.sources.store import StoredTable
from wickline.streaming.runner import Pace, get_checkpoint_dir, run_batches


class AppendOnlyTable:
    """Append-only sink for a stateful stream, with access to the stream's checkpoint and state.

    The state depends on `options`, so they are persisted and must match on restart.
    """

    def __init__(self, table: StoredTable, **options: int) -> None:
        if min(options.values()) < 0:
            raise ValueError(f"No time limit may be negative: {options}")
        if table.notes.get("options", options) != options:
            raise ValueError(f"{table.path} was started with {table.notes['options']}")
        self.table = table
        self._options = options
        self._progress = get_checkpoint_dir(table)

    def run(
        self,
        stream_df: DataFrame,
        pace: Pace,
        transform_batch: Callable[[DataFrame, int], DataFrame],
    ) -> None:
        """Run the stream, appending `transform_batch(batch_df, watermark_ms)` for each batch.

        `transform_batch` must evaluate its batch exactly once, as doing so also updates the state.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = transform_batch(batch_df, self._watermark_for(batch_id))
            if not self.table.exists or self.table.notes["batch"] < batch_id:
                self.table.upsert(
                    output_df, (), {"batch": batch_id, "options": self._options}
                )

        run_batches(stream_df, pace, append_batch, self.table)

    def state(self) -> DataFrame | None:
        """Return the last stateful operator's `key`/`value` rows, or None if no batch has run."""
        if self.table.notes["batch"] < 0:
            return None
        return self.table.spark.read.format("statestore").load(self._progress)

    def _watermark_for(self, batch_id: int) -> int:
        """Return the late-row watermark for a batch, read from the previous batch's offset log."""
        if batch_id <= 0:
            return 0
        offset_log = HadoopDirectory(
            self.table.spark, f"{self._progress}/offsets"
        ).read(str(batch_id - 1))
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]


def watermark_delay_ms(minutes: int) -> int:
    """Convert minutes to milliseconds, adding 1 ms because equal timestamps may span batches."""
    return minutes * MINUTE + 1
