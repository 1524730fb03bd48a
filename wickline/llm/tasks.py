"""Run Python functions on executors over Arrow batches, deserializing only a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Rows = Iterator[tuple]

_UNPACK_BATCH_ROWS = 256
_PACK_BATCH_ROWS = 2048
_ROW_OVERHEAD = 16


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with replacement characters so Python can decode the text."""
    return make_valid_utf8(col(column).cast("string"))


def make_row_udf(
    func_factory: Callable[[], Callable[..., Any]], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `func_factory` once per task and applies its result to each row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            results = (func(*row) for row in _iter_rows(batch.flatten()))
            arrays = [
                pa.array(chunk, arrow_type)
                for chunk in batched(results, _UNPACK_BATCH_ROWS)
            ]
            yield pa.concat_arrays(arrays or [pa.array([], arrow_type)])

    udf = arrow_udf(process_batches, spark_type)

    def apply_udf(*args: Column | str) -> Column:
        columns = (col(arg) if isinstance(arg, str) else arg for arg in args)
        return udf(struct(*(column.alias(f"_{i}") for i, column in enumerate(columns))))

    return apply_udf


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which takes and yields rows as tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch.columns))
        for chunk in batched(func(rows), _PACK_BATCH_ROWS):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[list[tuple]], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `func` to blocks of whole rows, each with about `block_bytes` in its first column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for row in (row for batch in batches for row in _iter_rows(batch.columns)):
            block.append(row)
            size += len(row[0]) + _ROW_OVERHEAD
            if size >= block_bytes:
                yield from func(block)
                block, size = [], 0
        if block:
            yield from func(block)

    return df.mapInArrow(process_partition, schema)


def bounded_slices(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Split `texts` into one or more slices of about `n_bytes`. A longer text is never split."""
    slice_ids = pc.binary_length(texts).to_numpy().cumsum() // n_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and an iterator over its rows, without the key columns.

    Many small groups share an Arrow batch, which makes this far cheaper than a grouped UDF.
    """
    n_keys = len(keys)

    def process_groups(rows: Rows) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    keys_first_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_rows(
        keys_first_df.repartition(*keys).sortWithinPartitions(*keys),
        process_groups,
        schema,
    )


def _iter_rows(columns: Sequence[pa.Array]) -> Rows:
    for start in range(0, len(columns[0]), _UNPACK_BATCH_ROWS):
        yield from zip(
            *(column.slice(start, _UNPACK_BATCH_ROWS).to_pylist() for column in columns)
        )
