"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here every write goes
to a new subfolder, and a small commit file then lists the subfolders that make up the table. Until
that file appears, readers see the previous version. A table supports one writer at a time.

Merges are merge-on-read: only inserted and updated rows are written. The rows they supersede are
filtered out at read time, until the partition has enough subfolders to be compacted.
"""

from __future__ import annotations

import json
import logging
import operator
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from wickline.functions.times import HOUR
from wickline.functions.values import quoted
from wickline.operators.cleaning import drop_earlier_copies, last_per_key
from wickline.session import (
    BROADCAST_ROWS_KEY,
    PERIOD_HOURS_KEY,
    run_concurrently,
    make_unique_path,
    materialize,
    get_setting,
)
from wickline.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]

_PART, _REVISION = "part", "_revision"
# Marks a subfolder whose rows may supersede earlier ones.
_REVISION_SUFFIX = "-revises"
_MOST_APPENDS = 16
# Number of commits for which a compacted subfolder is retained for active readers.
_GRACE_COMMITS = 32
_FULL_PERIOD_BYTES = 100 * 10**9
# A deletion bitmask is only three numbers, so several count as one row toward the broadcast limit.
_MASKS_PER_ROW = 4


def choose_period(spark: SparkSession, raw_path: str) -> int:
    """Return the partition period, in milliseconds, for a table derived from a raw table.

    Merge lookups and compaction both work per partition. To keep partitions small,
    `spark.wickline.periodHours` is scaled down proportionally once the raw table exceeds 100 GB,
    to a minimum of one hour.
    """
    scale_factor = max(
        1.0, HadoopDirectory(spark, raw_path).size() / _FULL_PERIOD_BYTES
    )
    return max(1, int(get_setting(spark, PERIOD_HOURS_KEY) / scale_factor)) * HOUR


def partition_by_period(period_ms: int, time: str = "start_time") -> str:
    """Return a SQL expression that partitions an epoch-millisecond column into fixed periods."""
    return f"nvl({quoted(time)}, 0) div {period_ms}L"


class StoredTable:
    """A versioned Parquet table stored under `path`.

    `partitioning` is a low-cardinality integer SQL expression. Merges read only the affected
    partitions, so rows with the same keys must map to the same partition. An existing table keeps
    the partitioning it was written with.

    Subfolders that this instance both wrote and compacted are deleted after a retention period, so
    a running stream does not fill the disk. Subfolders from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = HadoopDirectory(spark, f"{self.path}/_commits")
        self.version = self._latest_version()
        self._state = {"partitioning": partitioning, "folders": {}, "notes": {}}
        self._written: set[str] = set()
        self._retired: list[tuple[int, str]] = []
        if self.exists:
            self._state = json.loads(
                self._commits.read(_commit_file_name(self.version))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def notes(self) -> CommitMetadata:
        """The metadata that writers committed along with the data."""
        return self._state["notes"]

    @property
    def partitioning(self) -> str:
        """The SQL expression that assigns a row to its partition."""
        return self._state["partitioning"] or "0"

    @property
    def folders(self) -> dict[int, list[str]]:
        """The active subfolders by partition. Others may be deleted once no reader needs them."""
        return {
            int(partition): names for partition, names in self._state["folders"].items()
        }

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        While a stream keeps writing to the table, the snapshot stays readable for 32 more commits.
        """
        names = self._names(self.folders)
        rows = self._scan(names)
        if revision_folders := [name for name in names if _REVISION_SUFFIX in name]:
            updates = self._scan(revision_folders)
            broadcast_limit = get_setting(self.spark, BROADCAST_ROWS_KEY)
            n_rows = rows.count()
            if (
                n_rows > broadcast_limit
                and min(n_rows // 64, updates.count())
                <= _MASKS_PER_ROW * broadcast_limit
            ):
                return _apply_deletion_vectors(rows, updates, self._state["keys"])
        return self._unhidden(rows, names)

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows whose `keys` occur in `rows`, reading only their partitions.

        The scan skips files outside the key range. If `rows` is small it is broadcast, so
        unmatched stored rows are not shuffled.
        """
        if not self.folders:
            return self.read()
        range_keys = [
            name for name, dtype in rows.select(*keys).dtypes if dtype == "bigint"
        ]
        ranges = (
            array(F.min(key), F.max(key), count_if(isnull(key))) for key in range_keys
        )
        by_partition = rows.groupBy(expr(self.partitioning).alias(_PART))
        partition_stats = by_partition.agg(
            count("*").alias("n"), array(*ranges).alias("ranges")
        ).collect()

        names = self._names(row[_PART] for row in partition_stats)
        stored = self._scan(names)
        for key, key_stats in zip(
            range_keys, zip(*(row.ranges for row in partition_stats))
        ):
            min_values, max_values, null_counts = zip(*key_stats)
            if not any(null_counts):
                stored = stored.where(
                    col(key).between(min(min_values), max(max_values))
                )
        if sum(row.n for row in partition_stats) <= get_setting(
            self.spark, BROADCAST_ROWS_KEY
        ):
            rows = broadcast(rows)
        return self._unhidden(_null_safe_join(stored, rows, keys, "left_semi"), names)

    def written_since(self, version: int) -> DataFrame:
        """Return a superset of the rows inserted or updated after `version`."""
        names = [
            name for name in self._names(self.folders) if _parse_version(name) > version
        ]
        return self._scan(names).drop(_REVISION)

    def create_like(self, rows: DataFrame) -> StoredTable:
        """Create an empty table with the schema of `rows` if the table does not exist."""
        if not self.exists:
            self._commit(rows.schema, {}, {})
        return self

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite all rows and metadata. `partition_by` applies only without `partitioning`."""
        self._commit(rows.schema, self._write(rows, partition_by), notes or {})

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
        in_place: bool = False,
    ) -> None:
        """Insert `rows`, replacing stored rows with the same keys. Keys must be unique in `rows`.

        Pass `in_place` to skip the shuffle if each task holds rows for only a few partitions.
        """
        self._append(rows, keys, notes, in_place)

    def insert_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose keys are not already in the table."""
        stored = self.create_like(rows).matching(rows, keys)
        self._append(anti_join_on_keys(rows, stored, keys))

    def merge_first(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Merge `rows`, which must have unique keys, keeping the first row per key by `order`."""
        self._merge(rows, keys, order, operator.lt)

    def merge_latest(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Merge `rows` into the table, keeping the last row per key by `order`.

        Merges are idempotent and can be applied in any order.
        """
        deduplicate = last_per_key if self.folders else drop_earlier_copies
        self._merge(deduplicate(rows, keys, order), keys, order, operator.gt)

    def _merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        comparator: Callable[[Column, Column], Column],
    ) -> None:
        if not self.create_like(rows).folders:
            self._append(rows)
            return
        existing = self.matching(rows, keys).select(
            *keys, struct(*order).alias("_rival")
        )
        should_write = isnull("_rival") | comparator(struct(*order), col("_rival"))
        upserts = materialize(
            rows.join(existing, list(keys), "left").where(should_write)
        )
        has_updates = not upserts.where("_rival is not null").isEmpty()
        self._append(upserts.select(*rows.columns), keys if has_updates else ())

    def _append(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        in_place: bool = False,
    ) -> None:
        """Append and commit `rows`, if any. They supersede earlier rows with the same `keys`."""
        self._compact()
        revises, folders = bool(keys and self.folders), self.folders
        new_folders = self._write(rows, revises=revises, in_place=in_place)
        if new_folders or notes or not self.exists:
            folders |= {
                partition: folders.get(partition, []) + names
                for partition, names in new_folders.items()
            }
            self._state |= {"keys": list(keys)} if revises else {}
            self._commit(rows.schema, folders, {**self.notes, **(notes or {})})

    def _compact(self) -> None:
        """Compact the newest subfolders of each partition that has too many.

        Compaction is size-tiered: an older subfolder is included only if it is no larger than the
        newer ones combined, so a row is rewritten about once each time its partition doubles.
        """
        folders = self.folders
        compaction_groups = defaultdict(list)
        for partition, names in folders.items():
            if len(names) >= _MOST_APPENDS:
                sizes = [
                    HadoopDirectory(self.spark, f"{self.path}/{name}").size()
                    for name in names
                ]
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                )
                folders[partition], to_compact = names[:start], names[start:]
                compaction_groups[
                    start != 0 and any(_REVISION_SUFFIX in name for name in to_compact)
                ] += to_compact
        for revises, names in compaction_groups.items():
            rows = self._unhidden(self._scan(names), names)
            for partition, new_folders in self._write(rows, revises=revises).items():
                folders[partition] += new_folders
        if compaction_groups:
            self._commit(self._schema, folders, self.notes)
            owned_folders = self._written.intersection(
                chain(*compaction_groups.values())
            )
            self._retired += [(self.version, name) for name in owned_folders]
        while self._retired and self._retired[0][0] + _GRACE_COMMITS <= self.version:
            _, name = self._retired.pop(0)
            self._written.remove(name)
            HadoopDirectory(self.spark, f"{self.path}/{name}").remove()

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return StructType.fromJson(self._state["schema"])

    def _names(self, partitions: Iterable[int]) -> list[str]:
        folders = self.folders
        return [
            name
            for partition in sorted(partitions)
            for name in folders.get(partition, ())
        ]

    def _unhidden(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Drop the scanned `rows` that are superseded by a later revision in these subfolders."""
        if revision_folders := [name for name in names if _REVISION_SUFFIX in name]:
            updates = self._scan(revision_folders)
            keys = self._state["keys"]
            rows = _null_safe_join(rows, updates, keys, "left_anti", revised=True)
        return rows.drop(_REVISION)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        schema = self._schema.add(_REVISION, "integer")
        if not names:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        revises: bool = False,
        in_place: bool = False,
    ) -> dict[int, list[str]]:
        folder = f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}{_REVISION_SUFFIX if revises else ''}"
        target = f"{self.path}/{folder}"
        if revises:
            rows = rows.withColumn(_REVISION, lit(self.version + 1))
        if not self._state["partitioning"]:
            _writer(rows).parquet(target, partitionBy=list(partition_by))
            new_folders = {0: folder}
        else:
            partitioned = rows.withColumn(_PART, expr(self.partitioning))
            # Rebalancing avoids small files and lets Spark split a skewed partition across tasks.
            partitioned = (
                partitioned if in_place else partitioned.hint("rebalance", _PART)
            )
            _writer(partitioned).parquet(target, partitionBy=_PART)
            names = [
                name
                for name in HadoopDirectory(self.spark, target).names()
                if name.startswith(_PART)
            ]
            new_folders = {
                int(name.split("=")[1]): f"{folder}/{name}" for name in names
            }
        if not new_folders:
            HadoopDirectory(self.spark, target).remove()
        self._written.update(new_folders.values())
        return {partition: [name] for partition, name in new_folders.items()}

    def _commit(
        self,
        schema: StructType,
        folders: Mapping[int, list[str]],
        notes: CommitMetadata,
    ) -> None:
        state = {
            **self._state,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": notes,
        }
        state_json = json.dumps(state)
        self._commits.create(_commit_file_name(self.version + 1), state_json)
        self.version, self._state = self.version + 1, json.loads(state_json)
        log.info("Wrote version %d of %s", self.version, self.path)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class JobOutputs:
    """A job's output tables, stored under `folder` or else in a new folder in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else make_unique_path(spark, job)
        )

    def table(self, name: str, partitioning: str | None = None) -> StoredTable:
        """Return the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}", partitioning)

    def write(
        self,
        name: str,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps don't recompute it."""
        table = self.table(name)
        table.replace(rows, notes, partition_by)
        return table.read()

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call `write` concurrently for several independent tables."""
        return run_concurrently(
            self.spark, lambda entry: self.write(*entry), tables.items()
        )


def anti_join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys don't occur in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_anti")


def _null_safe_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    revised: bool = False,
) -> DataFrame:
    """Run a null-safe semi or anti join. With `revised`, only later revisions in `other` match."""
    join_columns = [*keys, _REVISION] if revised else keys
    other_keys = other.selectExpr(
        *(f"{quoted(name)} as _key_{i}" for i, name in enumerate(join_columns))
    )
    key_conditions = [f"{quoted(key)} <=> _key_{i}" for i, key in enumerate(keys)]
    revision_conditions = [f"nvl({_REVISION}, 0) < _key_{len(keys)}"] if revised else []
    return rows.join(
        other_keys, expr(" and ".join(key_conditions + revision_conditions)), how
    )


def _apply_deletion_vectors(
    rows: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the scanned `rows` that are superseded by `updates`, without shuffling full rows.

    The superseded positions are broadcast as one bitmask per 64 rows of a file. Files are
    identified by a 64-bit hash of their path.
    """
    indexed = rows.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) as _file",
        "_metadata.row_index div 64 as _word",
        "shiftleft(1L, int(_metadata.row_index % 64)) as _bit",
    )
    superseded = _null_safe_join(indexed, updates, keys, "left_semi", revised=True)
    masks = superseded.groupBy("_file", "_word").agg(bit_or("_bit").alias("_mask"))
    with_masks = indexed.join(broadcast(masks), ["_file", "_word"], "left")
    output_columns = (quoted(name) for name in rows.columns if name != _REVISION)
    return with_masks.where("(nvl(_mask, 0) & _bit) = 0").select(*output_columns)


def _writer(rows: DataFrame) -> DataFrameWriter:
    """Disable dictionary encoding for doubles: they rarely repeat, and it doubles write time."""
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in double_columns}
    )


def _commit_file_name(version: int) -> str:
    return f"{version:09d}.json"


def _parse_version(folder: str) -> int:
    return int(folder[1:].partition("-")[0])
