"""Partitioned Parquet tables that incremental jobs write one numbered batch at a time.

A batch reads and writes only the partitions it affects, laid out as ``batch=<n>/part=<name>``.
It is committed once a marker file lists the folders that make up each partition. Even and odd
batches alternate between two markers, so the previous snapshot remains readable and a job that
fails mid-batch can safely retry that batch.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.plans.lineage import materialize
from spendloom.plans.parts import DEFAULT_TASK_ROWS, TASK_ROWS, estimate_partition_count
from spendloom.plans.sieve import digest, split_by_keys, with_keys, without_keys
from spendloom.sources.outputs import PARQUET_OPTIONS
from spendloom.sources.storage import join_path, list_names, read_marker, write_marker

# Session config key for the number of hash buckets in a new table, and its default.
TABLE_BUCKETS = "spark.spendloom.tableBuckets"
DEFAULT_TABLE_BUCKETS = 4

# Appending to a partition with at least this many folders compacts its small folders.
MOST_FOLDERS = 32

# A shuffle is worthwhile if a typical task's rows would otherwise produce more files than this.
MAX_FILES = 100

# Use small input splits: rows copied by an upsert are sorted in the task that reads them, where
# they take ten times their on-disk size.
_COPY_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}

# Maps each partition to its folders, oldest first, as (batch ID, number of batches contained).
PartitionFolders = dict[str, list[tuple[int, int]]]


class BatchTable:
    """A single-writer table whose batches are numbered consecutively from 0.

    It is partitioned by the ``month`` of a date or timestamp column, by a hash ``bucket`` of a key
    column, or by both, so the date range and bucket count bound the number of partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        month: str | None = None,
        bucket: str | None = None,
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._month, self._bucket = month, bucket

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return self._marker()["batches"]

    def is_done(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id < self.next_batch()

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._scan(self._marker()["folders"])

    def read_matching(
        self, df: DataFrame, keys: Sequence[str], before: int
    ) -> DataFrame:
        """Read the rows committed before batch ``before`` that match ``df`` on ``keys``.

        The scan is pruned to the partitions of ``df`` and its time ranges within them. If ``keys``
        omits a partition column, the full table is scanned.
        """
        folders = self._marker(before)["folders"]
        if set(self._layout()) <= set(keys):
            predicates, key_count = self._touched(df, folders, keys)
            existing_df = self._scan_touched(folders, predicates)
        else:
            key_count = df.agg(F.approx_count_distinct(digest(keys))).first()[0]
            existing_df = self._scan(folders)
        return with_keys(existing_df, self._distinct_keys(df, keys), key_count)

    def read_near(self, df: DataFrame, before: int) -> DataFrame:
        """Read the snapshot before a batch, pruned to the partitions and time ranges of ``df``."""
        folders = self._marker(before)["folders"]
        predicates, _ = self._touched(df, folders)
        return self._scan_touched(folders, predicates)

    def fills_files(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce large enough files."""
        task_partitions = df.select(F.spark_partition_id().alias("task"), self._part())
        avg_file_rows = (
            task_partitions.groupBy("task", "part")
            .count()
            .agg(F.avg("count"))
            .first()[0]
            or 0
        )
        return avg_file_rows * MAX_FILES >= int(
            self.spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS))
        )

    def append(self, batch_id: int, df: DataFrame, in_place: bool = False) -> None:
        """Append rows unless the batch is already committed; ``in_place`` avoids shuffling them."""
        if self.is_done(batch_id):
            return
        folders = self._marker(batch_id)["folders"]
        fragmented = {
            part: entries
            for part, entries in folders.items()
            if len(entries) >= MOST_FOLDERS
        }
        df = materialize(df) if fragmented else df
        predicates, _ = self._touched(df, fragmented)
        to_compact = {
            part: _select_folders_to_compact(fragmented[part]) for part in predicates
        }
        output_df = self._clustered(
            df.limit(0) if in_place else df, self._scan(to_compact)
        )
        if in_place:
            output_df = output_df.unionByName(self._placed(df))
        self._commit(batch_id, output_df, to_compact)

    def append_distinct(self, batch_id: int, df: DataFrame, id_col: str) -> None:
        """Deduplicate and append rows, using one shuffle for both deduplication and file layout.

        Large partitions are split into ranges of ``id_col``, a high-cardinality column.
        """
        if self.is_done(batch_id):
            return
        num_partitions = estimate_partition_count(self.spark, df.count())
        range_cols = dict.fromkeys(["part", *self._layout(), id_col])
        self._commit(
            batch_id,
            self._placed(df).repartitionByRange(num_partitions, *range_cols).distinct(),
            {},
        )

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, unless the batch is committed.

        Keys must be non-null and are matched only in the affected partitions. If given,
        ``cleared`` lists the keys of ``df`` plus any additional keys to delete. For a row that
        changes partition, it also lists the key with the previous partition column values.
        """
        if self.is_done(batch_id):
            return
        folders = self._marker(batch_id)["folders"]
        if cleared is None:
            cleared = df = materialize(df) if folders else df
        predicates, key_count = self._touched(cleared, folders, keys)
        to_rewrite = {part: folders[part] for part in predicates}
        existing_df = self._scan(to_rewrite, copying=True)
        # Retained rows are already clustered, so they can be copied without a shuffle.
        unshuffled_df, shuffled_df = without_keys(
            existing_df, self._distinct_keys(cleared, keys), key_count
        )
        output_df = self._clustered(df, shuffled_df).unionByName(
            self._placed(unshuffled_df)
        )
        self._commit(batch_id, output_df, to_rewrite)

    def update(
        self,
        batch_id: int,
        df: DataFrame,
        keys: Sequence[str],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the existing rows that match ``df`` on ``keys`` with the result of ``update_fn``.

        ``update_fn`` may also receive other rows from the same partitions and must preserve them.
        Its result is written without a shuffle, so it should be clustered by the table's layout.
        """
        if self.is_done(batch_id):
            return
        folders = self._marker(batch_id)["folders"]
        predicates, key_count = self._touched(df, folders, keys)
        to_rewrite = {part: folders[part] for part in predicates}
        existing_df = self._scan(to_rewrite, copying=True)
        affected_df, unaffected_df = split_by_keys(
            existing_df, self._distinct_keys(df, keys), key_count
        )
        output_df = self._placed(update_fn(affected_df)).unionByName(
            self._placed(unaffected_df)
        )
        self._commit(batch_id, output_df, to_rewrite)

    def _marker(self, before: int | None = None) -> dict:
        """Read the latest commit marker, or the marker preceding batch ``before``."""
        num_buckets = int(
            self.spark.conf.get(TABLE_BUCKETS, str(DEFAULT_TABLE_BUCKETS))
        )
        markers = {0: {"batches": 0, "buckets": num_buckets, "folders": {}}}
        for parity in (0, 1):
            # Treat a marker truncated by a crash as missing.
            with suppress(json.JSONDecodeError):
                marker = json.loads(
                    read_marker(self.spark, self._marker_path(parity)) or ""
                )
                markers[marker["batches"]] = marker
        if before is not None and before not in markers:
            raise ValueError(
                f"batch {before} is out of order: the next is {max(markers)}"
            )
        return markers[max(markers) if before is None else before]

    def _marker_path(self, batch_id: int) -> str:
        return join_path(self.path, "_after_odd" if batch_id % 2 else "_after_even")

    def _part(self) -> Column:
        components = (
            [F.trunc(F.col(self._month).cast("date"), "month")] if self._month else []
        )
        if self._bucket:
            bucket_key = F.col(self._bucket).cast(self.schema[self._bucket].dataType)
            components.append(
                F.pmod(F.xxhash64(bucket_key), F.lit(self._marker()["buckets"]))
            )
        partition_name = F.concat_ws("_", *components)
        return (
            F.when(partition_name == "", "none").otherwise(partition_name).alias("part")
        )

    def _layout(self) -> list[str]:
        return [name for name in (self._bucket, self._month) if name]

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).select("*", self._part())

    def _clustered(self, df: DataFrame, kept: DataFrame) -> DataFrame:
        return (
            self._placed(df).unionByName(self._placed(kept)).hint("rebalance", "part")
        )

    def _distinct_keys(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.to(StructType([self.schema[key] for key in keys])).distinct()

    def _touched(
        self, df: DataFrame, folders: PartitionFolders, keys: Sequence[str] = ()
    ) -> tuple[dict[str, str], int]:
        """Map each partition in ``folders`` that ``df`` affects to a SQL time-range predicate.

        Also return the approximate distinct count of ``keys``, computed in the same pass.
        """
        if not folders:
            return {}, 0
        predicate = F.lit("true")
        if self._month:
            bounds = (agg_fn(self._month).cast("string") for agg_fn in (F.min, F.max))
            predicate = F.format_string(f"{self._month} BETWEEN '%s' AND '%s'", *bounds)
        key_count = F.approx_count_distinct(digest(keys), 0.1) if keys else F.lit(0)
        stats_df = df.groupBy(self._part()).agg(
            predicate.alias("test"), key_count.alias("count")
        )
        partition_stats = stats_df.toArrow().to_pylist()
        predicates = {
            row["part"]: row["test"]
            for row in partition_stats
            if row["part"] in folders
        }
        return predicates, sum(row["count"] for row in partition_stats)

    @cached_property
    def _copy_session(self) -> SparkSession:
        """Clone the caller's session with small input splits, which no read option can set."""
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for key, value in (self.spark.conf.getAll | _COPY_SPLIT_CONFIG).items():
            if inherited_conf.get(key) != value:
                session.conf.set(key, value)
        return session

    def _scan_touched(
        self, folders: PartitionFolders, predicates: dict[str, str]
    ) -> DataFrame:
        existing_df = self._scan({part: folders[part] for part in predicates})
        return existing_df.filter(
            " OR ".join(sorted(set(predicates.values()))) or "false"
        )

    def _scan(self, folders: PartitionFolders, copying: bool = False) -> DataFrame:
        paths = [
            join_path(self.path, f"batch={batch_id}", f"part={part}")
            for part, entries in folders.items()
            for batch_id, _ in entries
        ]
        if paths:
            session = self._copy_session if copying else self.spark
            return session.read.schema(self.schema).parquet(*paths)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(null_cols).limit(0)

    def _commit(self, batch_id: int, df: DataFrame, replaced: PartitionFolders) -> None:
        """Write ``df``, clustered by ``part``, and commit it in place of ``replaced`` folders."""
        marker, batch_path = self._marker(batch_id), join_path(
            self.path, f"batch={batch_id}"
        )
        sorted_df = df.sortWithinPartitions("part", *self._layout())
        writer = sorted_df.write.partitionBy("part").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").options(**PARQUET_OPTIONS).parquet(batch_path)

        folders = {
            part: retained
            for part, entries in marker["folders"].items()
            if (retained := entries[: len(entries) - len(replaced.get(part, ()))])
        }
        for name in list_names(self.spark, batch_path):
            if (part := name.removeprefix("part=")) != name:
                num_batches = 1 + sum(count for _, count in replaced.get(part, ()))
                folders.setdefault(part, []).append((batch_id, num_batches))
        marker |= {"batches": batch_id + 1, "folders": folders}
        write_marker(self.spark, self._marker_path(batch_id), json.dumps(marker))


def _select_folders_to_compact(entries: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the folders to compact.

    To limit write amplification, skip leading folders that each contain more batches than all
    newer folders combined.
    """
    while entries and entries[0][1] > sum(count for _, count in entries[1:]):
        entries = entries[1:]
    return entries
