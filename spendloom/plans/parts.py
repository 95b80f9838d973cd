"""Skew-aware repartitioning: one shuffle into bounded partitions for independent per-key work.

A ledger stored in posting order has few rows per account in each file. Map-side aggregation then
builds a large hash table for little reduction, and every later grouping shuffles the rows again.
Non-skewed keys are therefore repartitioned up front. Only skewed keys, which do benefit from
map-side aggregation, stay in their input partitions.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans.skew import find_skewed_keys

# Session config key and default for the target average number of rows per task.
TASK_ROWS = "spark.spendloom.taskRows"
DEFAULT_TASK_ROWS = 400_000

_REPARTITIONED_TAG = "spendloom.gathered"

# Approximate size of one transaction in a compressed file.
_STORED_ROW_BYTES = 20


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return enough partitions to use all cores and keep the rows per task bounded."""
    rows_per_task = int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


@contextmanager
def small_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily size scan partitions by ``TASK_ROWS`` and shuffle partitions for ``row_count``.

    A default input split holds millions of transactions, which grow to ten times their stored size
    when a task sorts them or buffers them for a shuffle. The session config is restored on exit.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    partition_bytes = rows_per_task * _STORED_ROW_BYTES
    partitions_key = "spark.sql.shuffle.partitions"
    overrides = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.files.openCostInBytes": partition_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes // 8
        + 1,
        partitions_key: max(
            ceil(row_count / rows_per_task), int(spark.conf.get(partitions_key))
        ),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    changed_keys = [
        key for key in overrides if original_conf[key] != str(overrides[key])
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, str(overrides[key]))
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def split_skewed_keys(df: DataFrame, key: str) -> list[DataFrame]:
    """Return the non-skewed rows repartitioned by ``key``, then any skewed rows, unshuffled.

    This triggers Spark actions and reads ``df`` more than once. The first split's key column gets a
    metadata tag, which affects downstream plans but never results. ``union_splits`` removes it.
    """
    is_skewed = find_skewed_keys(df, [key])
    non_skewed, *skewed = (
        [df] if is_skewed is None else [df.filter(~is_skewed), df.filter(is_skewed)]
    )
    repartitioned = non_skewed.repartition(
        estimate_partition_count(df.sparkSession, non_skewed.count()), key
    )
    return [repartitioned.withMetadata(key, {_REPARTITIONED_TAG: True}), *skewed]


def is_repartitioned_by(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether ``split_skewed_keys`` tagged a ``by`` column as co-located and non-skewed."""
    return any(
        _REPARTITIONED_TAG in field.metadata for field in df.schema if field.name in by
    )


def union_splits(splits: Iterable[DataFrame], key: str) -> DataFrame:
    """Union the results for the splits from ``split_skewed_keys`` and clear the key's metadata."""
    return reduce(DataFrame.unionByName, splits).withMetadata(key, {})


def apply_with_skew_split(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each split and union the results. It must treat keys independently."""
    return union_splits(map(transform, split_skewed_keys(df, key)), key)
