"""Helpers for writing a job's output tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.storage import exists, join_path, read_marker, write_marker

Result = TypeVar("Result")

# Parquet v2 delta-encodes increasing IDs and timestamps. Row groups are kept small because a scan
# cannot split them.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 8 * 2**20,
}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Wait for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def reserve_table_path(spark: SparkSession, output: str, name: str) -> str:
    """Reserve and return the path for table ``name``.

    Writes overwrite existing data, so table names are registered under ``_tables``. If the path
    exists but is not registered, raise ``FileExistsError`` to protect another program's data.
    """
    path = join_path(output, name)
    marker_path = join_path(output, "_tables", name)
    if read_marker(spark, marker_path) is None:
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not a table that this library wrote"
            )
        write_marker(spark, marker_path)
    return path


def write_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``output/name`` as Parquet in overwrite mode, and read it back."""
    path = reserve_table_path(df.sparkSession, output, name)
    df.write.mode("overwrite").options(**PARQUET_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write the tables concurrently and return the written tables, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, output, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))
