"""Checkpointing and caching helpers that avoid recomputing intermediate results."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from spendloom.sources.storage import get_shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Partitions lost with an executor are recomputed.

    The cache is populated eagerly because Spark only knows and reuses its partitioning after that.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def all_cached(dfs: Iterable[DataFrame]) -> Iterator[list[DataFrame]]:
    """Like ``cached``, for multiple DataFrames."""
    with ExitStack() as stack:
        yield [stack.enter_context(cached(df)) for df in dfs]
