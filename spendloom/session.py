"""SparkSession factory for running the library standalone."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints that a long-running stream no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across job stages and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let AQE coalesce the partitions of cached summaries, so their output has fewer small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; unspecified settings come from the cluster configuration.

    Results do not depend on session settings, so any other session can be used instead.
    """
    builder = SparkSession.builder.appName("spendloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONFIG, **(config or {})}).getOrCreate()
