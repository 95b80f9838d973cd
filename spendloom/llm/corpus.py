"""Helpers for reading the corpus tables and joining operator results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

KEY_TYPE = "struct<id: long, mark: long>"

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Return a non-null join key shared only by rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    fields = F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(doc_id, "text").alias(
        "mark"
    )
    return F.struct(*fields).alias("key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text`` for each row."""
    return documents.select(document_key(), document_id(), document_text())


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def sort_for_determinism(texts: DataFrame) -> DataFrame:
    """Sort within partitions, for steps whose output depends on how rows are batched.

    Row order after a shuffle is non-deterministic. Without sorting, a task retried after executor
    loss could produce output inconsistent with what was already read from the previous attempt.
    """
    return texts.sortWithinPartitions(*texts.drop("text").columns, "text")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``rejected``, which must have distinct keys."""
    rejected_keys = rejected.select("key", F.lit(True).alias("rejected"))
    return (
        attach(select_keyed_rows(documents), rejected_keys, ["key"])
        .filter("rejected IS NULL")
        .select("row.*")
    )


def count_text_bytes(texts: DataFrame, per_row: int = 0) -> int:
    """Eagerly compute the total bytes in ``text``, adding ``per_row`` bytes for each row."""
    return texts.agg(F.sum(F.octet_length("text") + per_row)).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark defaults to 64 MiB, and each task holds several off-heap copies of a batch. The setting
    is not restored because evaluation is lazy; it does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files immediately.

    This bounds an operator's disk usage by its largest step rather than the sum of all its steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(
            df.select("*")
        )  # A DataFrame captures the setting at creation.
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
