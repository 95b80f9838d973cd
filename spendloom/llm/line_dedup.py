"""Line-level deduplication across documents, for boilerplate such as menus, footers and licences."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.corpus import select_keyed_texts, checkpoint_and_free_shuffles
from spendloom.plans.lookup import attach


def drop_shared_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines shared between documents and return ``doc_id, text, n_lines, n_dropped``.

    Texts are split on line feeds, so a null or empty text is one empty line. Lines are normalized
    for comparison by trimming ASCII whitespace and lowercasing A-Z. A line is dropped if it then
    has at least ``min_chars`` characters and occurs under at least ``min_documents`` distinct ids.
    With ``keep_first``, the document with the smallest of these ids keeps it. Rows with a null id
    do not count toward ``min_documents``, but shared lines are still removed from them.
    """
    texts = select_keyed_texts(documents)
    line_positions = checkpoint_and_free_shuffles(
        _index_line_positions(texts, min_chars)
    )
    shared_lines = (
        line_positions.groupBy("digest")
        .agg(F.count("doc_id").alias("n_documents"), F.min("doc_id").alias("first_id"))
        .filter(F.col("n_documents") >= min_documents)
    )
    should_keep = F.col("doc_id").eqNullSafe(F.col("first_id")) & F.lit(keep_first)
    dropped_positions = (
        attach(line_positions, shared_lines, ["digest"], weight="n_documents")
        .filter(F.col("first_id").isNotNull() & ~should_keep)
        .select(F.inline("places"))
        .groupBy("key")
        .agg(F.collect_list("position").alias("dropped"))
    )
    return _reassemble_documents(attach(texts, dropped_positions, ["key"]))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _index_line_positions(texts: DataFrame, min_chars: int) -> DataFrame:
    """Group line positions by digest and id, which avoids both shuffling text and hot keys."""
    stripped = F.btrim("line", F.lit(string.whitespace))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        texts.select(
            "key", "doc_id", F.posexplode(_split_lines()).alias("position", "line")
        )
        .filter(F.length(stripped) >= min_chars)
        .groupBy(F.unhex(F.md5(normalized)).alias("digest"), "doc_id")
        .agg(F.collect_set(F.struct("key", "position")).alias("places"))
    )


def _reassemble_documents(texts: DataFrame) -> DataFrame:
    dropped_positions = F.coalesce("dropped", F.array()).alias("dropped")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return texts.select(
        "doc_id", _split_lines().alias("lines"), dropped_positions
    ).select(
        "doc_id",
        F.array_join(
            F.transform(kept_positions, lambda i: F.get("lines", i)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
