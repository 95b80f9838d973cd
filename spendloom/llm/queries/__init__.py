"""Predefined corpus queries: functions of ``(spark, data_dir)`` that each apply one operator.

Results cover every input row and represent long texts by their SHA-256 digests. Where a query can
be expressed in SQL, ``<query>.sql`` in this folder is the DuckDB reference that tests compare to.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    secret_scan,
    suffix_dedup,
    toxicity,
    url_filter,
)
from spendloom.llm.corpus import read_corpus_table
from spendloom.llm.tokenizer import Vocabulary
from spendloom.sources.storage import new_work_folder

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at 90% Jaccard similarity of three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.jaccard_groups(documents, shingle_words=3, similarity=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and count matching tiles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(documents, benchmark)
    return contamination.withColumn("n_tiles", F.size("tiles")).drop("tiles")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as training sequences of 2,048 token ids and read them back."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(documents, Vocabulary.load())
    return packing.write_sequences(sequences, new_work_folder(spark, "sequences"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise line deduplication per document, keeping shared lines in their first document."""
    deduped = line_dedup.drop_shared_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the removal of all duplicate substrings of 200 bytes or more."""
    return suffix_dedup.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity(documents, labels.filter(~toxicity.held_out()))
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", predicted
    )
