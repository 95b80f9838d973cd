"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Every stage but the last preserves the document schema.
Nulls, empty texts, duplicate rows and extra columns are handled as described in
``spendloom.llm``, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from spendloom.llm import decontamination, jaccard_join, mixing, packing, toxicity
from spendloom.llm.corpus import read_corpus_table
from spendloom.llm.queries import SOURCE_WEIGHTS
from spendloom.llm.tokenizer import Vocabulary
from spendloom.sources.storage import join_path, new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir``; a no-op without labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    model = toxicity.train_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, preserving corpus size."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into 2,048-token sequences."""
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = join_path(work_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
