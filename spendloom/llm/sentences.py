"""Word tokenization for the toxicity model, and sentence labels derived from document labels."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    TEXT_TERMINATOR,
    to_binary_array,
    concat_text_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from spendloom.llm.corpus import document_text, checkpoint_and_free_shuffles
from spendloom.llm.hashing import find_word_spans

# Longer words and sentences are split into chunks to bound their size.
WORD_BYTES, SENTENCE_WORDS = 32, 40

# A toxic document's label is attributed to this top fraction of its words (at least two), and
# to any other word whose evidence score reaches this fraction of the document's maximum.
WITNESS_SHARE, _NEARLY_AS_TELLING = 0.01, 0.7

_WORD_DELIMITERS = string.whitespace.encode() + bytes([TEXT_TERMINATOR])
_DELIMITERS_TO_SPACES = bytes.maketrans(_WORD_DELIMITERS, b" " * len(_WORD_DELIMITERS))
_PUNCTUATION = bytes(
    b for b in range(128) if not chr(b).isalnum() and b not in _WORD_DELIMITERS
)
_STEM_LENGTHS = (5, 7)


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts and each text's offset into them.

    Punctuation and symbols inside a word are dropped, and three or more consecutive single letters
    are merged, so that ``f.o.o.l`` and ``f o o l`` both normalise to ``fool``.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pZ]+", ""
    )
    normalised = pc.replace_substring_regex(normalised, r"[^\PZ ]", " ")
    data = concat_text_bytes(normalised, bytes([TEXT_TERMINATOR]))[0].translate(
        None, _PUNCTUATION
    )
    text_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == TEXT_TERMINATOR)
    starts, ends = find_word_spans(data.translate(_DELIMITERS_TO_SPACES))
    text_offsets = np.append(0, np.searchsorted(starts, text_ends))
    raw_offsets = lengths_to_offsets(ends - starts)

    is_single_char = ends - starts == 1
    merge_mask = np.append(False, is_single_char) & np.append(is_single_char, False)
    merge_mask[text_offsets] = False
    merge_mask &= np.roll(merge_mask, 1) | np.roll(merge_mask, -1)
    offsets = raw_offsets[~merge_mask]

    word_data = data.translate(None, _WORD_DELIMITERS)
    long_words = np.flatnonzero(np.diff(offsets) > WORD_BYTES)
    n_splits = (offsets[long_words + 1] - offsets[long_words] - 1) // WORD_BYTES
    splits = np.repeat(offsets[long_words], n_splits) + WORD_BYTES * concat_ranges(
        1, n_splits
    )
    while (
        is_continuation := np.frombuffer(word_data, np.uint8)[splits] >> 6 == 2
    ).any():
        splits -= is_continuation
    offsets = np.insert(offsets, np.repeat(long_words + 1, n_splits), splits)
    return to_binary_array(word_data, offsets).view(pa.string()), np.searchsorted(
        offsets, raw_offsets[text_offsets]
    )


def split_sentences(labelled_documents: DataFrame) -> DataFrame:
    """Split texts whose ``toxic`` is 0 or 1 into one ``document, words, toxic`` row per sentence."""
    tokenize_udf = F.arrow_udf(
        lambda texts: to_list_array(*tokenize_words(texts)), "array<string>"
    )
    chunk_starts = F.sequence(F.lit(1), F.size("words"), F.lit(SENTENCE_WORDS))
    return (
        labelled_documents.select(
            F.monotonically_increasing_id().alias("document"),
            (F.col("toxic").cast("int") == 1).alias("toxic"),
            document_text(),
        )
        .withColumn("text", F.explode(F.split("text", r"[.!?]\s|\n")))
        .withColumn("words", tokenize_udf.asNondeterministic()("text"))
        .filter("size(words) > 0 AND toxic IS NOT NULL")
        .withColumn("start", F.explode(chunk_starts))
        .select(
            "document",
            F.slice("words", "start", SENTENCE_WORDS).alias("words"),
            "toxic",
        )
    )


def label_sentences(labelled_documents: DataFrame) -> DataFrame:
    """Return ``words, toxic`` for sentences whose label can be inferred from their document's.

    Every sentence of a clean document is clean. In a toxic document, only sentences containing its
    highest-scoring words are labelled toxic, and the rest are dropped. A word's evidence score is
    higher when it or its stem appears in more toxic documents and fewer clean ones.
    """
    sentences = checkpoint_and_free_shuffles(split_sentences(labelled_documents))
    words = sentences.select("*", F.posexplode("words").alias("place", "word"))
    cue_scores = (
        words.select("document", "toxic", _explode_cues())
        .distinct()
        .groupBy("cue")
        .agg(
            ((F.count_if("toxic") - 1) / (F.count_if(~F.col("toxic")) + 1)).alias(
                "evidence"
            )
        )
        .filter("evidence > 0")
    )
    doc_window = Window.partitionBy("document")
    rank = F.row_number().over(
        doc_window.orderBy(F.desc("evidence"), "sentence", "place")
    )
    is_top_ranked = rank <= F.greatest(
        F.lit(2), F.count("*").over(doc_window) * WITNESS_SHARE
    )
    is_near_max = F.col("evidence") >= _NEARLY_AS_TELLING * F.max("evidence").over(
        doc_window
    )
    top_words = (
        words.filter("toxic")
        .select(
            "document", F.xxhash64("words").alias("sentence"), "place", _explode_cues()
        )
        .join(cue_scores, "cue", "left")
        .groupBy("document", "sentence", "place")
        .agg(F.max("evidence").alias("evidence"))
        .withColumn("tells", is_top_ranked | is_near_max)
        .filter("tells")
    )
    candidates = sentences.filter("toxic").withColumn("sentence", F.xxhash64("words"))
    toxic_sentences = candidates.join(top_words, "sentence", "semi").select(
        "words", "toxic"
    )
    return toxic_sentences.union(sentences.filter("NOT toxic").select("words", "toxic"))


def _explode_cues() -> Column:
    terminated_word = F.concat("word", F.lit(" "))
    stems = (F.substring(terminated_word, 1, length) for length in _STEM_LENGTHS)
    return F.explode(F.array_distinct(F.array(terminated_word, *stems))).alias("cue")
