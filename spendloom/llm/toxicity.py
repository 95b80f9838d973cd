"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

Training uses multiple-instance learning, where a sentence is scored by its most toxic word. Every
word of a clean sentence is a negative example, and the top-scoring word of a toxic sentence (its
witness) is a positive example, reselected on each pass (Andrews, Tsochantaridis and Hofmann,
2002). Logistic calibration maps a document's highest word margins to its score. Scores depend
only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_list_array,
    flatten_list_array,
    split_batches,
    run_offsets,
)
from spendloom.llm.corpus import (
    document_id,
    document_text,
    select_keyed_texts,
    configure_arrow_batch_size,
    checkpoint_and_free_shuffles,
    exclude_documents,
)
from spendloom.llm.sentences import WITNESS_SHARE, label_sentences, tokenize_words
from spendloom.llm.string_kernel import KernelSvm, fit_svm

TOXICITY_THRESHOLD = 0.7

_MAX_BATCH_BYTES = 5 << 20
_PASSES, _NEW_NEGATIVES, _COST = 4, 1000, 3.0
_OBFUSCATION_WEIGHT = 0.3
_CLEAN_MARGIN = -1.0
_N_MARGIN_FEATURES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic calibration of a document's margin features."""

    machine: KernelSvm
    slopes: tuple[float, ...]
    intercept: float


def held_out() -> Column:
    """Return a predicate for the deterministic third of ids held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    max_sentences: int = 60_000,
    n_landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a deterministic hash-based sample of at most ``max_documents`` documents and
    ``max_sentences`` distinct sentences per class. Rows without an id or a label are dropped, an
    id with conflicting labels counts as toxic, and an id with several texts uses the
    lexicographically smallest. If either class has no words, all texts get the same low score.
    """
    doc_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy(document_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    labelled = checkpoint_and_free_shuffles(
        documents.select(document_id(), document_text())
        .join(
            F.broadcast(_stratified_sample(doc_labels, "doc_id", max_documents)),
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    svm = fit_sentence_svm(label_sentences(labelled), max_sentences, n_landmarks)
    scored = _with_margins(labelled, svm).toArrow().sort_by("doc_id")
    margins = flatten_list_array(scored["margins"])[0].reshape(-1, _N_MARGIN_FEATURES)
    *slopes, intercept = _fit_logistic_calibration(
        margins, np.asarray(scored["toxic"], bool)
    ).tolist()
    return ToxicityModel(svm, tuple(slopes), intercept)


def fit_sentence_svm(
    sentences: DataFrame, max_sentences: int, n_landmarks: int
) -> KernelSvm:
    """Fit the SVM on a bounded sample of sentences with columns ``words, toxic``."""
    sample = _stratified_sample(sentences.distinct(), "words", max_sentences).toArrow()
    words = sample["words"].combine_chunks()
    is_toxic = np.asarray(sample["toxic"], bool)
    return _fit_multi_instance_svm(words, is_toxic, n_landmarks)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1] over all its words, without a shuffle.

    A null or empty text scores the same as one containing only clearly clean words.
    """
    texts = documents.select(document_id(), document_text())
    return _with_margins(texts, model.machine).select("doc_id", _toxicity_score(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    scored = _with_margins(select_keyed_texts(documents), model.machine)
    return exclude_documents(
        documents,
        scored.filter(_toxicity_score(model) >= threshold).select("key").distinct(),
    )


def _stratified_sample(df: DataFrame, key_column: str, n_per_class: int) -> DataFrame:
    """Return the ``n_per_class`` rows of each class with the smallest ``key_column`` hashes."""
    toxic_df, clean_df = (
        df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64(key_column))
        .limit(n_per_class)
        for label in (True, False)
    )
    return toxic_df.union(clean_df)


def _fit_multi_instance_svm(
    sentences: pa.Array, is_toxic: np.ndarray, n_landmarks: int
) -> KernelSvm:
    """Alternate between selecting training examples and refitting the SVM.

    Each pass mines hard negatives: the clean words that the previous model scored highest. The
    landmarks are the most frequent positive words and the hardest negatives.
    """
    vocabulary = pc.unique(sentences.flatten()).sort()
    if is_toxic.all() or not is_toxic.any():
        return KernelSvm.of_landmarks(vocabulary[:0], np.zeros(0), _CLEAN_MARGIN)
    word_ids = np.asarray(pc.index_in(sentences.flatten(), vocabulary))
    sentence_ids = np.asarray(pc.list_parent_indices(sentences))
    in_toxic = is_toxic[sentence_ids]
    candidates = word_ids[in_toxic]
    sentence_ids = sentence_ids[in_toxic]
    n_toxic = np.bincount(candidates, minlength=len(vocabulary))
    n_clean = np.bincount(word_ids[~in_toxic], minlength=len(vocabulary))

    clean_ids = np.flatnonzero(n_clean)
    negatives = np.random.default_rng(0).permutation(clean_ids)[:_NEW_NEGATIVES]
    margins = (n_toxic - 0.5) / (n_clean + 1)
    for _ in range(_PASSES):
        margin_order = np.lexsort((candidates, -margins[candidates], sentence_ids))
        witnesses = candidates[margin_order[run_offsets(sentence_ids)[:-1]]]
        votes = np.bincount(witnesses, minlength=len(vocabulary))
        # Filter label noise: a mislabelled sentence also has a witness, usually a harmless word.
        positives = np.flatnonzero(votes >= np.clip(n_clean + 1, 1, votes.max()))
        negatives = np.union1d(
            negatives, _top_k(clean_ids, margins[clean_ids], _NEW_NEGATIVES)
        )

        top_positives = _top_k(positives, votes[positives], n_landmarks // 2)
        hard_negatives = _top_k(
            negatives, margins[negatives], n_landmarks - len(top_positives)
        )
        examples, weights = _augment_with_obfuscations(
            vocabulary.take(positives), np.sqrt(votes[positives])
        )
        svm = fit_svm(
            pa.concat_arrays([examples, vocabulary.take(negatives)]),
            np.repeat([1.0, -1.0], [len(examples), len(negatives)]),
            _COST * np.append(weights, np.sqrt(n_clean[negatives])),
            vocabulary.take(np.union1d(top_positives, hard_negatives)),
        )
        margins = svm.margins(vocabulary)
    return svm


def _augment_with_obfuscations(
    words: pa.Array, weights: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Add down-weighted variants of each word with ``*`` inserted at each interior position."""
    examples = dict(zip(words.to_pylist(), weights))
    for word, weight in list(examples.items()):
        for pos in range(1, len(word)):
            examples[f"{word[:pos]}*{word[pos:]}"] = (
                _OBFUSCATION_WEIGHT * weight / len(word)
            )
    return pa.array(examples.keys(), words.type), np.array(list(examples.values()))


def _top_k(items: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return items[np.argsort(-scores, kind="stable")[:k]]


def _with_margins(texts: DataFrame, svm: KernelSvm) -> DataFrame:
    """Replace ``text`` with ``margins``: the top two word margins and the mean of the top 1%."""
    configure_arrow_batch_size(texts.sparkSession)
    schema = (
        texts.drop("text")
        .withColumn("margins", F.lit(None).cast("array<double>"))
        .schema
    )
    return texts.mapInArrow(partial(_summarise_margins, svm), schema)


def _summarise_margins(
    svm: KernelSvm, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        words, offsets = tokenize_words(batch["text"])
        words = words.dictionary_encode()
        margins = svm.margins(words.dictionary).clip(_CLEAN_MARGIN, 1)
        margins = margins[np.asarray(words.indices)]
        features = np.empty((len(batch), _N_MARGIN_FEATURES))
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            sorted_margins = np.sort(
                np.append(margins[start:end], [_CLEAN_MARGIN] * 2)
            )[::-1]
            k = max(2, int(WITNESS_SHARE * (end - start)))
            features[row] = (
                sorted_margins[0],
                sorted_margins[1],
                sorted_margins[:k].sum() / k,
            )
        feature_lists = to_list_array(
            features.ravel(), _N_MARGIN_FEATURES * np.arange(len(batch) + 1)
        )
        yield batch.drop_columns("text").append_column("margins", feature_lists)


def _toxicity_score(model: ToxicityModel) -> Column:
    terms = (F.col("margins")[i] * slope for i, slope in enumerate(model.slopes))
    return (1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))).alias("score")


def _fit_logistic_calibration(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression and return its slopes and intercept.

    Coefficients are regularized towards a prior of unit slopes and zero intercept, which is
    returned unchanged when there are no examples.
    """
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.append(np.ones(_N_MARGIN_FEATURES), 0)
    class_counts = np.bincount(is_toxic, minlength=2)
    weights = class_counts.min() / class_counts[is_toxic.astype(int)]
    # A fixed upper bound on the Hessian guarantees that every step improves the objective.
    inv_hessian = np.linalg.inv(
        np.eye(len(prior)) + (features.T * weights) @ features / 4
    )
    coefs = prior
    for _ in range(1000):
        residuals = is_toxic - 1 / (1 + np.exp(-features @ coefs))
        coefs = coefs + inv_hessian @ (
            (weights * residuals) @ features - (coefs - prior)
        )
    return coefs
