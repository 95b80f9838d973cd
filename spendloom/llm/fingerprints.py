"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

A document is a bag of words weighted by term frequency. Each signature position holds one sample
from the bag, drawn so that two documents share the sample with probability equal to their
generalised Jaccard similarity: the sum of per-term minimum counts over the sum of maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.corpus import WORD_PATTERN, document_text

# Samples are aggregated in bands of this size to keep the generated code small.
_BAND_SIZE = 16


def fingerprint_documents(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    n_samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``keys`` and ``signature``, an array of ``n_samples`` integers.

    Words are split on ASCII whitespace and compared exactly. Identical texts have the same
    signature, as do all texts with no words, including null. Rows with the same keys and text are
    deduplicated; null keys are treated like any other value.
    """
    if n_samples <= 0 or n_samples % _BAND_SIZE:
        raise ValueError(f"n_samples must be a positive multiple of {_BAND_SIZE}")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = documents.select(
        *map(Column.alias, map(F.col, keys), key_aliases), document_text()
    )
    group_keys = [*key_aliases, "mark"]
    terms = _compute_term_weights(
        texts.withColumn("mark", F.xxhash64("text")), group_keys
    )

    bands = F.lit(list(range(n_samples // _BAND_SIZE)))
    samples = F.array(
        *(F.hash(F.min(_weighted_minhash_rank(i))) for i in range(_BAND_SIZE))
    )
    sorted_bands = F.sort_array(F.collect_list(F.struct("band", "samples")))
    return (
        terms.withColumn("band", F.explode(bands))
        .withColumn("term", F.xxhash64(F.lit(seed), "band", "term"))
        .groupBy(*group_keys, "band")
        .agg(samples.alias("samples"))
        .groupBy(*group_keys)
        .agg(F.flatten(sorted_bands["samples"]).alias("signature"))
        .select(*map(Column.alias, map(F.col, key_aliases), keys), "signature")
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of positions at which two signatures match."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    digits = F.transform(
        signature, lambda n: F.right(F.lpad(F.hex(n), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _compute_term_weights(texts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row per text and distinct term, counting within each row to avoid a shuffle."""
    hashes = F.transform(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), lambda w: F.xxhash64(w)
    )
    terms = F.col("terms")
    run_boundaries = F.filter(
        F.sequence(F.lit(0), F.size(terms)),
        lambda i: ~F.get(terms, i - 1).eqNullSafe(F.get(terms, i)),
    )
    # A text with no words has no run boundaries and yields one row with a null term of weight 1.
    weight = F.coalesce(F.col("cut") - F.get("cuts", F.col("run") - 1), F.lit(1))
    return (
        texts.select(*group_keys, F.sort_array(hashes).alias("terms"))
        .withColumn("cuts", run_boundaries)
        .select("*", F.posexplode_outer("cuts").alias("run", "cut"))
        .filter(~F.col("run").eqNullSafe(0))
        .select(
            *group_keys,
            F.get(terms, F.col("cut") - 1).alias("term"),
            weight.alias("weight"),
        )
    )


def _weighted_minhash_rank(sample_index: int) -> Column:
    """Return a weighted term's rank for one sample; the term with the minimum rank is selected.

    The method draws r and c from Gamma(2, 1) and b from U(0, 1), quantises the weight to the step
    t = floor(ln(weight) / r + b), and ranks the term by c / exp(r * (t - b + 1)). With uniform
    u1..u4, r = -ln(u1 u2), c = -ln(u3 u4) and b = -ln(u1) / r have exactly these distributions,
    and the rank becomes c * u2 * (u1 u2)^t. Usually t is 0, which avoids the extra logarithms.
    Equal ranks imply the same term and step, so the minimum rank itself identifies the sample.
    """
    u1, u2, u3, u4 = (
        f"(xxhash64(term ^ {4 * sample_index + draw}) * {2.0**-64!r}D + 0.5D)"
        for draw in range(4)
    )
    step = f"floor(try_divide(ln({u1} / weight), ln({u1} * {u2})))"
    step_factor = f"IF(weight = 1 OR weight * {u2} < 1, 1D, pow({u1} * {u2}, {step}))"
    return F.expr(f"-ln({u3} * {u4}) * {u2} * {step_factor}")
