"""Mix sources to target weights by hash-based sampling, without sorting any documents.

A source's target consists of a number of full passes over it plus a remainder. Every document has
a deterministic sampling hash (``draw``), and the remainder is filled by the documents whose hash is
below the source's threshold. Histograms of word counts by hash prefix locate the bucket that
contains the threshold, and only that bucket is refined further. Because the hashes are fixed, the
samples for different budgets are nested: a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.corpus import WORD_PATTERN, document_id, document_text
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.plans.running import number_rows

_DRAW_BITS, _BUCKET_BITS = 60, 10


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources in code point order, null last."""
    sources = materialize(documents.select("source").distinct())
    ranked = number_rows(sources, [], [F.asc_nulls_last("source")], "rank")
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(pattern)), pattern_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each mix samples each row of ``documents``, which needs a ``source``.

    Returns ``doc_id, source, budget, size, source_size, target, copies, taken`` for every row and
    budget. Sizes count words separated by ASCII whitespace. A budget is a fraction of the total
    word count, allocated to sources by their ``weights``. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed among the other sources; any excess
    left once all are capped goes unused.

    Documents are sampled whole, so a source misses its target by at most half the document at its
    threshold. Duplicate rows have the same hash and are included or excluded together. Null is a
    regular source. A source without a positive weight is not sampled, and multiple weights for the
    same source are summed.
    """
    sizes = _measure_documents(documents, seed)
    quotas = _compute_quotas(sizes, weights, budgets, max_repeats)
    quota = F.struct("budget", "source_size", "target", "passes", "threshold")
    quotas_by_source = quotas.groupBy("source_key").agg(
        F.collect_list(quota).alias("quotas")
    )
    return (
        attach(sizes, quotas_by_source, ["source_key"])
        .select("doc_id", "source_key.source", "size", "draw", F.inline("quotas"))
        .select(
            "doc_id", "source", "budget", "size", "source_size", "target", _copy_count()
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    quotas = _compute_quotas(
        _measure_documents(documents, seed), weights, [budget], max_repeats
    )
    rows = documents.select(
        F.struct("*").alias("row"), _source_key(), _sampling_hash(seed)
    )
    return (
        attach(rows, quotas, ["source_key"])
        .select(
            "row", F.explode(F.array_repeat(F.lit(True), _copy_count().cast("int")))
        )
        .select("row.*")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")
    return F.shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw")


def _copy_count() -> Column:
    return (F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")).alias(
        "copies"
    )


def _measure_documents(documents: DataFrame, seed: int) -> DataFrame:
    word_count = (
        F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(
        documents.select(document_id(), _source_key(), word_count, _sampling_hash(seed))
    )


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute the ``target``, full ``passes`` and ``threshold`` for each source and budget."""
    if not budgets or min(budgets) < 0 or max_repeats <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_repeats"
        )
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
    )
    levels = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(_solve_water_level(sources, budget)).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    targets = (
        sources.select("*", F.inline(F.array(*levels)))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .withColumn(
            "passes",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("wanted", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    thresholds = _find_sampling_thresholds(sizes, targets.filter("wanted > 0"))
    return targets.join(thresholds, ["source_key", "budget"], "left").fillna(
        {"threshold": 0}
    )


def _solve_water_level(sources: DataFrame, budget: float) -> float:
    """Find, by water-filling, the words per unit weight at which capped targets sum to the budget."""
    level, n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= level * F.col("weight")
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                budget * F.sum("source_size")
                - F.sum(F.col("cap") * is_capped.cast("int"))
            ).alias("words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight:
            return level
        level = totals.words / totals.weight
        n_capped = totals.n_full


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples ``wanted`` words for each source and budget."""
    rows = sizes.filter("size > 0").select("source_key", "size", "draw")
    targets = targets.select("source_key", "budget", "wanted", F.lit(0).alias("parent"))
    bucket_window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    words_before = F.sum("words").over(bucket_window) - F.col("words")
    thresholds = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        rows = rows.withColumn("bucket", F.shiftright("draw", shift))
        histogram = rows.groupBy("source_key", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        boundaries = materialize(
            histogram.withColumn("parent", F.shiftright("bucket", _BUCKET_BITS))
            .join(targets, ["source_key", "parent"])
            .withColumn("wanted", F.col("wanted") - words_before)
            .filter("wanted >= 0 AND wanted < words")
        )
        # Include a bucket with a single hash value if that brings the total closer to the target.
        threshold = F.expr("low + CAST(2 * wanted >= words AS long)").alias("threshold")
        thresholds.append(
            boundaries.filter("low = high").select("source_key", "budget", threshold)
        )

        unresolved = boundaries.filter("low < high")
        if unresolved.isEmpty():
            break
        targets = unresolved.select(
            "source_key", "budget", "wanted", F.col("bucket").alias("parent")
        )
        unresolved_buckets = unresolved.select(
            "source_key", "bucket", F.lit(True).alias("open")
        ).distinct()
        boundary_rows = attach(
            rows, unresolved_buckets, ["source_key", "bucket"]
        ).filter("open")
        rows = materialize(boundary_rows.drop("open"))
    return reduce(DataFrame.union, thresholds)
