"""Detection of masked outliers, which larger outliers hide by inflating the baseline.

The result is equivalent to rerunning the transaction outlier detector, removing each round's
outliers, until none remain. Two properties avoid a scan of the data per round:

* The detector always removes the largest amounts, so every possible baseline covers "all amounts
  up to x". One cumulative sum over the sorted amounts yields all of them.
* Removing outliers lowers both the mean and the standard deviation. An amount is therefore
  eventually removed if and only if it and every larger amount are each an outlier against the
  baseline in which they are the maximum.

The only sequential step is a descending scan of the removed amounts to find where each round ends.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.moments import stddev_from_moments, z_score
from spendloom.functions.money import safe_divide
from spendloom.operators.ledger import exclude_fixed_costs, filter_usable_rows
from spendloom.operators.summaries import ACCOUNT_CATEGORY
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.plans.running import running_totals
from spendloom.policy import FIXED_COSTS, TRANSACTION_THRESHOLD

_GROUP_KEYS = list(ACCOUNT_CATEGORY)
_BASELINE_SCHEMA = "struct<round_no: int, mean: double, deviation: double>"


def masked_outliers(
    ledger: DataFrame,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
    leg_length: int = 100_000,
) -> DataFrame:
    """Return every transaction removed by iterative outlier detection, with its removal round.

    ``leg_length`` is the chunk size: the maximum number of distinct amounts collected into one
    row. Larger groups are processed in multiple chunks, with the same result.
    """
    if threshold < 1:
        raise ValueError(
            "below one deviation, removing an amount can raise the deviation"
        )
    txns_df = exclude_fixed_costs(filter_usable_rows(ledger), fixed).select(
        "transaction_id", *_GROUP_KEYS, "amount"
    )
    removed_df = _assign_removal_rounds(
        _chunk_candidates(_find_outlier_candidates(txns_df, threshold), leg_length),
        threshold,
        leg_length,
    )
    return (
        attach(txns_df, removed_df, [*_GROUP_KEYS, "amount"])
        .filter(F.isnotnull("round_no"))
        .distinct()
    )


def _find_outlier_candidates(txns_df: DataFrame, threshold: float) -> DataFrame:
    """Return distinct amounts that are outliers among the group's amounts up to and including them.

    ``depth`` is the number of larger distinct amounts in the group, including non-candidates.
    """
    amounts_df = materialize(
        txns_df.groupBy(*_GROUP_KEYS, "amount").agg(F.count("*").alias("copies"))
    )
    amount = F.col("amount")
    frequency = F.col("copies")
    sum_exprs = {
        "place": F.lit(1),
        "txns": frequency,
        "spent": amount * frequency,
        "squares": amount * amount * frequency,
    }
    outliers_df = (
        running_totals(amounts_df, _GROUP_KEYS, ["amount"], sum_exprs)
        .withColumn("mean", safe_divide("spent", "txns"))
        .withColumn("deviation", stddev_from_moments("txns", "spent", "squares"))
        .filter(z_score("amount", "mean", "deviation") > threshold)
    )
    group_sizes_df = amounts_df.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("places"))
    candidates_df = attach(
        materialize(outliers_df), group_sizes_df, _GROUP_KEYS, weight="places"
    )
    return candidates_df.withColumn("depth", F.col("places") - F.col("place"))


def _chunk_candidates(candidates_df: DataFrame, leg_length: int) -> DataFrame:
    """Collect each chunk's amounts into ``steps``, largest first, up to the first non-candidate."""
    candidates = F.collect_list(F.struct("depth", "amount", "mean", "deviation"))
    chunk_start = F.col("leg") * leg_length
    return (
        candidates_df.groupBy(
            *_GROUP_KEYS, F.floor(F.col("depth") / leg_length).alias("leg")
        )
        .agg(F.sort_array(candidates).alias("steps"))
        .withColumn(
            "steps", F.filter("steps", lambda x, i: x["depth"] == chunk_start + i)
        )
        .filter(F.size("steps") > 0)
    )


def _assign_removal_rounds(
    chunks_df: DataFrame, threshold: float, leg_length: int
) -> DataFrame:
    """Assign each removed amount the number and baseline of the round that removes it."""

    def is_outlier(baseline: Column, candidate: Column) -> Column:
        return (
            z_score(candidate["amount"], baseline["mean"], baseline["deviation"])
            > threshold
        )

    def update_baselines(baselines: Column, candidate: Column) -> Column:
        current = F.element_at(baselines, -1)
        next_baseline = F.struct(
            current["round_no"] + 1, candidate["mean"], candidate["deviation"]
        )
        extended = F.array_append(baselines, next_baseline.cast(_BASELINE_SCHEMA))
        return F.when(is_outlier(current, candidate), baselines).otherwise(extended)

    def assign_baseline(candidate: Column) -> Column:
        baseline = F.filter("baselines", lambda x: is_outlier(x, candidate))[0]
        return F.struct(candidate["amount"], baseline)

    chunks_df = materialize(chunks_df)
    max_chunk_index = chunks_df.agg(F.max("leg")).first()[0] or 0

    processed_dfs: list[DataFrame] = []
    for chunk_index in range(max_chunk_index + 1):
        chunk_df = chunks_df.filter(F.col("leg") == chunk_index)
        if processed_dfs:
            processed_dfs[-1] = materialize(processed_dfs[-1])
            full_chunks_df = processed_dfs[-1].filter(F.size("steps") == leg_length)
            state_df = full_chunks_df.select(
                *_GROUP_KEYS, F.element_at("baselines", -1).alias("start")
            )
            chunk_df = chunk_df.join(state_df, _GROUP_KEYS)
        else:
            chunk_df = chunk_df.withColumn(
                "start", F.expr("struct(0, NULL, NULL)").cast(_BASELINE_SCHEMA)
            )
        baselines = F.aggregate("steps", F.array("start"), update_baselines)
        processed_dfs.append(
            chunk_df.select(*_GROUP_KEYS, "steps", baselines.alias("baselines"))
        )

    removed_df = reduce(DataFrame.union, processed_dfs).select(
        *_GROUP_KEYS,
        F.inline(F.transform("steps", assign_baseline)).alias("amount", "baseline"),
    )
    return removed_df.select(
        *_GROUP_KEYS,
        "amount",
        "baseline.round_no",
        F.col("baseline.mean").alias("cat_mean"),
        z_score("amount", "baseline.mean", "baseline.deviation").alias("z"),
    )
