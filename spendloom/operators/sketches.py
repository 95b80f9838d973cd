"""Approximate cross-account aggregations that shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import AMOUNT_TYPE, cast_to_total
from spendloom.operators.summaries import as_summary

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_vendor_reach(ledger: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Estimate distinct accounts per vendor and month, plus an all-time row with a null month.

    The standard error is about 1% at the default sketch size, and small counts are nearly exact.
    The all-time estimate merges the monthly HyperLogLog sketches to avoid a second scan.
    """
    monthly_sketches = (
        as_summary(ledger)
        .filter(F.isnotnull("vendor"))
        .groupBy("vendor", "month_start")
        .agg(
            F.count("*").alias("txns"),
            F.hll_sketch_agg("account_id", lg_config_k).alias("accounts"),
        )
    )
    grouping_sets = [["vendor", "month_start"], ["vendor"]]
    return monthly_sketches.groupingSets(grouping_sets, "vendor", "month_start").agg(
        F.sum("txns").alias("txns"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
    )


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate amount quantiles per category and month, with rank error at most 1/``accuracy``."""
    estimates = F.percentile_approx(
        cast_to_total("amount"), list(QUANTILES.values()), accuracy
    )
    # Clamp to min/max: the sketch stores doubles, which can round amounts over 15 digits out of range.
    quantile_cols = [
        F.least(F.greatest(estimates[i], F.min("amount")), F.max("amount"))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    grouped = as_summary(ledger).groupBy("category", "month_start")
    return grouped.agg(F.count("*").alias("txns"), *quantile_cols)


def approx_frequent_vendors(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find vendors that account for at least ``min_share`` of a category's transactions.

    A frequent-items sketch with n counters has an error of at most 3.5/n of the row count. The
    sketch is sized to keep the error under 10% of ``min_share``, and the threshold is 90% of
    ``min_share``. Every qualifying vendor is therefore returned, and none below 80% of it.
    """
    threshold = 0.9 * min_share
    max_results = math.ceil(1 / (0.8 * min_share))
    num_counters = math.ceil(3.5 / (0.1 * min_share))
    frequent_items = F.call_function(
        "approx_top_k", "vendor", F.lit(max_results), F.lit(num_counters)
    )
    candidates = (
        as_summary(ledger)
        .filter(F.isnotnull("vendor"))
        .groupBy("category")
        .agg(F.count("*").alias("category_txns"), frequent_items.alias("frequent"))
        .select(
            "category",
            "category_txns",
            F.inline("frequent").alias("vendor", "approx_txns"),
        )
    )
    return candidates.filter(
        F.col("approx_txns") >= threshold * F.col("category_txns")
    ).select("category", "vendor", "category_txns", "approx_txns")
