"""Analyses across all accounts, where every group is large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import (
    cast_to_total,
    difference,
    coalesce_zero,
    rounded_quotient,
    safe_divide,
    total,
)
from spendloom.operators.measures import total_spending
from spendloom.operators.periods import count_active_months
from spendloom.operators.reports import spend_rank_order
from spendloom.operators.summaries import (
    ACCOUNT,
    ACCOUNT_CATEGORY,
    CATEGORY_MONTH,
    as_summary,
    summarise,
)
from spendloom.plans.groups import repartition_by_group, rank_within
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.plans.running import number_rows, running_totals


def vendor_ranking(source: DataFrame) -> DataFrame:
    """Rank all vendors by spend, including each vendor's average transaction amount."""
    totals_df = total_spending(source, ["vendor"])
    ranked_df = number_rows(totals_df, [], spend_rank_order("vendor"), "spend_rank")
    return ranked_df.select("spend_rank", *totals_df.columns)


def category_peer_percentiles(source: DataFrame) -> DataFrame:
    """Compute each account's percentile rank by monthly spend among the accounts in a category.

    Percentiles are exact. They come from a cumulative count over each category's distinct burn
    rates, so a skewed category or frequent rate is never sorted in a single task.
    """
    burn_rate = cast_to_total(rounded_quotient(total("spent"), F.max("months"), 2))
    rates_df = materialize(
        summarise(source, *CATEGORY_MONTH)
        .withColumn("months", count_active_months())
        .groupBy(*ACCOUNT_CATEGORY)
        .agg(burn_rate.alias("burn_rate"))
    )
    rate_keys = ["category", "burn_rate"]
    counts_df = rates_df.groupingSets([rate_keys, ["category"]], *rate_keys).agg(
        F.count("*").alias("tied")
    )
    # The category subtotal has a null rate, so it sorts first and the running max propagates it.
    account_count = F.when(F.isnotnull("burn_rate"), F.col("tied"))
    sum_exprs = {"at_most": account_count}
    max_exprs = {"peers": "tied"}
    cumulative_df = materialize(
        running_totals(counts_df, ["category"], ["burn_rate"], sum_exprs, max_exprs)
    )
    is_median = F.expr("2 * at_most >= peers AND 2 * (at_most - tied) < peers")
    medians_df = cumulative_df.filter(is_median).select(
        "category", "peers", F.col("burn_rate").alias("peer_median")
    )
    percentiles_df = cumulative_df.select(
        *rate_keys, safe_divide("at_most", "peers").alias("percentile")
    )
    joined_df = attach(
        attach(rates_df, percentiles_df, rate_keys),
        medians_df,
        ["category"],
        weight="peers",
    )
    return joined_df.select(
        *ACCOUNT_CATEGORY, "burn_rate", "peers", "percentile", "peer_median"
    )


def measure_cube(source: DataFrame) -> DataFrame:
    """Build a cube of spend and budget across all accounts by month, category and payment method.

    Each payment method shares its category's full monthly budget, so budgets are first resolved
    per account, both with and without the method. Each account is then counted only on its first
    row in each cube cell. This turns distinct counts into sums, so the cube can be rolled up from
    a pre-aggregated table with no account dimension.
    """
    method_keys = ["by_method", "payment_method"]
    detail_keys = [*CATEGORY_MONTH, "payment_method"]
    summary_df = (
        as_summary(source)
        .groupingSets([detail_keys, [*CATEGORY_MONTH]], *detail_keys)
        .agg(
            (F.grouping("payment_method") == 0).alias("by_method"),
            F.sum("txns").alias("txns"),
            total("spent").alias("spent"),
            coalesce_zero(F.max("max_budget")).alias("budget"),
        )
    )

    def is_first_in(*partition_cols: str) -> Column:
        order_cols = [
            name for name in ("month_start", "category") if name not in partition_cols
        ]
        return rank_within([*ACCOUNT, *method_keys, *partition_cols], *order_cols) == 1

    first_row_flags = {
        "overall": is_first_in(),
        "in_month": is_first_in("month_start"),
        "in_category": is_first_in("category"),
    }
    sum_exprs = [
        F.sum("txns").alias("txns"),
        *(total(name).alias(name) for name in ("spent", "budget")),
    ]
    preaggregated_df = (
        repartition_by_group(summary_df, ACCOUNT)
        .withColumns(first_row_flags)
        .groupBy(*method_keys, "month_start", "category")
        .agg(
            *sum_exprs,
            F.count("*").alias("in_both"),
            *(F.count_if(flag).alias(flag) for flag in first_row_flags)
        )
    )
    by_month = F.grouping("month_start") == 0
    by_category = F.grouping("category") == 0
    account_count = (
        F.when(by_month & by_category, F.sum("in_both"))
        .when(by_month, F.sum("in_month"))
        .when(by_category, F.sum("in_category"))
        .otherwise(F.sum("overall"))
    )
    grouping_sets = [[], ["month_start"], ["category"], ["month_start", "category"]]
    cube_df = preaggregated_df.groupingSets(
        [method_keys + keys for keys in grouping_sets], *method_keys, *grouping_sets[-1]
    ).agg(*sum_exprs, account_count.alias("active_accounts"))
    return cube_df.select(
        F.isnotnull("month_start").alias("by_month"),
        F.isnotnull("category").alias("by_category"),
        "by_method",
        "month_start",
        "category",
        "payment_method",
        "txns",
        "spent",
        safe_divide("spent", "txns").alias("avg_transaction"),
        "active_accounts",
        "budget",
        difference("spent", "budget").alias("variance"),
    )
