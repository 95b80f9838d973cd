"""Per-account report tables by month, category, weekday, payment method and vendor."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import WEEKDAYS, weekday_name
from spendloom.functions.labels import format_spend_with_count
from spendloom.functions.money import (
    cast_to_total,
    difference,
    coalesce_zero,
    safe_divide,
    total,
)
from spendloom.operators.summaries import (
    ACCOUNT,
    ACCOUNT_CATEGORY,
    ACCOUNT_MONTH,
    CATEGORY_MONTH,
    as_summary,
    repartition_by_account,
    summarise,
)
from spendloom.plans.groups import rank_within, top_k

WEEKDAY_COLUMNS = tuple(name.lower() for name in WEEKDAYS)


def spend_rank_order(label_col: str) -> list[Column]:
    """Return a deterministic sort order: spend descending, then label by code point, nulls last."""
    return [F.desc("spent"), F.asc_nulls_last(label_col)]


def ranked_totals(
    source: DataFrame, label_col: str, by: Sequence[str] = ACCOUNT
) -> DataFrame:
    """Return spend, count and ``spend_rank`` per category, method or weekday within each group."""
    rank = rank_within(by, *spend_rank_order(label_col)).alias("spend_rank")
    return summarise(source, *by, label_col).select(
        *by, label_col, "spent", "txns", rank
    )


def _spend_and_opening_budget(source: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum spend and budget, using each category's first budget of the month, not later changes."""
    return (
        summarise(source, *CATEGORY_MONTH)
        .groupBy(*by)
        .agg(
            total("spent").alias("spent"),
            coalesce_zero(total("first_budget")).alias("budget"),
        )
    )


def monthly_trend(source: DataFrame) -> DataFrame:
    """Return monthly spend and the total budget of the categories active in that month."""
    return _spend_and_opening_budget(source, ACCOUNT_MONTH)


def category_budget_vs_actual(source: DataFrame) -> DataFrame:
    """Compare each category's spend with its budget over active months, ranked lowest spend first."""
    return _spend_and_opening_budget(source, ACCOUNT_CATEGORY).select(
        *ACCOUNT_CATEGORY,
        "budget",
        F.col("spent").alias("actual"),
        difference("spent", "budget").alias("variance"),
        (F.col("spent") > F.col("budget")).alias("over_budget"),
        rank_within(ACCOUNT, "spent", "category").alias("position"),
    )


def category_totals(source: DataFrame) -> DataFrame:
    """Rank categories by spend and compute each one's share of the account's grand total."""
    grand_total = cast_to_total(F.sum("spent").over(Window.partitionBy(*ACCOUNT)))
    ranked = ranked_totals(source, "category").withColumn("account_spent", grand_total)
    share = safe_divide("spent", "account_spent").alias("share")
    return ranked.select(
        *ACCOUNT_CATEGORY, "spent", "account_spent", share, "spend_rank"
    )


def payment_method_summary(source: DataFrame) -> DataFrame:
    """Rank payment methods by spend. Null is kept as its own group so that totals reconcile."""
    return ranked_totals(source, "payment_method")


def top_vendors(source: DataFrame, k: int = 12) -> DataFrame:
    """Return each account's top ``k`` vendors by spend across categories, with bar chart labels."""
    totals = summarise(source, *ACCOUNT, "vendor")
    return top_k(totals, ACCOUNT, spend_rank_order("vendor"), k, "spend_rank").select(
        *ACCOUNT,
        "spend_rank",
        "vendor",
        "spent",
        "txns",
        format_spend_with_count("spent", "txns").alias("label"),
    )


def _pivot_by_weekday(source: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Pivot ``value`` into one column per weekday, filling weekdays that have no rows with 0."""
    weekday_cols = [
        coalesce_zero(F.max(F.when(F.col("weekday_no") == weekday_no, value))).alias(
            name
        )
        for weekday_no, name in enumerate(WEEKDAY_COLUMNS)
    ]
    return (
        repartition_by_account(summarise(source, *by, "weekday_no"), by)
        .groupBy(*by)
        .agg(*weekday_cols)
    )


def weekday_heatmap_mean(
    source: DataFrame, by: Sequence[str] = ACCOUNT_CATEGORY
) -> DataFrame:
    """Return the mean transaction amount per group, pivoted by weekday."""
    return _pivot_by_weekday(source, by, safe_divide("spent", "txns"))


def weekday_heatmap_sum(
    source: DataFrame, by: Sequence[str] = ACCOUNT_CATEGORY
) -> DataFrame:
    """Return the total spend per group, pivoted by weekday."""
    return _pivot_by_weekday(source, by, F.col("spent"))


def month_category_matrix(source: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot monthly spend into one column per selected category, plus ``other`` for the rest.

    ``columns`` maps output column names to categories. Listing them explicitly keeps the schema
    stable when a new spelling appears in the data.
    """
    pivot_key = F.coalesce(
        *(
            F.when(F.col("category") == category, name)
            for name, category in columns.items()
        ),
        F.lit("other"),
    )
    pivot_values = [*columns, "other"]
    pivoted = (
        as_summary(source)
        .withColumn("title", pivot_key)
        .groupBy(*ACCOUNT_MONTH)
        .pivot("title", pivot_values)
        .agg(total("spent"))
    )
    return pivoted.withColumns({name: coalesce_zero(name) for name in pivot_values})


def expensive_weekdays(source: DataFrame) -> DataFrame:
    """Rank each account's weekdays by spend and include the top category for each weekday."""
    weekday_keys = [*ACCOUNT, "weekday_no"]
    category_spend = summarise(source, *weekday_keys, "category")
    top_categories = top_k(
        category_spend, weekday_keys, spend_rank_order("category"), 1, "place"
    ).select(
        *weekday_keys,
        F.col("category").alias("top_category"),
        F.col("spent").alias("top_category_spent"),
    )
    weekday_totals = (
        summarise(source, *weekday_keys, "txn_date")
        .groupBy(*weekday_keys)
        .agg(total("spent").alias("spent"), F.count("*").alias("spend_days"))
    )
    return weekday_totals.join(top_categories, weekday_keys).select(
        *ACCOUNT,
        weekday_name("weekday_no").alias("weekday_name"),
        "spent",
        "spend_days",
        safe_divide("spent", "spend_days").alias("spent_per_day"),
        rank_within(ACCOUNT, *spend_rank_order("weekday_no")).alias("spend_rank"),
        "top_category",
        "top_category_spent",
    )
