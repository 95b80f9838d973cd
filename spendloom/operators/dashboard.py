"""Dashboard tiles, precomputed for every value of the payment-method filter.

A slice is one filter value: all rows (``is_all``), or the rows of one method, including null.
Slices are zero-filled to the account's full axis, so chart axes stay fixed when the filter changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.money import safe_divide
from spendloom.operators.budgets import with_plan_total
from spendloom.operators.reports import (
    WEEKDAY_COLUMNS,
    spend_rank_order,
    weekday_heatmap_sum,
)
from spendloom.operators.summaries import ACCOUNT, as_summary, summarise
from spendloom.plans.groups import pivot_to_axis, get_cell_value, rank_within, top_k

SLICE_KEY = ("account_id", "is_all", "payment_method")


def _explode_slices(source: DataFrame) -> DataFrame:
    """Emit each row twice: once for its payment method's slice and once for the All slice."""
    exploded = as_summary(source).withColumn("is_all", F.explode(F.lit([True, False])))
    return exploded.withColumn(
        "payment_method", F.when(~F.col("is_all"), F.col("payment_method"))
    )


def _zero_fill_slices(
    totals: DataFrame, axis_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Zero-fill every slice so it has a row for each ``axis_col`` value in its account."""
    rows = pivot_to_axis(totals, ACCOUNT, SLICE_KEY, axis_col, value_cols).withColumn(
        axis_col, F.explode(axis_col)
    )
    return rows.select(
        *SLICE_KEY,
        axis_col,
        *(get_cell_value(axis_col, name).alias(name) for name in value_cols),
    )


def payment_method_options(source: DataFrame) -> DataFrame:
    """Return the filter options in display order: All, then the account's payment methods."""
    position = rank_within(
        ACCOUNT, F.desc("is_all"), F.asc_nulls_last("payment_method")
    )
    label = F.when(F.col("is_all"), "All").otherwise(F.col("payment_method"))
    return summarise(_explode_slices(source), *SLICE_KEY).select(
        *ACCOUNT, position.alias("position"), label.alias("label"), "is_all"
    )


def monthly_by_payment(source: DataFrame) -> DataFrame:
    """Return each slice's spend for every month in which the account has rows."""
    totals = summarise(_explode_slices(source), *SLICE_KEY, "month_start")
    return _zero_fill_slices(totals, "month_start", ["spent"])


def category_by_payment(source: DataFrame) -> DataFrame:
    """Return each slice's spend and share per category, ranked by the unfiltered totals."""
    filled = _zero_fill_slices(
        summarise(_explode_slices(source), *SLICE_KEY, "category"),
        "category",
        ["spent"],
    )
    unfiltered_spend = F.max(F.when(F.col("is_all"), F.col("spent")))
    with_sort_key = filled.withColumn(
        "order", unfiltered_spend.over(Window.partitionBy(*ACCOUNT, "category"))
    )
    return with_sort_key.select(
        *filled.columns,
        safe_divide("spent", F.sum("spent").over(Window.partitionBy(*SLICE_KEY))).alias(
            "share"
        ),
        rank_within(SLICE_KEY, F.desc("order"), "category").alias("position"),
    )


def heatmap_by_payment(source: DataFrame) -> DataFrame:
    """Return each slice's spend by category and weekday."""
    totals = weekday_heatmap_sum(_explode_slices(source), [*SLICE_KEY, "category"])
    return _zero_fill_slices(totals, "category", WEEKDAY_COLUMNS)


def top_vendors_by_payment(source: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendors by spend within each slice."""
    totals = summarise(_explode_slices(source), *SLICE_KEY, "vendor")
    return top_k(totals, SLICE_KEY, spend_rank_order("vendor"), k, "spend_rank").select(
        *SLICE_KEY, "spend_rank", "vendor", "spent"
    )


def budget_line(source: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the full planned monthly total for each slice, regardless of the filter."""
    return with_plan_total(
        summarise(_explode_slices(source), *SLICE_KEY).select(*SLICE_KEY), plans
    )
