"""The date dimension and time-based measures."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from spendloom.functions.columns import ColumnLike
from spendloom.functions.dates import calendar_columns
from spendloom.functions.money import (
    cast_to_total,
    coalesce_zero,
    relative_change,
    total,
)
from spendloom.operators.ledger import filter_usable_rows
from spendloom.operators.summaries import ACCOUNT, summarise


def calendar_table(ledger: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day of every calendar year the ledger spans."""
    date_range_df = ledger.agg(
        F.min("txn_date").alias("first"), F.max("txn_date").alias("last")
    )
    years_df = date_range_df.select(
        F.explode(F.sequence(F.year("first"), F.year("last"))).alias("year")
    )
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    days_in_year = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    offsets_df = years_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), days_in_year - 1))
    )
    dates_df = offsets_df.select(
        F.date_add(year_start, "offset").alias("calendar_date")
    )
    return dates_df.withColumns(calendar_columns("calendar_date"))


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar attributes on ``txn_date``.

    The calendar has at most 366 rows per year, so it is small enough to broadcast.
    """
    dates_df = calendar.withColumnRenamed("calendar_date", "txn_date")
    return df.join(F.broadcast(dates_df), "txn_date", "left")


def calendar_daily_spend(ledger: DataFrame) -> DataFrame:
    """Return transaction count, active accounts and spend across all accounts per calendar day."""
    daily_df = (
        summarise(ledger, "txn_date", "account_id")
        .groupBy(F.col("txn_date").alias("calendar_date"))
        .agg(
            F.sum("txns").alias("txns"),
            F.count("*").alias("active_accounts"),
            total("spent").alias("spent"),
        )
    )
    joined_df = calendar_table(filter_usable_rows(ledger)).join(
        daily_df, "calendar_date", "left"
    )
    measures = [
        coalesce_zero(name).alias(name) for name in ("txns", "active_accounts", "spent")
    ]
    return joined_df.select("calendar_date", "weekday_name", *measures)


def cumulative_window(
    by: Sequence[ColumnLike], period_col: str = "month_start"
) -> WindowSpec:
    """Return a window over a group's periods up to and including the current row."""
    window = Window.partitionBy(*by).orderBy(period_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def spend_to_date(by: Sequence[ColumnLike], period_col: str = "month_start") -> Column:
    """Return the running total of ``spent``. Expects one row per group and period."""
    return cast_to_total(F.sum("spent").over(cumulative_window(by, period_col)))


def previous_month_spend(by: Sequence[str]) -> Column:
    """Return ``spent`` for the previous calendar month, or null if that month has no row."""
    window = Window.partitionBy(*by).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag("spent").over(window))


def month_index_within(by: Sequence[str] = ACCOUNT) -> Column:
    """Return the zero-based index of the month among the group's active months."""
    return F.dense_rank().over(Window.partitionBy(*by).orderBy("month_start")) - 1


def count_active_months(by: Sequence[str] = ACCOUNT) -> Column:
    """Count the distinct months in the group's summary rows."""
    return F.size(F.collect_set("month_start").over(Window.partitionBy(*by)))


def expand_future_months(
    df: DataFrame, last_month: ColumnLike, horizon: int
) -> DataFrame:
    """Explode each row into ``step`` 1 to ``horizon``, with each step's future ``month_start``."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    steps_df = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps_df.withColumn("month_start", F.add_months(last_month, "step"))


def _fill_missing_periods(
    summary_df: DataFrame, by: Sequence[str], period_col: str
) -> DataFrame:
    """Forward-fill the gaps between a group's periods, setting ``spent`` to zero in filled rows.

    ``observed`` holds the period of the source row.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    if period_col == "month_start":
        gap = F.months_between(next_period, period_col).cast("int")
        add_periods = F.add_months
    else:
        gap = F.datediff(next_period, period_col)
        add_periods = F.date_add
    return (
        summary_df.withColumns(
            {"observed": F.col(period_col), "gap": F.coalesce(gap, F.lit(1))}
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .withColumns(
            {
                period_col: add_periods(period_col, "offset"),
                "spent": coalesce_zero(F.when(F.col("offset") == 0, F.col("spent"))),
            }
        )
    )


def mom_change(source: DataFrame, by: Sequence[str] = ACCOUNT) -> DataFrame:
    """Compute the month-over-month change in spend and its trend arrow for each calendar month.

    An empty month following a month with spend has a change of -1. The month after it has a zero
    denominator, so its change is 0.
    """
    monthly_df = _fill_missing_periods(
        summarise(source, *by, "month_start"), by, "month_start"
    )
    previous_spent = F.lag("spent").over(Window.partitionBy(*by).orderBy("month_start"))
    return (
        monthly_df.select(
            *by, "month_start", "spent", previous_spent.alias("previous_spent")
        )
        .withColumn("mom_change", relative_change("spent", "previous_spent"))
        .withColumn("arrow", F.signum("mom_change").cast("int"))
    )


def cumulative_spending(
    source: DataFrame,
    by: Sequence[str] = ACCOUNT,
    grain: Literal["day", "month"] = "day",
) -> DataFrame:
    """Return running and year-to-date totals for every period from a group's first to its last."""
    period_col = {"day": "txn_date", "month": "month_start"}[grain]
    totals_df = summarise(source, *by, period_col).withColumns(
        {
            "cumulative": spend_to_date(by, period_col),
            "year_to_date": spend_to_date([*by, F.year(period_col)], period_col),
        }
    )
    is_same_year = F.year(period_col) == F.year("observed")
    return _fill_missing_periods(totals_df, by, period_col).select(
        *by,
        F.col(period_col).alias("calendar_date" if grain == "day" else period_col),
        "spent",
        "cumulative",
        coalesce_zero(F.when(is_same_year, F.col("year_to_date"))).alias(
            "year_to_date"
        ),
    )
