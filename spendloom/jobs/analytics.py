"""Jobs that build the reports, alerts, forecasts, dashboard and measures from a ledger.

Each job writes its tables to named subfolders of ``output``, overwriting any previous run, and
returns the written tables keyed by name.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import WEEKDAYS, month_key
from spendloom.operators import (
    anomalies,
    dashboard,
    forecast,
    measures,
    periods,
    reports,
    trends,
)
from spendloom.operators.ledger import filter_usable_rows
from spendloom.operators.summaries import (
    ACCOUNT,
    CATEGORY_MONTH,
    SummariesByGrain,
    summaries_of_parts,
    summaries_together,
)
from spendloom.plans.lineage import all_cached, cached
from spendloom.plans.parts import union_splits, small_tasks, split_skewed_keys
from spendloom.policy import GRID_STEPS
from spendloom.sources.outputs import run_concurrently, write_table, write_tables
from spendloom.sources.storage import join_path

ANALYSES = ("report", "anomalies", "forecast", "dashboard")

_REPORT_COLUMNS = ("txns", "spent", "first_budget", "first_position")
_REPORT_GRAINS = {
    "cells": CATEGORY_MONTH,
    "weekdays": (*ACCOUNT, "category", "weekday_no"),
    "methods": (*ACCOUNT, "payment_method"),
    "vendors": (*ACCOUNT, "vendor"),
}
# Each grain is finer than the report grain of the same name, so it can be rolled up to that one.
_DASHBOARD_GRAINS = {
    "weekdays": (*ACCOUNT, "payment_method", "category", "weekday_no"),
    "methods": (*ACCOUNT, "payment_method", "month_start"),
    "vendors": (*ACCOUNT, "payment_method", "vendor"),
}


def analyse_ledger(
    ledger: DataFrame,
    plans: DataFrame,
    output: str,
    analyses: Sequence[str] = ANALYSES,
    finished: Callable[[str], None] = lambda analysis: None,
) -> None:
    """Write each analysis to its own subfolder, calling ``finished`` as each one completes.

    The ledger is scanned once and partitioned by account once. The report, forecast and
    dashboard also share their aggregates.
    """
    with small_tasks(ledger.sparkSession), ExitStack() as stack:
        with cached(filter_usable_rows(ledger)) as valid_df:
            parts = stack.enter_context(
                all_cached(split_skewed_keys(valid_df, "account_id"))
            )
        grains = _REPORT_GRAINS | _DASHBOARD_GRAINS
        summaries = stack.enter_context(
            summaries_of_parts(parts, grains, _REPORT_COLUMNS)
        )
        writers = {
            "report": partial(_write_report, summaries),
            "anomalies": partial(_write_anomalies, parts),
            "forecast": partial(_write_forecast, summaries["cells"]),
            "dashboard": partial(_write_dashboard, summaries, plans),
        }

        def run_analysis(analysis: str) -> None:
            writers[analysis](join_path(output, analysis))
            finished(analysis)

        run_concurrently(
            ledger.sparkSession, *(partial(run_analysis, name) for name in analyses)
        )


def _apply_and_union(
    operator: Callable[[DataFrame], DataFrame], parts: Sequence[DataFrame]
) -> DataFrame:
    """Apply an operator to each split and union the results. Splits must not share accounts."""
    return union_splits(map(operator, parts), "account_id")


def spending_report(ledger: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the seven report tables, from one scan of the ledger."""
    with (
        small_tasks(ledger.sparkSession),
        summaries_together(ledger, _REPORT_GRAINS, _REPORT_COLUMNS) as summaries,
    ):
        return _write_report(summaries, output)


def _write_report(summaries: SummariesByGrain, output: str) -> dict[str, DataFrame]:
    tables = {
        "trend": _apply_and_union(reports.monthly_trend, summaries["cells"]),
        "category": _apply_and_union(reports.category_totals, summaries["cells"]),
        "budget": _apply_and_union(
            reports.category_budget_vs_actual, summaries["cells"]
        ),
        "burn": _apply_and_union(trends.linear_trend_forecast, summaries["cells"]),
        "heatmap": _apply_and_union(
            reports.weekday_heatmap_mean, summaries["weekdays"]
        ),
        "payment": _apply_and_union(
            reports.payment_method_summary, summaries["methods"]
        ),
        "vendor": _apply_and_union(reports.top_vendors, summaries["vendors"]),
    }
    return write_tables(tables, output)


def build_chart_points(report: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the ``spending_report`` tables into one row per chart data point."""

    def to_points(name: str, label: Column, **series: str) -> DataFrame:
        value_cols = [
            F.col(column).cast("double").alias(title)
            for title, column in series.items()
        ]
        id_cols = [*ACCOUNT, F.lit(name).alias("report"), label.alias("label")]
        return report[name].unpivot(id_cols, value_cols, "series", "value")

    month = month_key("month_start")
    category = F.col("category")
    charts = [
        to_points("trend", month, spent="spent", budget="budget"),
        to_points("category", category, spent="spent"),
        to_points(
            "budget", category, spent="actual", budget="budget", variance="variance"
        ),
        to_points("heatmap", category, **dict(zip(WEEKDAYS, reports.WEEKDAY_COLUMNS))),
        to_points("burn", month, line="trend").filter(F.isnotnull("value")),
        to_points("payment", F.col("payment_method"), spent="spent", txns="txns"),
        to_points("vendor", F.col("vendor"), spent="spent", txns="txns"),
    ]
    return reduce(DataFrame.unionByName, charts)


def anomaly_report(ledger: DataFrame, output: str) -> dict[str, DataFrame]:
    """Run both detectors and write the flagged transactions, all daily scores and flagged days."""
    return _write_anomalies([ledger], output)


def _write_anomalies(parts: Sequence[DataFrame], output: str) -> dict[str, DataFrame]:
    detector_outputs = {
        "flagged_transactions": _apply_and_union(
            anomalies.transaction_anomalies, parts
        ),
        "daily_scores": _apply_and_union(anomalies.daily_scores, parts),
    }
    tables = write_tables(detector_outputs, output)
    flagged_days = anomalies.flagged_days(tables["daily_scores"])
    return {**tables, "flagged_days": write_table(flagged_days, output, "flagged_days")}


def spending_forecast(
    source: DataFrame, output: str, grid_steps: int = GRID_STEPS
) -> dict[str, DataFrame]:
    """Write the forecasts per category, and their totals per account."""
    return _write_forecast([source], output, grid_steps)


def _write_forecast(
    parts: Sequence[DataFrame], output: str, grid_steps: int = GRID_STEPS
) -> dict[str, DataFrame]:
    series = _apply_and_union(forecast.category_series, parts)
    forecasts = forecast.category_forecast(series, grid_steps=grid_steps)
    category_df = write_table(forecasts, output, "category_forecasts")
    totals_df = write_table(
        forecast.total_forecast(category_df), output, "total_forecasts"
    )
    return {"category_forecasts": category_df, "total_forecasts": totals_df}


def dashboard_data(
    ledger: DataFrame, plans: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write all dashboard data for every account: the four tile tables and the budget line."""
    with (
        small_tasks(ledger.sparkSession),
        summaries_together(ledger, _DASHBOARD_GRAINS, ["spent"]) as summaries,
    ):
        return _write_dashboard(summaries, plans, output)


def _write_dashboard(
    summaries: SummariesByGrain, plans: DataFrame, output: str
) -> dict[str, DataFrame]:
    tables = {
        "month": _apply_and_union(dashboard.monthly_by_payment, summaries["methods"]),
        "category": _apply_and_union(
            dashboard.category_by_payment, summaries["weekdays"]
        ),
        "heatmap": _apply_and_union(
            dashboard.heatmap_by_payment, summaries["weekdays"]
        ),
        "vendor": _apply_and_union(
            dashboard.top_vendors_by_payment, summaries["vendors"]
        ),
        "budget": _apply_and_union(
            partial(dashboard.budget_line, plans=plans), summaries["methods"]
        ),
    }
    return write_tables(tables, output)


def build_tile_points(tiles: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the ``dashboard_data`` tables into one row per tile data point."""
    null_label = F.lit(None).cast("string")

    def to_points(
        tile: str, label: Column, amount_cols: dict[str | None, str]
    ) -> DataFrame:
        structs = [
            F.struct(
                F.lit(weekday).cast("string").alias("weekday"),
                F.col(name).alias("amount"),
            )
            for weekday, name in amount_cols.items()
        ]
        id_cols = [
            *dashboard.SLICE_KEY,
            F.lit(tile).alias("tile"),
            label.alias("label"),
        ]
        return tiles[tile].select(*id_cols, F.inline(F.array(*structs)))

    charts = [
        to_points("month", month_key("month_start"), {None: "spent"}),
        to_points("category", F.col("category"), {None: "spent"}),
        to_points(
            "heatmap", F.col("category"), dict(zip(WEEKDAYS, reports.WEEKDAY_COLUMNS))
        ),
        to_points("vendor", F.col("vendor"), {None: "spent"}),
        to_points("budget", null_label, {None: "plan_total"}),
    ]
    return reduce(DataFrame.unionByName, charts)


def measure_model(ledger: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the measures table and the date dimension that reports join it to."""
    tables = {
        "measures": measures.measure_table(ledger),
        "dates": periods.calendar_table(ledger),
    }
    with small_tasks(ledger.sparkSession):
        return write_tables(tables, output)
