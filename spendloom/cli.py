"""Command-line interface for batch jobs, streaming jobs and predefined queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import analytics
from spendloom.jobs.csv_analysis import analyse_csv
from spendloom.jobs.ledger import clean_ledger, load_statements, publish_ledger
from spendloom.jobs.refresh import full_refresh
from spendloom.operators.budgets import latest_budgets
from spendloom.operators.ledger import numbered_to_ledger
from spendloom.policy import GRID_STEPS
from spendloom.queries import all_queries
from spendloom.session import build_session
from spendloom.sources.ledger_csv import read_plan, read_statement
from spendloom.sources.outputs import write_table
from spendloom.sources.tables import read_ledger, read_table
from spendloom.streaming.anomalies import DailyAnomalies, TransactionAlerts
from spendloom.streaming.budgets import BudgetAlerts, MonthlyBudget
from spendloom.streaming.ingest import LedgerIngest, StatementLoad

_LEDGER_JOBS = {
    "report": analytics.spending_report,
    "anomalies": analytics.anomaly_report,
    "measures": analytics.measure_model,
    "clean": clean_ledger,
    "publish": publish_ledger,
}

_STREAMS = {
    "ledger": LedgerIngest,
    "statements": StatementLoad,
    "monthly-budget": MonthlyBudget,
    "budget-alerts": BudgetAlerts,
    "transaction-alerts": TransactionAlerts,
    "daily-anomalies": DailyAnomalies,
}

_DATA_HELP = "folder that holds the input tables as <name>.parquet"
_CSV_HELP = "one person's ledger as a seven-column CSV file, or a published export"
_PLAN_HELP = (
    "CSV file with the columns category,monthly_budget, or account_id before these"
)
_OUTPUT_HELP = "folder in which the result tables are written"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, doc_source=None) -> argparse.ArgumentParser:
        summary = (doc_source or handler).__doc__.splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=handler is not _run_query, help=_OUTPUT_HELP
        )
        return subparser

    ledger_parsers = [
        add_command(name, _run_ledger_job, job) for name, job in _LEDGER_JOBS.items()
    ]
    forecast = add_command("forecast", _run_forecast, analytics.spending_forecast)
    forecast.add_argument(
        "--grid-steps",
        type=int,
        default=GRID_STEPS,
        help="100 estimates weights in hundredths",
    )
    dashboard = add_command("dashboard", _run_dashboard, analytics.dashboard_data)
    dashboard.add_argument("--plan", help=_PLAN_HELP)
    for subparser in [*ledger_parsers, forecast, dashboard]:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help=_DATA_HELP)
        source_group.add_argument("--csv", help=_CSV_HELP)

    analyse = add_command("analyse", _run_analyse, analyse_csv)
    analyse.add_argument("--csv", required=True, help=_CSV_HELP)
    analyse.add_argument("--plan", required=True, help=_PLAN_HELP)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    load = add_command("load", _run_load, load_statements)
    for subparser in (query, load, add_command("refresh", _run_refresh, full_refresh)):
        subparser.add_argument("--data", required=True, help=_DATA_HELP)

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=list(_STREAMS))
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def _load_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return numbered_to_ledger(read_statement(spark, args.csv))
    return read_ledger(spark, args.data)


def _run_ledger_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _LEDGER_JOBS[args.command](_load_ledger(spark, args), args.output)


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    analytics.spending_forecast(_load_ledger(spark, args), args.output, args.grid_steps)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    ledger = _load_ledger(spark, args)
    if args.plan:
        plans = read_plan(spark, args.plan)
    else:
        plans = (
            latest_budgets(ledger)
            if args.csv
            else read_table(spark, args.data, "budget_plans")
        )
    analytics.dashboard_data(ledger, plans, args.output)


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    analyse_csv(args.csv, read_plan(spark, args.plan), args.output)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_table(spark, args.data, "statement_lines")
    load_statements(lines, read_table(spark, args.data, "statement_files"), args.output)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    stages = full_refresh(spark, args.data, args.output)
    print(f"Ran: {', '.join(stages)}" if stages else "Everything is up to date.")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a query's result, or show its first rows if there is no output folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a stream, and stop once it has caught up unless told to keep running."""
    job = _STREAMS[args.name](spark, args.output)
    if args.every:
        job.start(args.inbox, processingTime=args.every).awaitTermination()
    else:
        job.drain(args.inbox)
