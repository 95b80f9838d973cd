"""End-to-end tests for the command-line interface."""

import pytest

from spendloom.cli import main
from spendloom.jobs.csv_analysis import monthly_overview
from spendloom.sources.ledger_csv import HEADER
from tests.support import make_monthly_txns, collect_sorted_rows, write_data_folder


def test_builds_reports_and_dashboard_from_personal_csv(spark, tmp_path):
    csv_path = tmp_path / "mine.csv"
    lines = [
        "TXN-0001,2025-07-01,Food,Shop,30,Cash,90",
        "TXN-0002,2025-07-09,Food,Shop,5,Card,95",
    ]
    csv_path.write_text("\n".join([",".join(HEADER), *lines]))
    for job in ("report", "dashboard"):
        main([job, "--csv", str(csv_path), "--output", str(tmp_path / job)])
    trend_df = spark.read.parquet(str(tmp_path / "report" / "trend"))
    assert collect_sorted_rows(trend_df, "spent", "budget") == [(35, 90)]
    budget_df = spark.read.parquet(str(tmp_path / "dashboard" / "budget"))
    assert collect_sorted_rows(budget_df, "plan_total") == [(95,)] * 3


def test_analyses_published_export_against_budget_plan(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in",
        spend_ledger=make_monthly_txns([7]) + make_monthly_txns([9], account=2),
    )
    main(["publish", "--data", data_dir, "--output", str(tmp_path)])
    plan_path = tmp_path / "plan.csv"
    plan_path.write_text("account_id,category,monthly_budget\n1,Food,50\n1,Unused,25")
    source_args = ["--csv", str(tmp_path / "ledger_csv")]
    main(["report", *source_args, "--output", str(tmp_path / "report")])
    main(
        [
            "dashboard",
            *source_args,
            "--plan",
            str(plan_path),
            "--output",
            str(tmp_path / "tiles"),
        ]
    )
    trend_df = spark.read.parquet(str(tmp_path / "report" / "trend"))
    assert collect_sorted_rows(trend_df, "account_id", "spent") == [(1, 7), (2, 9)]
    budget_df = spark.read.parquet(str(tmp_path / "tiles" / "budget")).filter("is_all")
    assert collect_sorted_rows(budget_df, "account_id", "plan_total") == [
        (1, 75),
        (2, 0),
    ]


def test_analyse_quarantines_malformed_lines_and_continues(spark, tmp_path):
    # The file is synthetic and intentionally malformed.
    valid_lines = [
        "b,2025-07-01,Food,Shop,30,Cash,90",
        'a,2025-07-01,Food,"A\nB",5,Card,95',
    ]
    malformed_lines = {
        "amount": "c,2025-07-02,Food,Shop,lots,Cash,90",
        "shape": "d,2025-07-03,Food",
    }
    csv_path = tmp_path / "mine.csv"
    plan_path = tmp_path / "plan.csv"
    output_dir = tmp_path / "out"
    csv_path.write_text(
        "\n".join([",".join(HEADER), *valid_lines, *malformed_lines.values()])
    )
    plan_path.write_text("category,monthly_budget\nFood,50\nUnused,25")
    main(
        [
            "analyse",
            "--csv",
            str(csv_path),
            "--plan",
            str(plan_path),
            "--output",
            str(output_dir),
        ]
    )
    overview_df = monthly_overview(spark, str(output_dir))
    assert collect_sorted_rows(overview_df, "spent", "budget", "plan_total") == [
        (35, 90, 75)
    ]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert (
        dict(collect_sorted_rows(quarantine_df, "reason", "line_text"))
        == malformed_lines
    )


def test_query_and_stream_commands_run_on_data_folder(spark, tmp_path, capsys):
    data_dir = write_data_folder(
        tmp_path / "in", spend_ledger=make_monthly_txns([100, 300, 200])
    )
    main(["query", "range_forecast", "--data", data_dir])
    assert "400.0" in capsys.readouterr().out
    inbox_dir = f"{data_dir}/spend_ledger.parquet"
    output_dir = tmp_path / "out"
    main(["stream", "budget-alerts", "--inbox", inbox_dir, "--output", str(output_dir)])
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "alerts")), "spent"
    ) == [(200,), (300,)]


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "refresh" in capsys.readouterr().out
