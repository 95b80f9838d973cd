"""Test batch job outputs, idempotency and recovery from partial failures."""

import csv
from datetime import datetime

import pytest

from spendloom.jobs import analytics, refresh
from spendloom.jobs.ledger import clean_ledger, load_statements, publish_ledger
from spendloom.jobs.revisions import RevisedAlerts
from spendloom.jobs.uploads import UploadedLedgers
from spendloom.queries import equivalent_sql
from spendloom.queries import ledger as queries
from spendloom.sources import batches, outputs, schemas
from spendloom.sources.ledger_csv import HEADER
from spendloom.sources.tables import read_ledger, read_table, uniform_budget_plans
from tests.support import (
    assert_same_rows,
    make_df,
    make_monthly_txns,
    collect_sorted_rows,
    run_sql,
    read_stored_rows,
    make_txn,
    write_data_folder,
)


def assert_matches_query_sql(df, query, data_dir):
    assert_same_rows(
        collect_sorted_rows(df), run_sql(equivalent_sql(query), data_dir)[1]
    )


def dashboard(ledger, output):
    return analytics.dashboard_data(
        ledger, uniform_budget_plans(ledger, {"Food": 80}), output
    )


JOBS = {
    analytics.spending_report: "budget burn category heatmap payment trend vendor",
    analytics.anomaly_report: "daily_scores flagged_days flagged_transactions",
    analytics.spending_forecast: "category_forecasts total_forecasts",
    analytics.measure_model: "dates measures",
    dashboard: "budget category heatmap month vendor",
    clean_ledger: "ledger quarantine",
}


@pytest.mark.parametrize("job", JOBS)
def test_rerun_overwrites_only_job_tables(spark, awkward_dir, tmp_path, job):
    rerun_dir = tmp_path / "used"
    fresh_dir = tmp_path / "fresh"
    job(read_ledger(spark, awkward_dir), str(rerun_dir))
    (rerun_dir / "notes.txt").write_text("not the job's")
    ledger = make_df(spark, make_monthly_txns([5, 9, 20], account=77))
    job(ledger, str(rerun_dir))
    expected = job(ledger, str(fresh_dir))
    assert sorted(expected) == JOBS[job].split()
    assert {path.name for path in rerun_dir.iterdir()} == {
        *expected,
        "notes.txt",
        "_tables",
    }
    for name, expected_df in expected.items():
        stored_df = spark.read.parquet(str(rerun_dir / name))
        assert collect_sorted_rows(
            stored_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "job, name", [(clean_ledger, "ledger"), (publish_ledger, "ledger_csv")]
)
def test_job_refuses_to_overwrite_unmanaged_directory(spark, tmp_path, job, name):
    unmanaged_file = tmp_path / name / "theirs.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not the job's")
    with pytest.raises(FileExistsError):
        job(make_df(spark, make_monthly_txns([5])), str(tmp_path))
    assert unmanaged_file.exists()


def test_every_transaction_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    tables = clean_ledger(read_ledger(spark, awkward_dir), str(tmp_path))
    output_rows = [row for df in tables.values() for row in df.collect()]
    input_rows = read_stored_rows(awkward_dir)
    assert sorted(r.transaction_id for r in output_rows) == sorted(
        {r["transaction_id"] for r in input_rows}
    )
    assert sum(row.copies for row in output_rows) == len(input_rows)
    incomplete_row = tables["quarantine"].filter("account_id = 10").first()
    assert incomplete_row.missing_fields == ["txn_date", "category", "amount"]


def test_load_statements_quarantines_exactly_the_rejected_lines(
    spark, awkward_dir, tmp_path
):
    lines_df, files_df = (
        read_table(spark, awkward_dir, f"statement_{n}") for n in ("lines", "files")
    )
    quarantine_df = load_statements(lines_df, files_df, str(tmp_path))["quarantine"]
    rejects_df = queries.ledger_csv_rejects(spark, awkward_dir)
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        rejects_df, *quarantine_df.columns
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"shape", "date", "category", "amount", "budget"}


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, awkward_dir, tmp_path
):
    publish_ledger(read_ledger(spark, awkward_dir), str(tmp_path))
    vendor = ' a "b",\\\r\nc '
    publish_ledger(
        make_df(spark, [make_txn("2025-01-02", -3.5, vendor=vendor, method="")]),
        str(tmp_path),
    )
    records = []
    for path in tmp_path.glob("ledger_csv/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == [*HEADER, "account_id"]
        records += data_rows
    assert records == [
        ["TXN-0001", "2025-01-02", "Food", vendor, "-3.50", "", "100.00", "1"]
    ]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_refresh_resumes_from_failed_stage(spark, awkward_dir, tmp_path, monkeypatch):
    def failing_write_table(table, output, name):
        if name == "total_forecasts":
            raise OSError("power cut")
        return outputs.write_table(table, output, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(analytics, "write_table", failing_write_table)
        refresh.full_refresh(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "forecast" / "category_forecasts").exists()
    with pytest.raises(RuntimeError, match="not complete"):
        refresh.control_totals(spark, str(tmp_path))
    mtimes_before = {
        stage: get_file_mtimes(tmp_path / stage) for stage in ("publish", "report")
    }

    assert refresh.full_refresh(spark, awkward_dir, str(tmp_path)) == ["forecast"]
    assert refresh.full_refresh(spark, awkward_dir, str(tmp_path)) == []
    assert mtimes_before == {
        stage: get_file_mtimes(tmp_path / stage) for stage in mtimes_before
    }
    control_totals_df = refresh.control_totals(spark, str(tmp_path))
    assert_matches_query_sql(control_totals_df, queries.full_refresh, awkward_dir)


@pytest.mark.parametrize("status", ["", "running", "finished for input 2"])
@pytest.mark.parametrize("stopped", refresh.STAGES)
def test_control_totals_require_all_stages_finished_for_same_input(
    spark, tmp_path, stopped, status
):
    for stage in refresh.STAGES:
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "_status").write_text(
            status if stage == stopped else "finished for input 1"
        )
    with pytest.raises(RuntimeError, match="not complete"):
        refresh.control_totals(spark, str(tmp_path))


def three_analyses(ledger, output):
    budget_plan_df = ledger.sparkSession.createDataFrame(
        [("Food", 80)], "category string, monthly_budget int"
    )
    analytics.analyse_ledger(
        ledger, budget_plan_df, output, ["report", "forecast", "dashboard"]
    )


@pytest.mark.parametrize("job", [analytics.spending_report, three_analyses])
def test_ledger_is_scanned_once(spark, tmp_path, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    job(
        make_df(spark, make_monthly_txns([5, 9, 20])).mapInArrow(
            count_rows, schemas.LEDGER_SCHEMA
        ),
        str(tmp_path),
    )
    assert rows_read.value == 3


def test_clean_ledger_writes_one_file_per_small_month_partition(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        row
        for account in range(40)
        for row in make_monthly_txns([1, 2, 3], account=account)
    ]
    clean_ledger(make_df(spark, rows), str(tmp_path))
    assert len(list(tmp_path.glob("ledger/*/*.parquet"))) == 3


def test_refresh_reruns_all_stages_when_input_changes(spark, tmp_path):
    output = str(tmp_path / "out")
    for amounts in ([1], [2, 3]):
        data_dir = write_data_folder(
            tmp_path / "in", spend_ledger=make_monthly_txns(amounts)
        )
        assert refresh.full_refresh(spark, data_dir, output) == list(refresh.STAGES)
    assert collect_sorted_rows(
        refresh.control_totals(spark, output), "stage", "row_count", "spent"
    ) == [
        ("anomalies", 2, 5),
        ("dashboard", 4, 10),
        ("forecast", 3, None),
        ("publish", 2, 5),
        ("report", 2, 5),
    ]


@pytest.fixture
def after_a_crash(monkeypatch):
    """Return a helper that runs a step three times to exercise recovery and idempotency.

    The first run fails before the table's batch is marked as committed, the second
    completes, and the third replays the completed batch.
    """

    def run_with_crash_and_replay(table, step, *args):
        write_marker = batches.write_marker

        def failing_write_marker(session, path, text):
            if path.startswith(f"{table.path}/"):
                raise OSError("power cut")
            write_marker(session, path, text)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(batches, "write_marker", failing_write_marker)
            step(*args)
        step(*args)
        step(*args)

    return run_with_crash_and_replay


def test_correction_revises_alerts_for_unmodified_rows(spark, tmp_path, after_a_crash):
    baseline_txns = [make_txn("2025-01-02", 10, budget=500) for _ in range(12)]
    masked_outlier = make_txn("2025-01-02", 60, budget=500)
    extreme_outlier = make_txn("2025-01-02", 900, budget=500)
    alerts = RevisedAlerts(spark, str(tmp_path))
    alerts.store(
        make_df(
            spark,
            [
                *baseline_txns,
                masked_outlier,
                extreme_outlier,
                make_txn("2025-01-02", 200, account=2),
            ],
        )
    )

    correction = {
        **extreme_outlier,
        "account_id": 3,
        "change_id": 1,
        "changed_at": datetime(2025, 2, 1),
    }
    batch_df = make_df(
        spark, [{**correction, "is_delete": False}], schemas.CORRECTIONS_SCHEMA
    )
    after_a_crash(alerts.alerts, alerts.merge, 1, batch_df)
    assert collect_sorted_rows(
        alerts.read().drop("alert_date", "category", "transaction_id")
    ) == [
        (1, "budget", "withdrawn", 1080, None),
        (1, "transaction", "raised", None, 60),
        (1, "transaction", "withdrawn", 900, None),
        (2, "budget", "kept", 200, 200),
        (3, "budget", "raised", None, 900),
    ]


def test_only_newer_upload_replaces_ledger(spark, tmp_path, after_a_crash):
    ledgers = UploadedLedgers(spark, str(tmp_path))

    def upload(batch_id, file_id, account, day, amounts):
        file_row = {
            "file_id": file_id,
            "account_id": account,
            "uploaded_at": datetime(2025, 1, day),
        }
        line_rows = [
            {
                "file_id": file_id,
                "line_no": n,
                "line_text": f"T,2025-01-01,Food,,{amount},,",
            }
            for n, amount in enumerate(amounts, start=2)
        ]
        files_df = make_df(spark, [file_row], schemas.STATEMENT_FILES_SCHEMA)
        lines_df = make_df(spark, line_rows, schemas.STATEMENT_LINES_SCHEMA)
        after_a_crash(ledgers.ledgers, ledgers.load, batch_id, files_df, lines_df)
        return collect_sorted_rows(ledgers.transactions(), "account_id", "amount")

    assert upload(0, 10, 1, 5, [1, 2]) == [(1, 1), (1, 2)]
    loaded_rows = upload(1, 20, 2, 5, [7])
    assert loaded_rows == [(1, 1), (1, 2), (2, 7)]
    assert upload(2, 11, 1, 4, [9]) == loaded_rows
    assert upload(3, 10, 1, 5, [1, 2]) == loaded_rows
    assert upload(4, 12, 1, 6, []) == [(2, 7)]
    status = collect_sorted_rows(
        ledgers.status(), "account_id", "file_id", "replaced_files", "txns"
    )
    assert status == [(1, 12, 2, 0), (2, 20, 0, 1)]
