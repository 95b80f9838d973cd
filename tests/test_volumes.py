"""Test total and per-task shuffle volume using metrics from the Spark event log."""

import csv
import gzip
import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendloom.jobs import analytics, refresh
from spendloom.jobs.corrections import CorrectedLedger
from spendloom.jobs.csv_analysis import analyse_csv
from spendloom.jobs.ledger import publish_ledger
from spendloom.jobs.revisions import RevisedAlerts
from spendloom.operators import anomalies, measures
from spendloom.operators.ledger import number_transactions
from spendloom.plans.lookup import BROADCAST_BYTES
from spendloom.sources import batches
from spendloom.sources.ledger_csv import HEADER, write_export
from spendloom.sources.tables import read_ledger, table_path, uniform_budget_plans
from spendloom.streaming.ingest import LedgerIngest
from tests.support import month, collect_sorted_rows, make_txn, write_data_folder

ROWS, ACCOUNTS, NOISE_BYTES = 6000, 100, 512


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    """Write a ledger with 60 rows per account, unique by account, category and month."""
    rows = [
        make_txn(
            month(n % 20).replace(day=1 + n // 20),
            n,
            f"C{n // 20}",
            account=account,
            vendor=f"V{n}",
        )
        for n in range(ROWS // ACCOUNTS)
        for account in range(ACCOUNTS)
    ]
    return write_data_folder(tmp_path_factory.mktemp("volumes"), spend_ledger=rows)


@pytest.fixture
def ledger(spark, ledger_dir):
    return read_ledger(spark, ledger_dir)


@pytest.fixture
def shuffles(spark, tmp_path_factory):
    """Return a context manager that captures shuffle metrics, available after its block exits.

    ``rows`` and ``bytes`` are shuffle write totals. ``largest_task`` is the maximum number of
    shuffle rows read by one task, and ``most_sent`` the maximum one task buffered and wrote.
    """

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        context = spark._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield (metrics := SimpleNamespace())
        finally:
            context.listenerBus().waitUntilEmpty(120_000)
            context.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "events").open(encoding="utf-8") as lines:
            tasks = [
                json.loads(line)["Task Metrics"]
                for line in lines
                if '"Task Metrics"' in line
            ]
        write_metrics = [task["Shuffle Write Metrics"] for task in tasks]
        metrics.rows = sum(task["Shuffle Records Written"] for task in write_metrics)
        metrics.bytes = sum(task["Shuffle Bytes Written"] for task in write_metrics)
        metrics.largest_task = max(
            t["Shuffle Read Metrics"]["Total Records Read"] for t in tasks
        )
        metrics.most_sent = max(
            task["Shuffle Records Written"] for task in write_metrics
        )

    return capture_metrics


def make_corrections(df):
    changed_at = F.lit("2026-01-01").cast("timestamp_ntz")
    change_cols = {"change_id": F.col("transaction_id"), "changed_at": changed_at}
    return df.withColumns(
        {**change_cols, "is_delete": F.lit(False), "amount": F.lit(999)}
    )


def test_alert_revision_shuffles_only_affected_account(
    spark, ledger, tmp_path, shuffles
):
    alerts = RevisedAlerts(spark, str(tmp_path))
    alerts.store(ledger)
    with shuffles() as metrics:
        alerts.merge(
            1, make_corrections(ledger.filter("account_id = 7 AND vendor = 'V0'"))
        )
    assert metrics.rows < ROWS / 10
    budget_alerts = alerts.read().filter("kind = 'budget'")
    assert collect_sorted_rows(budget_alerts, "account_id", "status") == [(7, "raised")]


def test_csv_analyses_share_one_shuffle(ledger, tmp_path, shuffles):
    export = write_export(number_transactions(ledger), str(tmp_path / "in"))
    with shuffles() as metrics:
        analyse_csv(
            export, uniform_budget_plans(ledger, {"C0": 80}), str(tmp_path / "out")
        )
    assert metrics.rows < 1.5 * ROWS


def test_full_refresh_shuffles_ledger_at_most_twice(
    spark, ledger_dir, tmp_path, shuffles
):
    with shuffles() as metrics:
        refresh.full_refresh(spark, ledger_dir, str(tmp_path))
    assert metrics.rows < 2.5 * ROWS


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_store_and_merge_shuffle_each_row_once(
    spark, ledger, tmp_path, shuffles, settings, broadcast
):
    settings(
        {BROADCAST_BYTES: str(broadcast), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    corrected = CorrectedLedger(spark, str(tmp_path))
    with shuffles() as metrics:
        corrected.store(ledger)
        corrected.merge(1, make_corrections(ledger.filter("account_id = 7")))
    assert metrics.rows < 1.5 * ROWS
    origin_counts = corrected.read().groupBy("origin").count()
    assert collect_sorted_rows(origin_counts) == [
        ("ledger", ROWS - 60),
        ("updated", 60),
    ]


def test_copy_uses_small_input_splits_and_preserves_session_conf(
    spark, ledger_dir, monkeypatch
):
    monkeypatch.setitem(
        batches._COPY_SPLIT_CONFIG, "spark.sql.files.maxPartitionBytes", "1k"
    )
    original_conf = spark.conf.getAll
    path = table_path(ledger_dir, "spend_ledger")
    default_df = spark.read.parquet(path)
    copy_df = batches.BatchTable(
        spark, path, default_df.schema
    )._copy_session.read.parquet(path)
    assert (
        default_df.union(copy_df).rdd.getNumPartitions()
        > 5 * default_df.rdd.getNumPartitions()
    )
    assert spark.conf.getAll == original_conf


@pytest.fixture
def largest_task(ledger, shuffles, settings):
    """Return a function measuring an operator's max shuffle rows per task, targeting ROWS / 20."""
    settings(
        {
            "spark.spendloom.taskRows": str(ROWS // 20),
            "spark.sql.shuffle.partitions": "2",
        }
    )

    def measure_max_task_rows(operator):
        with shuffles() as metrics:
            operator(ledger).write.format("noop").mode("overwrite").save()
        return metrics.largest_task

    return measure_max_task_rows


def test_measure_table_scales_partitions_with_row_count(largest_task):
    assert largest_task(measures.measure_table) < ROWS / 6


def test_spending_report_shuffles_once_into_small_partitions(
    ledger, tmp_path, shuffles, settings
):
    settings({"spark.spendloom.taskRows": str(ROWS // 12)})
    with shuffles() as metrics:
        analytics.spending_report(ledger, str(tmp_path))
    assert metrics.rows < 1.5 * ROWS and metrics.largest_task < ROWS / 4


def noise():
    """Return a column of synthetic text that compresses poorly, so it dominates the row size."""
    seeds = (
        F.concat_ws("-", "transaction_id", F.lit(n)) for n in range(NOISE_BYTES // 128)
    )
    return F.concat(*(F.sha2(seed, 512) for seed in seeds))


def test_ingest_shuffles_each_row_once(spark, ledger, tmp_path, shuffles):
    job = LedgerIngest(spark, str(tmp_path))
    padded_df = ledger.withColumn("vendor", noise())
    job.process(padded_df.filter("account_id = 7"), 0)
    with shuffles() as metrics:
        job.process(padded_df.union(padded_df.filter("account_id = 8")), 1)
    assert metrics.bytes < 1.6 * ROWS * NOISE_BYTES
    assert job.result().count() == ROWS


def test_dashboard_shuffles_once_into_small_partitions(
    ledger, tmp_path, shuffles, settings
):
    settings({"spark.spendloom.taskRows": str(ROWS // 12)})
    with shuffles() as metrics:
        analytics.dashboard_data(
            ledger, uniform_budget_plans(ledger, {"C0": 80}), str(tmp_path)
        )
    assert metrics.rows < 1.5 * ROWS and metrics.largest_task < ROWS / 4


@pytest.mark.parametrize(
    "operator", [anomalies.cluster_days, anomalies.overspend_from_anomalies]
)
def test_anomaly_scoring_scales_partitions_with_row_count(largest_task, operator):
    assert largest_task(operator) < ROWS / 6


def test_days_until_budget_exceeded_scales_partitions_with_row_count(largest_task):
    assert largest_task(measures.days_until_budget_exceeded) < ROWS / 6


@pytest.fixture
def many_files(spark, ledger, tmp_path_factory, settings):
    """Return the ledger as 24 files, with the session set to read and shuffle them in one task."""
    rows = ledger.toArrow().to_pylist()
    folder = write_data_folder(
        tmp_path_factory.mktemp("files"), files=24, spend_ledger=rows
    )
    settings(
        {
            "spark.spendloom.taskRows": str(ROWS // 12),
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    return read_ledger(spark, folder)


def test_publish_uses_small_partitions_and_preserves_session_conf(
    spark, many_files, tmp_path, shuffles
):
    original_conf = spark.conf.getAll
    with shuffles() as metrics:
        published = publish_ledger(many_files, str(tmp_path))
    assert metrics.most_sent < ROWS / 4 and metrics.largest_task < ROWS / 4
    assert published.count() == ROWS and spark.conf.getAll == original_conf


def test_full_refresh_publishes_all_rows_as_gzipped_csv(spark, ledger_dir, tmp_path):
    refresh.full_refresh(spark, ledger_dir, str(tmp_path))
    records = []
    for path in tmp_path.glob("publish/ledger_csv/part-*"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == [*HEADER, "account_id"]
        records += data_rows
    assert len(records) == ROWS


def test_stores_large_ledger_without_full_shuffle(
    spark, ledger, tmp_path, shuffles, settings
):
    settings({"spark.spendloom.taskRows": str(ROWS // 3)})
    corrected = CorrectedLedger(spark, str(tmp_path))
    padded_df = ledger.withColumn("vendor", noise())
    same_ids_df = padded_df.filter("account_id = 9").withColumn(
        "category", F.lit(None).cast("string")
    )
    with shuffles() as metrics:
        corrected.store(
            padded_df.union(padded_df.filter("account_id = 8")).union(same_ids_df)
        )
    assert metrics.bytes < ROWS * NOISE_BYTES / 4
    columns = padded_df.drop("posted_at").columns
    assert collect_sorted_rows(corrected.read(), *columns) == collect_sorted_rows(
        padded_df.union(same_ids_df), *columns
    )


@pytest.mark.parametrize("job", [analytics.spending_report, analytics.measure_model])
def test_reports_bound_shuffle_write_per_task_with_large_input_splits(
    many_files, tmp_path, shuffles, job
):
    with shuffles() as metrics:
        job(many_files, str(tmp_path))
    assert metrics.most_sent < ROWS / 4


def test_dashboard_bounds_shuffle_write_per_task_with_large_input_splits(
    many_files, tmp_path, shuffles
):
    plans = uniform_budget_plans(many_files, {"C0": 80})
    with shuffles() as metrics:
        analytics.dashboard_data(many_files, plans, str(tmp_path))
    assert metrics.most_sent < ROWS / 4
