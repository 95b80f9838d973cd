"""Test streaming jobs with duplicate deliveries, irregular micro-batches and failures."""

import itertools
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendloom.operators.ledger import REQUIRED_COLUMNS
from spendloom.streaming.anomalies import DailyAnomalies
from spendloom.streaming.ingest import LedgerIngest, StatementLoad
from tests.support import (
    arrow_table,
    make_df,
    collect_sorted_rows,
    read_stored_rows,
    make_txn,
    filter_usable_rows,
)

_file_numbers = itertools.count()


def write_input_batch(job, input_dir, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, job.schema), input_dir / f"{next(_file_numbers)}.parquet"
    )


def out_of_order_batches(data_dir):
    rows = read_stored_rows(data_dir)
    return [rows[:900], rows[900:2500] + rows[:50], rows[2500:] + rows[::40]]


def posting_order_batches(data_dir):
    """Return batches in posting order, split at a ``posted_at`` tie, with some rows redelivered."""
    rows = sorted(
        read_stored_rows(data_dir), key=lambda r: (r["posted_at"], r["transaction_id"])
    )
    tie_idx = next(
        n for n in range(1000, 2000) if rows[n - 1]["posted_at"] == rows[n]["posted_at"]
    )
    batches = [
        rows[:tie_idx],
        rows[tie_idx:2200] + rows[tie_idx - 30 : tie_idx],
        rows[2200:] + rows[:2200:40],
    ]
    return [random.Random(1).sample(batch, len(batch)) for batch in batches]


def reversed_line_batches(data_dir):
    lines = read_stored_rows(data_dir, "statement_lines")[::-1]
    return [lines[:100] + lines[:5], lines[100:350], lines[350:] + lines[::30]]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates a job and a function to process one batch and return that job."""

    def start_job(job_class):
        job = job_class(spark, str(tmp_path / "out"))

        def process_batch(rows):
            write_input_batch(job, tmp_path / "inbox", rows)
            job.drain(str(tmp_path / "inbox"))
            return job

        return process_batch

    return start_job


def test_quarantines_each_invalid_transaction_once(feed, awkward_dir):
    *_, job = map(feed(LedgerIngest), out_of_order_batches(awkward_dir))
    rows = read_stored_rows(awkward_dir)
    invalid_ids = {r["transaction_id"] for r in rows} - {
        r["transaction_id"] for r in filter_usable_rows(rows)
    }
    quarantined = job.quarantine.read().collect()
    assert sorted(row.transaction_id for row in quarantined) == sorted(invalid_ids)
    for row in quarantined:
        assert row.missing_fields == [
            name for name in REQUIRED_COLUMNS if row[name] is None
        ]


def test_statement_table_counts_match_load_status(feed, awkward_dir):
    *_, job = map(feed(StatementLoad), reversed_line_batches(awkward_dir))
    status = job.result().collect()
    assert job.transactions.read().count() == sum(row.good_lines for row in status)
    assert job.quarantine.read().count() == sum(row.bad_lines for row in status)


def test_routes_transaction_for_finalised_day_to_late_table(feed):
    process_batch = feed(DailyAnomalies)
    process_batch([make_txn("2025-01-02", 10), make_txn("2025-01-20", 10)])
    job = process_batch([make_txn("2025-01-02", 999)])
    assert collect_sorted_rows(job.too_late.read(), "amount") == [(999,)]
    assert collect_sorted_rows(job.recent.read(), "amount") == [(10,), (10,)]


def test_accepts_late_rows_within_seven_day_watermark(feed):
    process_batch = feed(DailyAnomalies)
    baseline_rows = [make_txn(date(2025, 1, day), 10 + day % 3) for day in range(1, 21)]
    future_txn = make_txn(
        "2031-01-01", 10, account=2, posted_at=datetime(2025, 1, 28, 8)
    )
    assert (
        process_batch([*baseline_rows, make_txn("2025-01-21", 90), future_txn])
        .result()
        .collect()
        == []
    )

    on_time_txn = make_txn("2025-01-21", 5, posted_at=datetime(2025, 1, 28, 23, 59))
    late_txn = make_txn("2025-01-21", 1000, posted_at=datetime(2025, 1, 29))
    assert process_batch([on_time_txn]).result().collect() == []
    job = process_batch([late_txn, late_txn])
    assert collect_sorted_rows(job.result(), "txn_date", "amount") == [
        (date(2025, 1, 21), 95)
    ]
    assert collect_sorted_rows(job.too_late.read(), "transaction_id") == [
        (late_txn["transaction_id"],)
    ]
    assert job.recent.read().filter("account_id = 1").count() == 14

    job.finish()
    with pytest.raises(StreamingQueryException, match="finished"):
        process_batch([make_txn("2025-02-01", 1)])


@pytest.mark.parametrize("account", [1, 2])
def test_single_future_posting_does_not_advance_watermark(feed, account):
    process_batch = feed(DailyAnomalies)
    process_batch([make_txn("2031-01-01", 10, account=account)])
    baseline_rows = [make_txn(date(2025, 1, day), 10 + day % 3) for day in range(1, 21)]
    job = process_batch(
        [*baseline_rows, make_txn("2025-01-21", 900), make_txn("2025-01-29", 10)]
    )
    assert job.too_late.read().count() == 0
    assert collect_sorted_rows(job.result(), "txn_date", "amount") == [
        (date(2025, 1, 21), 900)
    ]


def test_deduplication_prunes_scan_by_posting_time(spark, feed, capsys):
    rows = [make_txn(date(2025, month, 1), 5) for month in range(1, 11)]
    job = feed(LedgerIngest)(rows)
    new_df = job.first_deliveries(make_df(spark, [rows[0], rows[-1]]), 1, job.ledger)
    assert len(new_df.inputFiles()) == 2 and new_df.count() == 0
    new_df.explain("formatted")
    assert "LessThanOrEqual(posted_at,2025-01-01T12:00)" in capsys.readouterr().out
