"""Test source readers, shared and staging folders, and incrementally written batch tables."""

from datetime import date
from pathlib import PurePosixPath
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from spendloom.operators.ledger import numbered_to_ledger
from spendloom.sources import batches
from spendloom.sources.batches import TABLE_BUCKETS, BatchTable
from spendloom.sources.ledger_csv import HEADER, read_statement
from spendloom.sources.schemas import LEDGER_SCHEMA
from spendloom.sources.storage import commit_staged_folder, get_shared_folder
from spendloom.sources.tables import to_ledger, uniform_budget_plans
from tests.support import money, collect_sorted_rows

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_to_ledger_maps_columns_to_ledger_schema(spark):
    sales = spark.createDataFrame(
        [(7, "2025-03-01", "Food", 2.5)], ["id", "day", "kind", "amount"]
    )
    ledger = to_ledger(
        sales, transaction_id="id", account_id=F.lit(1), txn_date="day", category="kind"
    )
    assert ledger.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LEDGER_SCHEMA
    ]
    assert collect_sorted_rows(ledger) == [
        (7, 1, date(2025, 3, 1), "Food", None, money(2.5), None, None, None)
    ]
    with pytest.raises(ValueError, match="price"):
        to_ledger(sales, price="amount")


def test_uniform_budget_plan_applies_to_each_distinct_account(spark):
    accounts = spark.createDataFrame([(1,), (1,), (2,)], "account_id bigint")
    plans = uniform_budget_plans(accounts, {"Rent": 850, "Food": money(12.5)})
    budgets = [("Food", 12.5), ("Rent", 850)]
    assert collect_sorted_rows(plans) == [
        (account, *budget) for account in (1, 2) for budget in budgets
    ]


def write_statement_csv(tmp_path, *lines):
    path = tmp_path / "ledger.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_reads_csv_statement_as_single_account_ledger(spark, tmp_path):
    path = write_statement_csv(
        tmp_path, ",".join(HEADER), 'TXN-0012,2025-07-01,Food,"A, B",4.2,Cash,90'
    )
    assert collect_sorted_rows(
        numbered_to_ledger(read_statement(spark, path, account_id=3))
    ) == [(12, 3, date(2025, 7, 1), "Food", "A, B", money(4.2), "Cash", 90, None)]


# Both files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "lines",
    [
        [",".join(HEADER), "TXN-0001,2025-07-01,Food,Shop,lots,Cash,90"],
        [",".join(reversed(HEADER)), "TXN-0001,2025-07-01,Food,Shop,4.2,Cash,90"],
    ],
)
def test_malformed_csv_fails_fast(spark, tmp_path, lines):
    with pytest.raises(Py4JJavaError):
        read_statement(spark, write_statement_csv(tmp_path, *lines)).collect()


def make_fake_session(master, **conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))


def test_commit_staged_folder_fails_if_destination_exists(spark, tmp_path):
    for name in ("staged", "taken"):
        (tmp_path / name).mkdir()
    with pytest.raises(OSError):
        commit_staged_folder(spark, str(tmp_path / "staged"), str(tmp_path / "taken"))


def list_input_folders(df):
    return sorted(
        {"/".join(PurePosixPath(path).parts[-3:-1]) for path in df.inputFiles()}
    )


def test_append_is_idempotent_and_enforces_batch_order(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, bucket="key")
    assert table.read().collect() == []
    for batch_id, value in [(0, "a"), (0, "again"), (1, "b")]:
        table.append(batch_id, spark.createDataFrame([(1, value)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(
        table.read_matching(table.read(), ["key"], before=1)
    ) == [(1, "a")]
    with pytest.raises(ValueError, match="out of order"):
        table.append(3, table.read())

    # Simulate a crash in batch 2: the data is written but the commit marker is truncated.
    spark.createDataFrame([(1, "unfinished")], KEY_VALUE_SCHEMA).write.parquet(
        str(tmp_path / "batch=2")
    )
    batches.write_marker(spark, str(tmp_path / "_after_even"), '{"batches": 3, "fol')
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "b")]
    table.append(2, spark.createDataFrame([(1, "c")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "b"), (1, "c")]


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, bucket="key")
    expected = {}
    for batch_id, keys in enumerate([(1, 2, 3), (2,), (3, 4), (), (1, 4)]):
        changes = {
            key: [(key, f"{batch_id}{suffix}") for suffix in "ab"] for key in keys
        }
        table.upsert(
            batch_id,
            spark.createDataFrame(sum(changes.values(), []), KEY_VALUE_SCHEMA),
            ["key"],
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(sum(expected.values(), []))
    table.upsert(
        5, table.read().limit(0), ["key"], cleared=table.read().filter("key > 1")
    )
    assert collect_sorted_rows(table.read()) == expected[1]


def test_single_key_batch_reads_and_writes_only_its_partition(
    spark, tmp_path, settings
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, bucket="key")
    settings({TABLE_BUCKETS: "20"})
    table.upsert(
        0, spark.range(1000).selectExpr("id AS key", "'old' AS value"), ["key"]
    )
    settings({TABLE_BUCKETS: "3"})

    update_df = spark.createDataFrame([(7, "new")], "key int, value string")
    for batch_id in (1, 2, 3):
        matched_df = table.read_matching(update_df, ["key"], before=batch_id)
        assert len(list_input_folders(matched_df)) == matched_df.count() == 1
        table.upsert(batch_id, update_df, ["key"])
        assert len(list(tmp_path.glob(f"batch={batch_id}/part=*"))) == 1
        assert len(list_input_folders(table.read())) == 20
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 999),
    ]


def test_compaction_bounds_folder_count_per_month_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_FOLDERS", 3)
    table = BatchTable(spark, str(tmp_path), "day date, n int", month="day")
    rows = [(date(2025, month, n + 1), n) for n, month in enumerate([1] + [2] * 7)]
    for batch_id, row in enumerate(rows):
        table.append(batch_id, spark.createDataFrame([row], table.schema))
    assert collect_sorted_rows(table.read()) == rows
    assert list_input_folders(table.read()) == [
        "batch=0/part=2025-01-01",
        "batch=4/part=2025-02-01",
        "batch=7/part=2025-02-01",
    ]
