"""Test that skew-aware plans match naive plans without sending a skewed key to a single task."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendloom.operators import anomalies
from spendloom.operators.ledger import number_transactions
from spendloom.plans import skew
from spendloom.plans.groups import pivot_to_axis, get_cell_value
from spendloom.plans.lookup import BROADCAST_BYTES, attach
from spendloom.plans.running import number_rows, running_totals
from spendloom.queries import dashboard, measures, reports
from spendloom.sources.tables import read_ledger
from tests.support import make_df, collect_sorted_rows, make_txn

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return a DataFrame whose keys are one third 0, one third null and one third evenly spread."""
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 + 1 END AS key",
        "hash(id) AS position",
        "if(hash(id) < 0, NULL, id % 97 - 40) AS value",
    )


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("heavy_above", [0, 12, NUM_ROWS])
def test_running_totals_match_window_functions(skewed, settings, heavy_above):
    settings({skew.HEAVY_KEY_ROWS: str(heavy_above)})
    window = Window.partitionBy("key").orderBy(F.desc("position"), "id")
    expected_df = skewed.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    order_by = [F.desc("position"), "id"]
    actual_df = running_totals(
        skewed, ["key"], order_by, {"sum": "value"}, {"max": "value"}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_splits_skewed_groups_across_partitions(skewed, keys):
    assert (
        largest_task(number_rows(skewed, keys, ["id"], "n").filter("n > 0"))
        < NUM_ROWS / 5
    )


def test_duplicate_rows_are_numbered_across_partitions(spark, as_on_a_cluster):
    duplicates_df = make_df(spark, [make_txn("2025-01-01", 5)] * 12_345).repartition(16)
    numbered_df = number_transactions(duplicates_df)
    assert {row.txn_label for row in numbered_df.collect()} == {
        f"TXN-{number:04d}" for number in range(1, 12_346)
    }
    assert largest_task(numbered_df.filter("txn_label > ''")) < 12_345 / 4


@pytest.mark.parametrize("weight", [None, "count"])
@pytest.mark.parametrize("broadcast_up_to", [0, 10**6])
def test_attach_matches_left_join_without_partition_skew(
    skewed, settings, weight, broadcast_up_to
):
    settings({BROADCAST_BYTES: str(broadcast_up_to)})
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key % 5 <> 1")
    joined_df = attach(skewed, lookup_df, ["key"], weight)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left"), *joined_df.columns
    )
    assert largest_task(joined_df.filter("coalesce(count, 0) >= 0")) < NUM_ROWS / 5


def test_large_lookup_is_not_broadcast(spark, settings, capsys):
    settings({BROADCAST_BYTES: "10000"})
    df = spark.range(50)
    for width, expect_broadcast in ((10, True), (1000, False)):
        lookup_df = df.withColumn("text", F.repeat(F.lit("x"), width))
        assert (
            "Broadcast" in get_explain_output(attach(df, lookup_df, ["id"]), capsys)
        ) == expect_broadcast


def test_only_most_frequent_skewed_keys_are_collected(skewed, settings, monkeypatch):
    settings({skew.HEAVY_KEY_ROWS: "0"})
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
    top_keys_df = skewed.filter(skew.find_skewed_keys(skewed, ["key"]))
    assert collect_sorted_rows(top_keys_df.select("key").distinct()) == [(0,), (None,)]


def test_skewed_key_predicate_is_pushed_down(spark, sample_dir, settings, capsys):
    settings({skew.HEAVY_KEY_ROWS: "3000"})
    ledger = read_ledger(spark, sample_dir)
    ledger.filter(skew.find_skewed_keys(ledger, ["account_id"])).explain("formatted")
    assert re.search(
        r"PushedFilters: .*(EqualTo|In)\(account_id,", capsys.readouterr().out
    )


def test_lookup_is_pruned_to_groups_with_possible_anomalies(spark, monkeypatch):
    lookup_keys = []

    def spy_attach(rows, lookup, *args, **kwargs):
        lookup_keys.extend(collect_sorted_rows(lookup, "account_id"))
        return attach(rows, lookup, *args, **kwargs)

    monkeypatch.setattr(anomalies, "attach", spy_attach)
    rows = [
        make_txn("2025-01-01", 10 + n % 2, account=a) for a in (1, 2) for n in range(12)
    ]
    assert (
        anomalies.vendor_anomalies(
            make_df(spark, [*rows, make_txn("2025-01-01", 99)])
        ).count()
        == 1
    )
    assert lookup_keys == [(1,)]


def test_report_uses_column_pruning_and_partial_aggregation(spark, sample_dir, capsys):
    plan = get_explain_output(reports.category_totals(spark, sample_dir), capsys)
    assert (
        "struct<account_id:bigint,txn_date:date,category:string,amount:decimal(18,2)>"
        in plan
    )
    assert "partial_sum" in plan


def test_first_budget_is_selected_without_sort(spark, sample_dir, capsys):
    assert "Sort" not in get_explain_output(
        reports.monthly_trend(spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "query", [reports.top_vendors, dashboard.top_vendors_by_payment]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys, query):
    plan_lines = get_explain_output(query(spark, sample_dir), capsys).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_slice_filters_are_pushed_down(spark, sample_dir, capsys):
    measures.sliced_measures(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(payment_method,Bank Card)" in plan
    assert "LessThanOrEqual(txn_date,2025-06-30)" in plan


def test_pivot_aligns_rows_to_group_axis_in_one_shuffle(spark):
    cells_df = spark.createDataFrame(
        [
            (1, "cash", "b", 5),
            (1, None, "a", 7),
            (1, None, "c", 1),
            (2, "cash", "d", 9),
        ],
        "account long, method string, label string, spent long",
    )
    pivoted_df = pivot_to_axis(
        cells_df, ["account"], ["account", "method"], "label", ["spent"]
    )
    filled_df = pivoted_df.withColumn(
        "spent", F.transform("label", lambda label: get_cell_value(label, "spent"))
    )
    assert (
        filled_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert {
        (row.account, row.method): (row.label, row.spent) for row in filled_df.collect()
    } == {
        (1, "cash"): (["a", "b", "c"], [0, 5, 0]),
        (1, None): (["a", "b", "c"], [7, 0, 1]),
        (2, "cash"): (["d"], [9]),
    }
    assert filled_df.count() == 3
