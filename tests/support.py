"""Test helpers for building small tables and comparing results."""

import itertools
import math
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendloom.sources import schemas

_transaction_ids = itertools.count(1)


def money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def make_txn(
    day, amount, category="Food", *, account=1, budget=100, method="Card", **overrides
):
    """Build a ledger row with a unique ID, posted at noon on the transaction date by default."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "transaction_id": next(_transaction_ids),
        "account_id": account,
        "txn_date": day,
        "category": category,
        "vendor": "Shop",
        "amount": money(amount),
        "payment_method": method,
        "budget_allocated": money(budget),
        "posted_at": datetime.combine(day or date(2025, 1, 1), time(12)),
        **overrides,
    }


def month(offset):
    """Return the first day of the month ``offset`` months after January 2024."""
    return date(2024 + offset // 12, offset % 12 + 1, 1)


def make_monthly_txns(amounts, category="Food", **overrides):
    """Build one transaction per month from January 2024; a ``None`` amount skips that month."""
    return [
        make_txn(month(offset), amount, category, **overrides)
        for offset, amount in enumerate(amounts)
        if amount is not None
    ]


def arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.LEDGER_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_data_folder(data_dir, files=3, **tables):
    """Write each input table as ``files`` Parquet files; tables not provided are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            pq.write_table(
                arrow_table(rows[part::files], schema), table_dir / f"{part}.parquet"
            )
    return str(data_dir)


def read_stored_rows(data_dir, table_name="spend_ledger"):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def filter_usable_rows(rows):
    return [r for r in rows if None not in (r["txn_date"], r["category"], r["amount"])]


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _row_sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [(value is None, type(value).__name__, value) for value in non_float_values]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def collect_single_row(df):
    (row,) = df.collect()
    return row


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order: floats within ``tolerance``, other values exactly."""

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
