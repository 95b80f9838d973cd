"""Summaries: mergeable ledger aggregates that can be rolled up to a coarser grain.

Most analyses start from a summary. Every column supports map-side partial aggregation, so even an
account with billions of rows shuffles only a few hundred per task. Spark prunes unused columns:

``txns``, ``spent``
    Count and sum of the usable rows.
``max_budget``, ``first_budget``
    The maximum budget and the budget of the earliest row. Every transaction repeats its category's
    monthly budget, so select one budget per category and month before summing.
``first_position``
    Sort key of the earliest row.
``day_mask``
    Bitmask of the days that have rows. Only meaningful within a single month.
``last_posted_at``
    The latest posting timestamp.

Parameters named ``source`` accept either a ledger or a summary that has the required keys.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import day_bit, month_start
from spendloom.functions.money import TOTAL_TYPE
from spendloom.operators.ledger import filter_usable_rows
from spendloom.plans.groups import repartition_by_group
from spendloom.plans.lineage import all_cached, cached
from spendloom.plans.parts import split_skewed_keys

ACCOUNT = ("account_id",)
ACCOUNT_CATEGORY = ("account_id", "category")
ACCOUNT_MONTH = ("account_id", "month_start")
CATEGORY_MONTH = ("account_id", "category", "month_start")

# Maps the name of a per-account grain to its summary, as splits with disjoint accounts.
SummariesByGrain = dict[str, list[DataFrame]]

# Encode (date, ID) as one number, because ordering by a struct would force a sort-based aggregation.
_ROW_ORDER_SQL = "CAST(unix_date(txn_date) AS DECIMAL(10, 0)) * 1E20BD + transaction_id"

# Keys whose cardinality is bounded by the calendar or by a small set of labels.
_LOW_CARDINALITY_KEYS = {
    "txn_date",
    "month_start",
    "weekday_no",
    "category",
    "payment_method",
    "is_all",
}

_MERGE_EXPRESSIONS = {
    "txns": "sum(txns)",
    "spent": f"CAST(sum(spent) AS {TOTAL_TYPE.simpleString()})",
    "max_budget": "max(max_budget)",
    "first_budget": "min_by(first_budget, first_position)",
    "first_position": "min(first_position)",
    "day_mask": "bit_or(day_mask)",
    "last_posted_at": "max(last_posted_at)",
}


def as_summary(source: DataFrame) -> DataFrame:
    """Add the summary columns to each usable ledger row. Return an existing summary unchanged."""
    if "spent" in source.columns:
        return source
    return filter_usable_rows(source).withColumns(
        {
            "month_start": month_start("txn_date"),
            "weekday_no": F.weekday("txn_date"),
            "txns": F.lit(1),
            "spent": F.col("amount"),
            "max_budget": F.col("budget_allocated"),
            "first_budget": F.col("budget_allocated"),
            "first_position": F.expr(_ROW_ORDER_SQL),
            "day_mask": day_bit("txn_date"),
            "last_posted_at": F.col("posted_at"),
        }
    )


def summarise(source: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ledger columns, ``month_start`` or ``weekday_no``. Null keys are kept."""
    summary = as_summary(source)
    return summary.groupBy(*dict.fromkeys(keys)).agg(
        *_build_merge_expressions(summary.columns)
    )


@contextmanager
def summaries_together(
    source: DataFrame, grains: Mapping[str, Sequence[str]], columns: Sequence[str]
) -> Iterator[SummariesByGrain]:
    """Yield a summary of ``columns`` at each grain from one scan, cached until the context exits."""
    with ExitStack() as stack:
        with cached(
            as_summary(source).select(*_distinct_grain_keys(grains), *columns)
        ) as df:
            splits = split_skewed_keys(df, "account_id")
            summaries = stack.enter_context(summaries_of_parts(splits, grains, columns))
        yield summaries


@contextmanager
def summaries_of_parts(
    splits: Sequence[DataFrame],
    grains: Mapping[str, Sequence[str]],
    columns: Sequence[str],
) -> Iterator[SummariesByGrain]:
    """Like ``summaries_together``, for a ledger already split by account with ``split_skewed_keys``."""

    def build_grouping_column(key: str) -> Column:
        grain_names = [name for name, grain in grains.items() if key in grain]
        if len(grain_names) == len(grains):
            return F.col(key)
        return F.when(F.col("grain").isin(grain_names), F.col(key)).alias(key)

    # Emulate grouping sets with explode; native ones make Spark forget the partitioning by account.
    def aggregate_split(split: DataFrame) -> DataFrame:
        exploded = as_summary(split).withColumn("grain", F.explode(F.lit(list(grains))))
        keys = map(build_grouping_column, _distinct_grain_keys(grains))
        return exploded.groupBy("grain", *keys).agg(*_build_merge_expressions(columns))

    with all_cached(map(aggregate_split, splits)) as aggregated:
        yield {
            name: [
                split.filter(F.col("grain") == name).select(*grain, *columns)
                for split in aggregated
            ]
            for name, grain in grains.items()
        }


def _distinct_grain_keys(grains: Mapping[str, Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(key for grain in grains.values() for key in grain))


def _build_merge_expressions(columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"{_MERGE_EXPRESSIONS[name]} AS {name}")
        for name in columns
        if name in _MERGE_EXPRESSIONS
    ]


def repartition_by_account(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition a summary once for all downstream steps at the grain ``by``, when it is safe.

    Cross-account grains are left as is, so they are partially aggregated before any shuffle.
    High-cardinality keys such as vendor stay in the partitioning key to avoid skew.
    """
    if "account_id" not in by:
        return summary
    return repartition_by_group(
        summary, [key for key in by if key not in _LOW_CARDINALITY_KEYS]
    )
