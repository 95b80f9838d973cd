"""Skew-aware running totals and row numbers for groups of any size.

A window function sorts each group in a single task, which does not scale to skewed groups. Those
are range-partitioned evenly instead: the window runs within each range, and a group that spans
several ranges carries over its totals from the preceding ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike
from spendloom.plans.lineage import materialize
from spendloom.plans.skew import find_skewed_keys

_RANGE_ID_COLUMN = "_range"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    sums: Mapping[str, ColumnLike],
    maxima: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add the named cumulative sums and maxima within each group, including the current row.

    Ties on ``order_by`` are ordered arbitrarily. This triggers Spark actions and reads ``df`` more
    than once, so materialize it first if it is expensive to compute.
    """
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in (maxima or {}).items()}
    if not keys:
        return _running_totals_by_range(df, keys, order_by, aggregates, set(sums))
    is_skewed = find_skewed_keys(df, keys)
    if is_skewed is None:
        return _running_totals_by_window(df, keys, order_by, aggregates)
    skewed = _running_totals_by_range(
        df.filter(is_skewed), keys, order_by, aggregates, set(sums)
    )
    return skewed.unionByName(
        _running_totals_by_window(df.filter(~is_skewed), keys, order_by, aggregates)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number within each group."""
    return running_totals(df, keys, order_by, {output_col: F.lit(1)})


def _running_totals_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )


def _running_totals_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    aggregates: Mapping[str, Column],
    sum_cols: set[str],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable across both passes and retries.
    # The input partition ID is a tiebreaker that spreads even a large run of duplicates over ranges.
    partitioned = materialize(
        df.withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, _RANGE_ID_COLUMN)
        .withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
    )

    range_totals = partitioned.groupBy(*keys, _RANGE_ID_COLUMN).agg(
        *(aggregates[name].alias(name) for name in aggregates)
    )
    range_window = Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    prior_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = [
        (F.sum if name in sum_cols else F.max)(name).over(prior_window).alias(name)
        for name in aggregates
    ]
    # Only a range's first group can continue from an earlier range, so this has at most one row per range.
    carryovers = (
        range_totals.withColumn(
            "_carry", F.struct(*keys, _RANGE_ID_COLUMN, *prior_totals)
        )
        .withColumn("_continues", F.row_number().over(range_window) > 1)
        .filter("_continues")
        .select("_carry")
    )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local_totals = _running_totals_by_window(
        partitioned.repartitionById(num_partitions, _RANGE_ID_COLUMN),
        [*keys, _RANGE_ID_COLUMN],
        order_by,
        aggregates,
    )
    carryover = F.col("_carry")

    def apply_carryover(name: str) -> Column:
        if name not in sum_cols:
            return F.greatest(name, carryover[name])
        combined_sum = (F.col(name) + carryover[name]).cast(
            local_totals.schema[name].dataType
        )
        return F.coalesce(combined_sum, name, carryover[name])

    join_condition = [
        F.col(name).eqNullSafe(carryover[name]) for name in (*keys, _RANGE_ID_COLUMN)
    ]
    joined = local_totals.join(F.broadcast(carryovers), join_condition, "left")
    return joined.withColumns(
        {name: apply_carryover(name) for name in aggregates}
    ).drop(_RANGE_ID_COLUMN, "_carry")
