"""Ranking and pivot helpers for summaries whose groups have bounded cardinality.

An account can have any number of transactions and vendors, but a limited number of days, months,
categories and payment methods. After aggregating to those keys, a plain window is safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike
from spendloom.functions.money import coalesce_zero
from spendloom.plans.parts import is_repartitioned_by


def repartition_by_group(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by ``by``, unless already done, so that downstream steps share one shuffle."""
    return summary if is_repartitioned_by(summary, by) else summary.repartition(*by)


def rank_within(by: Sequence[str], *order_by: ColumnLike) -> Column:
    """Return the 1-based row number within each group."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``rank_col``.

    Safe for groups of any size: when ``k`` is below ``spark.sql.optimizer.windowGroupLimitThreshold``,
    each task keeps only its local top ``k`` per group before the shuffle.
    """
    return df.withColumn(rank_col, rank_within(by, *order_by)).filter(
        F.col(rank_col) <= k
    )


def pivot_to_axis(
    cells: DataFrame,
    by: Sequence[str],
    row_keys: Sequence[str],
    axis: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot to one row per ``row_keys``, a finer grain than ``by``, ready for zero-filling.

    ``axis`` becomes a sorted array of all distinct labels in the group. Use ``get_cell_value`` to
    look up a row's ``value_cols`` for any label. Labels must not be null.
    """
    # Each cell also feeds one extra row per group that collects the labels. The label array is
    # then copied once per output row instead of once per cell.
    is_label_row = F.col("_extra")
    detail_keys = (
        F.when(~is_label_row, F.col(name)).alias(name)
        for name in row_keys
        if name not in by
    )
    labels = F.sort_array(F.collect_set(F.when(is_label_row, F.col(axis))))
    entries = F.collect_list(
        F.when(~is_label_row, F.struct(axis, F.struct(*value_cols)))
    )
    return (
        repartition_by_group(cells, by)
        .withColumn("_extra", F.explode(F.lit([True, False])))
        .groupBy(*by, is_label_row, *detail_keys)
        .agg(labels.alias(axis), F.map_from_entries(entries).alias("_cells"))
        .withColumn(axis, F.max(axis).over(Window.partitionBy(*by)))
        .filter(~is_label_row)
        .select(*row_keys, axis, "_cells")
    )


def get_cell_value(label: ColumnLike, value_col: str) -> Column:
    """Look up ``value_col`` for ``label`` in a ``pivot_to_axis`` row, defaulting to 0."""
    return coalesce_zero(F.try_element_at("_cells", label)[value_col])
