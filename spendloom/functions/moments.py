"""Standard deviations and z-scores computed from exact power sums.

Count, sum and sum of squares are additive, so they can be merged across range partitions or
streaming micro-batches. Storing them as decimals makes the statistics independent of how the
data is partitioned, and makes the standard deviation of identical amounts exactly 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike, to_column
from spendloom.functions.money import AMOUNT_TYPE, safe_divide


def stddev_from_moments(
    count: ColumnLike, total: ColumnLike, sum_squares: ColumnLike
) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares.

    The naive formula suffers catastrophic cancellation when the variance is tiny relative to the
    mean. In that case the squares are first centred, exactly, on the mean rounded to a cent.
    """
    n = to_column(count)
    sum_x = to_column(total)
    sum_x2 = to_column(sum_squares)
    naive_m2 = sum_x2.cast("double") - F.pow(sum_x, 2) / n
    centre = (sum_x / n).cast(AMOUNT_TYPE)
    residual = sum_x - centre * n
    stable_m2 = (sum_x2 - centre * (sum_x + residual)).cast("double") - F.pow(
        residual, 2
    ) / n
    m2 = F.when(naive_m2 > sum_x2.cast("double") / 1000, naive_m2).otherwise(stable_m2)
    return F.sqrt(F.try_divide(m2, n - 1))


def z_score(value: ColumnLike, mean: ColumnLike, stddev: ColumnLike) -> Column:
    """Compute the z-score. A zero-variance baseline gives null, so it is never flagged."""
    return safe_divide(to_column(value).cast("double") - to_column(mean), stddev, None)
