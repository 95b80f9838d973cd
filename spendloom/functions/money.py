"""Monetary arithmetic. Sums and comparisons use exact decimals; only ratios are doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendloom.functions.columns import ColumnLike, to_column
from spendloom.policy import ALERT_TOLERANCE

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)


def cast_to_total(value: ColumnLike) -> Column:
    """Cast to ``TOTAL_TYPE``, the decimal type used for all monetary sums."""
    return to_column(value).cast(TOTAL_TYPE)


def total(value: ColumnLike) -> Column:
    """Return the exact sum of the amounts, or null if every value is null."""
    return cast_to_total(F.sum(value))


def sum_where(condition: Column, value: ColumnLike) -> Column:
    """Return the exact sum over rows that match the condition, or 0 if none match."""
    return coalesce_zero(total(F.when(condition, to_column(value))))


def difference(left: ColumnLike, right: ColumnLike) -> Column:
    """Return ``left - right`` as ``TOTAL_TYPE``."""
    return cast_to_total(to_column(left) - to_column(right))


def coalesce_zero(value: ColumnLike) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(to_column(value), F.lit(0))


def safe_divide(
    dividend: ColumnLike, divisor: ColumnLike, default: float | None = 0.0
) -> Column:
    """Divide as doubles, returning ``default`` if the divisor is zero or an operand is null."""
    quotient = F.try_divide(
        to_column(dividend).cast("double"), to_column(divisor).cast("double")
    )
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def relative_change(current: ColumnLike, base: ColumnLike) -> Column:
    """Return ``(current - base) / base``, or 0 if ``base`` is zero or null."""
    return safe_divide(difference(current, base), base)


def clip_lower(value: ColumnLike, minimum: float = 0.0) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(to_column(value) < minimum, minimum).otherwise(to_column(value))


def rounded_quotient(dividend: ColumnLike, divisor: ColumnLike, places: int) -> Column:
    """Divide two totals exactly, rounding half away from zero to at most five decimal places.

    Decimal division already rounds at six places, and double rounding could round up a value
    just below the midpoint. To avoid this, the quotient is first truncated at ``places + 1``.
    """
    factor = 10 ** (places + 1)
    scaled = to_column(dividend) * factor
    safe_divisor = F.nullif(to_column(divisor), F.lit(0))
    return F.round((scaled - scaled % safe_divisor) / safe_divisor / factor, places)


def deterministic_sum(value: ColumnLike) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(to_column(value).cast(DecimalType(38, 12))).cast("double")


def is_alert(
    spent: ColumnLike, budget: ColumnLike, tolerance: Decimal = ALERT_TOLERANCE
) -> Column:
    """Check if spend exceeds the budget by more than ``tolerance``; null for a null budget."""
    return to_column(spent) > to_column(budget) * F.lit(1 + tolerance)
