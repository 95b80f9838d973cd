"""Formatting expressions for dashboard cards, bar labels and review lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike, to_column
from spendloom.functions.money import coalesce_zero, rounded_quotient


def _marker(condition: Column, text: str) -> Column:
    return F.when(condition, text).otherwise("")


def format_currency(value: ColumnLike) -> Column:
    """Format an amount as ``$1,234.50`` or ``-$0.75``."""
    sign = _marker(to_column(value) < 0, "-")
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(value), 2))


def format_whole_dollars(value: ColumnLike) -> Column:
    """Format an amount as ``$1,234`` or ``$-12``, using half-even rounding."""
    sign = _marker(to_column(value) < 0, "-")
    return F.concat(F.lit("$"), sign, F.format_number(F.abs(value), 0))


def format_percentage(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Format a ratio as ``12.5%``, rounded exactly; ``0.0%`` for a zero or null denominator."""
    percent = coalesce_zero(
        rounded_quotient(to_column(numerator) * 100, denominator, 1)
    )
    return F.concat(percent.cast("string"), F.lit("%"))


def format_monthly_slope(slope: ColumnLike) -> Column:
    """Format a slope as ``+$50/mo`` for rising spend or ``$-50/mo`` for falling spend."""
    return F.concat(
        _marker(to_column(slope) > 0, "+"), format_whole_dollars(slope), F.lit("/mo")
    )


def status_colour(overspend: ColumnLike) -> Column:
    """Return ``red`` if the overspend is positive, otherwise ``green``."""
    return F.when(to_column(overspend) > 0, "red").otherwise("green")


def format_spend_with_count(spent: ColumnLike, txn_count: ColumnLike) -> Column:
    """Format spend and transaction count as ``$1,234 (5 txns)``."""
    return F.format_string("%s (%d txns)", format_whole_dollars(spent), txn_count)


def format_vendor_and_day(
    vendor: ColumnLike, date_col: ColumnLike, width: int = 16
) -> Column:
    """Build a bar label from the vendor, truncated to ``width``, and the date as ``MM/dd``."""
    vendor_name = F.substring(F.coalesce(vendor, F.lit("")), 1, width)
    return F.concat(vendor_name, F.lit("  "), F.date_format(date_col, "MM/dd"))


def format_fixed_width(text: ColumnLike, width: int) -> Column:
    """Pad or truncate text to exactly ``width`` characters, for aligned columns."""
    return F.rpad(F.coalesce(text, F.lit("")), width, " ")


def pad_text(text: ColumnLike, width: int, align: str = "<") -> Column:
    """Pad text to at least ``width``, aligned left (``<``) or right (``>``); never truncate."""
    pad = {"<": F.rpad, ">": F.lpad}[align]
    return pad(text, F.greatest(F.length(text), F.lit(width)), " ")
