"""Helpers for accepting either a Column or a column name, like Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value
