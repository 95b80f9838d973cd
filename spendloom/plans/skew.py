"""Detection of skewed (heavy) keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the row count above which a key is considered skewed.
HEAVY_KEY_ROWS = "spark.spendloom.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 100_000

MAX_HEAVY_KEYS = 20_000


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> Column | None:
    """Return a predicate that matches the skewed keys, or ``None`` if there are none.

    Rows are counted eagerly, unless ``df`` already has one row per key with its count in ``weight``.
    Only the ``MAX_HEAVY_KEYS`` largest keys are collected, so an omitted key holds at most
    1/``MAX_HEAVY_KEYS`` of the rows. Keys are matched by hash, and bigint key columns also by value
    to allow Parquet predicate pushdown. Use the predicate only to choose a plan; results must not
    depend on it.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    terms = [hash_sql, *(f"`{key}`" for key in keys if (key, "bigint") in df.dtypes)]
    term_cols = [F.expr(term).alias(f"part_{i}") for i, term in enumerate(terms)]
    if weight:
        key_counts = df.select(*term_cols, F.col(weight).alias("count"))
    elif len(terms) > len(keys):
        # When all keys are bigint, hash after the shuffle because hashes do not compress.
        key_counts = df.groupBy(*keys).count().select(*term_cols, "count")
    else:
        key_counts = df.groupBy(term_cols).count()
    threshold = int(
        df.sparkSession.conf.get(HEAVY_KEY_ROWS, str(DEFAULT_HEAVY_KEY_ROWS))
    )
    skewed_keys = (
        key_counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HEAVY_KEYS)
    )
    return (
        F.expr(" AND ".join(map(_null_safe_in_sql, terms, zip(*skewed_keys))))
        if skewed_keys
        else None
    )


def _null_safe_in_sql(term: str, values: Sequence[int | None]) -> str:
    """Build a SQL ``IN`` predicate that is never null, so its negation matches all other rows."""
    value_list = ", ".join(str(value) for value in set(values) if value is not None)
    in_clause = f"{term} IN ({value_list})" if value_list else "false"
    return (
        f"({term} IS NULL OR {in_clause})"
        if None in values
        else f"{term} IS NOT NULL AND {in_clause}"
    )
