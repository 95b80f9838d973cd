"""A skew-aware many-to-one join that avoids shuffling the rows of skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from spendloom.functions.money import coalesce_zero
from spendloom.plans.lineage import materialize
from spendloom.plans.skew import find_skewed_keys

# Session config key and default for the maximum size of a lookup table that is broadcast in full.
BROADCAST_BYTES = "spark.spendloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def attach(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Left join ``df`` with ``lookup``, which must have at most one row per join key.

    The lookup is materialized and sized eagerly. A small lookup is broadcast in full. For a large
    one, only the entries for skewed keys are broadcast, so their rows are never shuffled; the other
    keys use a sort-merge join. ``weight`` optionally names a lookup column holding each key's row
    count, which saves a pass over ``df``.
    """
    join_keys = list(join_keys)
    output_cols = [
        *df.columns,
        *(name for name in lookup.columns if name not in join_keys),
    ]
    lookup = materialize(lookup)
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
    )
    if _estimate_size_in_bytes(lookup) <= broadcast_threshold:
        return df.join(F.broadcast(lookup), join_keys, "left").select(output_cols)

    is_skewed = find_skewed_keys(lookup if weight else df, join_keys, weight)
    if is_skewed is None:
        return df.join(lookup.hint("merge"), join_keys, "left").select(output_cols)
    skewed = df.filter(is_skewed).join(
        F.broadcast(lookup.filter(is_skewed)), join_keys, "left"
    )
    non_skewed = df.filter(~is_skewed).join(lookup.hint("merge"), join_keys, "left")
    return skewed.unionByName(non_skewed).select(output_cols)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size as 8 bytes per value, plus the byte length of string and nested values."""
    byte_lengths = [
        coalesce_zero(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    return df.agg(
        coalesce_zero(F.sum(sum(byte_lengths, F.lit(8 * len(df.columns)))))
    ).first()[0]
