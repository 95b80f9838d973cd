"""Grouping accounts by how their variable spend divides among categories, with k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.functions.money import total
from spendloom.operators.ledger import exclude_fixed_costs
from spendloom.operators.summaries import ACCOUNT, ACCOUNT_CATEGORY, summarise
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.plans.running import number_rows
from spendloom.policy import FIXED_COSTS

_PROFILES_PER_TASK, _MIN_TASKS = 200_000, 4
_ATTEMPTS, _ITERATIONS = 10, 300


def build_spending_profiles(
    ledger: DataFrame, fixed: Sequence[str] = FIXED_COSTS
) -> DataFrame:
    """Each account's variable ``spent`` without refunds, and its ``profile`` of category shares.

    A profile lists ``position, share`` for the account's own categories only, so its size does not
    depend on how many spellings other accounts use. Positions count all categories from 0.
    """
    purchases = exclude_fixed_costs(ledger, fixed).filter(F.col("amount") > 0)
    cells = materialize(
        summarise(purchases, *ACCOUNT_CATEGORY).select(*ACCOUNT_CATEGORY, "spent")
    )
    ranks = number_rows(
        cells.select("category").distinct(), [], [F.asc("category")], "rank"
    )
    position = (F.col("rank") - 1).cast("int").alias("position")
    # Whole cents are exact as doubles, so proportional accounts get the very same shares.
    cents = (F.col("spent") * 100).cast("double")
    parts = F.sort_array(F.collect_list(F.struct(position, cents.alias("share"))))
    shares = F.transform(
        "parts", lambda part: part.withField("share", part["share"] / cents)
    )
    return (
        attach(cells, ranks, ["category"])
        .groupBy(*ACCOUNT)
        .agg(total("spent").alias("spent"), parts.alias("parts"))
        .select(*ACCOUNT, "spent", shares.alias("profile"))
    )


def segment_accounts(profiles: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Each account's ``segment`` and its ``distance`` from the segment's mean profile."""
    members = materialize(_cluster_profiles(materialize(profiles), k, seed))
    shares = members.select(*ACCOUNT, "spent", "segment", F.inline("profile"))
    sums = shares.groupBy("segment", "position").agg(F.sum("share").alias("shares"))
    mean = F.col("shares") / F.col("count")
    # The categories that an account lacks add the squares of their means: all of the segment's,
    # less its own. As decimals they cancel exactly, where doubles would blur small distances.
    square = (mean * mean).cast("decimal(38,34)").alias("square")
    means = attach(sums, members.groupBy("segment").count(), ["segment"]).select(
        "segment", "position", mean.alias("mean"), square
    )
    own = (
        attach(shares, means, ["segment", "position"])
        .groupBy(*ACCOUNT, "spent", "segment")
        .agg(
            F.sum(F.expr("pow(share - mean, 2)")).alias("apart"),
            F.sum("square").alias("own"),
        )
    )
    squares = means.groupBy("segment").agg(F.sum("square").alias("squares"))
    distance = F.sqrt(F.col("apart") + (F.col("squares") - F.col("own")).cast("double"))
    return attach(own, squares, ["segment"]).select(
        *ACCOUNT, "spent", "segment", distance.alias("distance")
    )


def _to_sparse_vector(width: int) -> Column:
    """The profile as a sparse vector. SQL has no constructor for one, but reads it from JSON."""
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        F.col("profile.position").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    text = F.to_json(F.struct(sparse.alias("vector")))
    return F.from_json(text, StructType().add("vector", VectorUDT()))["vector"].alias(
        "features"
    )


def _cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster the distinct profiles, weighted by their accounts, leaving no segment empty."""
    distinct = profiles.groupBy("profile").agg(F.count("*").alias("accounts"))
    count, width = distinct.agg(
        F.count("*"), F.max(F.array_max("profile.position")) + 1
    ).first()
    wanted = min(k, count)
    if wanted < 2:
        return profiles.withColumn("segment", F.lit(0))
    # The starting centres are drawn per partition, so the layout must follow from the data alone.
    tasks = max(math.ceil(count / _PROFILES_PER_TASK), _MIN_TASKS)
    training = (
        distinct.repartition(tasks, "profile")
        .sortWithinPartitions("profile")
        .select(_to_sparse_vector(width), "accounts")
    )
    kmeans = KMeans(
        k=wanted, weightCol="accounts", predictionCol="segment", maxIter=_ITERATIONS
    )
    for attempt in range(_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(training)
        if model.summary.numIter >= _ITERATIONS:
            raise RuntimeError(f"k-means did not converge in {_ITERATIONS} iterations")
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            return model.transform(profiles.select("*", _to_sparse_vector(width))).drop(
                "features"
            )
    raise RuntimeError(f"k-means left a segment empty in each of {_ATTEMPTS} attempts")
