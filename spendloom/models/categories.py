"""Transaction category prediction with a naive Bayes model stored as count tables.

The vendor's historical category counts give the candidate categories and their prior; a null or
unseen vendor falls back to the overall distribution. Two more features then reweight the
candidates: the account, and the price band (payment method and approximate amount).

Vendor and account cardinality grows with the data, so the model is joined to the transactions
rather than collected to the driver. Training only computes counts, so it is fully deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.money import coalesce_zero
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach

_FEATURE_COLUMNS = ("vendor", "account_id", "price_band")


def predict_categories(
    ledger: DataFrame, cutoff: date, smoothing: float = 20.0
) -> DataFrame:
    """Train on categorised transactions posted before ``cutoff`` and predict all the others.

    ``role`` is ``fill`` where the category is missing and ``test`` where it is known, so held-out
    accuracy can be computed from the result. ``smoothing`` is the number of transactions at which
    an account's or price band's own history has the same weight as the overall distribution.
    """
    is_train = F.isnotnull("category") & (F.col("posted_at").cast("date") < cutoff)
    columns = ["transaction_id", "category", *_FEATURE_COLUMNS]
    features_df = ledger.withColumn("price_band", _price_band())
    train_df, predict_df = (
        features_df.filter(cond).select(columns).distinct()
        for cond in (is_train, ~is_train)
    )
    counts = materialize(
        train_df.groupingSets(
            [["category", feature] for feature in _FEATURE_COLUMNS],
            "category",
            *_FEATURE_COLUMNS,
        ).agg(F.count("*").alias("txns"))
    )
    class_counts = (
        counts.filter(F.isnotnull("price_band")).groupBy("category").agg(_sum_txns())
    )
    overall = materialize(
        class_counts.agg(
            F.struct(_collect_category_map("txns").alias("mix"), _sum_txns())
        )
    )
    overall_counts = overall.scalar()["mix"]
    overall_txns = overall.scalar()["txns"]

    lift = F.col("txns") * (overall_txns / F.try_element_at(overall_counts, "category"))
    predict_df = materialize(predict_df)
    for feature in _FEATURE_COLUMNS:
        feature_weights = (
            counts.filter(F.isnotnull(feature))
            .withColumn("value", F.col("txns") if feature == "vendor" else lift)
            .groupBy(feature)
            .agg(_collect_category_map("value").alias(f"by_{feature}"))
        )
        predict_df = attach(predict_df, feature_weights, [feature])

    def score_category(category: Column, txns: Column) -> Column:
        by_account = coalesce_zero(F.try_element_at("by_account_id", category))
        by_price = coalesce_zero(F.try_element_at("by_price_band", category))
        return txns * (by_account + smoothing) * (by_price + smoothing)

    scores = F.map_values("scores")
    max_score = F.array_max(F.map_values("scores"))
    prediction = F.element_at(
        F.map_keys("scores"), F.array_position(scores, max_score).cast("int")
    )
    return (
        predict_df.withColumn("proposals", F.coalesce("by_vendor", overall_counts))
        .filter(F.size("proposals") > 0)
        .withColumn("scores", F.transform_values("proposals", score_category))
        .select(
            "transaction_id",
            "account_id",
            F.when(F.isnull("category"), "fill").otherwise("test").alias("role"),
            "category",
            prediction.alias("predicted_category"),
            (max_score / F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)).alias(
                "confidence"
            ),
        )
    )


def _price_band() -> Column:
    """Hash the payment method with a half-step log2 amount bucket; refunds bucket like charges."""
    amount_bucket = F.floor(2 * F.log2(F.abs("amount") + 1))
    return F.xxhash64(F.isnull("payment_method"), "payment_method", amount_bucket)


def _sum_txns() -> Column:
    return F.sum("txns").alias("txns")


def _collect_category_map(value_column: str) -> Column:
    """Collect a category-to-value map in code-point order, so ties break deterministically."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("category", value_column)))
    )
