"""Z-score anomaly detection for transactions and daily spend.

Both detectors measure how many sample standard deviations a value lies above its baseline, flag
it only if that strictly exceeds a threshold, and exclude fixed costs. A constant baseline gives
no score. Duplicate transactions count towards the baseline but are reported once.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.functions.labels import (
    format_currency,
    format_fixed_width,
    pad_text,
    format_vendor_and_day,
    format_whole_dollars,
)
from spendloom.functions.moments import z_score
from spendloom.functions.money import (
    cast_to_total,
    coalesce_zero,
    safe_divide,
    total,
    sum_where,
)
from spendloom.operators.ledger import exclude_fixed_costs, filter_usable_rows
from spendloom.operators.summaries import ACCOUNT, ACCOUNT_CATEGORY, summarise
from spendloom.plans.groups import rank_within, top_k
from spendloom.plans.lookup import attach
from spendloom.plans.parts import is_repartitioned_by, apply_with_skew_split
from spendloom.plans.running import number_rows
from spendloom.policy import (
    BASELINE_DAYS,
    DAY_THRESHOLD,
    FIXED_COSTS,
    MIN_BASELINE_DAYS,
    TRANSACTION_THRESHOLD,
)

SWEEP_THRESHOLDS = tuple(map(Decimal, ("1.5", "2.0", "2.5", "3.0", "3.5")))

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "txn_date",
    "category",
    "vendor",
    "amount",
)


def amount_statistics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``txns``, ``spent``, ``largest``, ``mean`` and sample ``deviation`` for each group.

    Constant amounts are detected exactly, so floating-point error cannot produce a tiny deviation.
    """
    return df.groupBy(*by).agg(*_statistic_columns())


def _statistic_columns(
    over: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> list[Column]:
    txn_count = over(F.count("*"))
    spent = cast_to_total(over(F.sum("amount")))
    max_amount = over(F.max("amount"))
    is_constant = (over(F.min("amount")) == max_amount) & (txn_count > 1)
    return [
        txn_count.alias("txns"),
        spent.alias("spent"),
        max_amount.alias("largest"),
        safe_divide(spent, txn_count).alias("mean"),
        F.when(is_constant, 0.0)
        .otherwise(over(F.stddev_samp("amount")))
        .alias("deviation"),
    ]


def score_transactions(
    ledger: DataFrame,
    by: Sequence[str] = ACCOUNT_CATEGORY,
    fixed: Sequence[str] = FIXED_COSTS,
    above: float | None = None,
) -> DataFrame:
    """Return variable-cost rows with their group's statistics and their z-score, ``z``.

    If ``above`` is set, only rows with a higher z-score are returned. A row is part of its own
    baseline, so a group needs nine rows before any can reach 2.5.
    """
    rows = exclude_fixed_costs(filter_usable_rows(ledger), fixed).dropna(
        subset=list(by)
    )
    if is_repartitioned_by(rows, by):
        statistics = _statistic_columns(
            lambda aggregate: aggregate.over(Window.partitionBy(*by))
        )
        scored = rows.select("*", *statistics).drop("spent", "largest")
    else:
        group_stats = amount_statistics(rows, by)
        if above is not None:
            # Prune groups before the join if even their largest amount would not be flagged.
            group_stats = group_stats.filter(
                z_score("largest", "mean", "deviation") > above
            )
        scored = attach(rows, group_stats.drop("spent", "largest"), by, weight="txns")
    scored = scored.withColumn("z", z_score("amount", "mean", "deviation"))
    return (
        scored
        if above is None
        else scored.filter(F.isnotnull("txns") & (F.col("z") > above))
    )


def _deduplicate_flags(flagged: DataFrame, **statistics: str) -> DataFrame:
    """Return one row per transaction, with each statistic aliased to its keyword name."""
    source_columns = {**statistics, "z": "z"}
    return flagged.groupBy(*_TRANSACTION_COLUMNS).agg(
        *(F.max(source_columns[name]).alias(name) for name in source_columns)
    )


def transaction_anomalies(
    ledger: DataFrame,
    by: Sequence[str] = ACCOUNT_CATEGORY,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Return transactions that are unusually large for their category.

    With ``by=["category"]`` all accounts share one baseline, which covers new accounts too.
    """
    flagged = score_transactions(ledger, by, fixed, above=threshold)
    return _deduplicate_flags(flagged, cat_mean="mean", cat_std="deviation")


def vendor_anomalies(
    ledger: DataFrame,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Return charges that are unusually large for their account and vendor, ignoring null vendors."""
    flagged = score_transactions(ledger, [*ACCOUNT, "vendor"], fixed, above=threshold)
    return _deduplicate_flags(flagged, visits="txns", vendor_mean="mean").drop(
        "category"
    )


def _anomaly_sort_order(*tiebreakers: str) -> list[Column]:
    """Sort by descending z-score, rounded so that floating-point error does not break ties."""
    return [F.round("z", 6).desc(), F.col("txn_date"), *map(F.col, tiebreakers)]


def top_anomalies(flagged: DataFrame, k: int = 10) -> DataFrame:
    """Return each account's top ``k`` flagged transactions by z-score, with short labels."""
    return top_k(
        flagged, ACCOUNT, _anomaly_sort_order("transaction_id"), k, "flag_rank"
    ).select(
        "transaction_id",
        "account_id",
        "flag_rank",
        "txn_date",
        "category",
        "amount",
        "z",
        format_vendor_and_day("vendor", "txn_date").alias("label"),
    )


def format_review_lines(flagged: DataFrame) -> DataFrame:
    """Format each flagged transaction as one aligned line of text for notifying the account owner.

    Only the vendor is truncated. A category or amount that is too wide shifts the later fields.
    """
    mean_text = pad_text(format_whole_dollars(F.round("cat_mean", 6)), 7, align=">")
    line = F.concat_ws(
        " | ",
        F.col("txn_date").cast("string"),
        pad_text("category", 20),
        format_fixed_width("vendor", 22),
        F.concat(
            pad_text(format_currency("amount"), 11, align=">"),
            F.lit(", usually "),
            mean_text,
        ),
    )
    single_line = F.translate(line, "\r\n\t", "   ").alias("line")
    return flagged.select("transaction_id", "account_id", "z", single_line)


def score_days(
    daily_spend: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_days: int = MIN_BASELINE_DAYS,
) -> DataFrame:
    """Add ``roll_mean``, ``roll_std`` and ``z``, given one ``amount`` per account and ``txn_date``.

    The baseline is a rolling window of the account's previous spending days; days without
    transactions are skipped rather than zero-filled.
    """
    baseline_window = (
        Window.partitionBy(*ACCOUNT).orderBy("txn_date").rowsBetween(-baseline_days, -1)
    )
    has_min_days = F.count("*").over(baseline_window) >= min_days
    return (
        daily_spend.withColumn("value", F.col("amount").cast("double"))
        .withColumns(
            {
                "roll_mean": F.when(has_min_days, F.avg("value").over(baseline_window)),
                "roll_std": F.when(
                    has_min_days, F.stddev_samp("value").over(baseline_window)
                ),
            }
        )
        .withColumn("z", z_score("value", "roll_mean", "roll_std"))
        .drop("value")
    )


def daily_scores(
    source: DataFrame,
    threshold: float = DAY_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Score each day with variable spend against the rolling baseline of preceding days."""
    daily_spend = summarise(exclude_fixed_costs(source, fixed), *ACCOUNT, "txn_date")
    scored = score_days(
        daily_spend.select(*ACCOUNT, "txn_date", F.col("spent").alias("amount"))
    )
    return scored.withColumn(
        "flagged", F.coalesce(F.col("z") > threshold, F.lit(False))
    )


def flagged_days(scores: DataFrame) -> DataFrame:
    """Filter the daily scores to flagged days and rank them per account."""
    rank = rank_within(ACCOUNT, *_anomaly_sort_order()).alias("flag_rank")
    return scores.filter("flagged").select(
        *ACCOUNT, "txn_date", "amount", "roll_mean", "z", rank
    )


def rank_flags(transactions: DataFrame, days: DataFrame) -> DataFrame:
    """Union flagged transactions and flagged days, ranked per account and detector."""
    sort_order = _anomaly_sort_order("transaction_id")
    transaction_flags = number_rows(
        transactions, ACCOUNT, sort_order, "flag_rank"
    ).withColumns({"detector": F.lit("transaction"), "baseline": F.col("cat_mean")})
    day_flags = days.withColumns(
        {"detector": F.lit("day"), "baseline": F.col("roll_mean")}
    )
    return transaction_flags.unionByName(day_flags, allowMissingColumns=True).select(
        "account_id",
        "detector",
        "txn_date",
        "transaction_id",
        "category",
        "vendor",
        cast_to_total("amount").alias("amount"),
        "baseline",
        "z",
        F.col("flag_rank").cast("int"),
    )


def cluster_days(
    ledger: DataFrame,
    day_threshold: float = DAY_THRESHOLD,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Return flagged days; ``is_cluster`` marks those with no individually flagged transaction."""

    def aggregate_and_score_days(df: DataFrame) -> DataFrame:
        return score_days(
            score_transactions(df, fixed=fixed)
            .groupBy(*ACCOUNT, "txn_date")
            .agg(
                total("amount").alias("amount"),
                F.count("*").alias("txns"),
                F.max("amount").alias("largest_amount"),
                F.count_if(F.col("z") > threshold).alias("flagged_txns"),
            )
        )

    return (
        apply_with_skew_split(ledger, "account_id", aggregate_and_score_days)
        .filter(F.col("z") > day_threshold)
        .withColumnRenamed("amount", "spent")
        .select(
            *ACCOUNT, "txn_date", "spent", "z", "txns", "largest_amount", "flagged_txns"
        )
        .withColumn("is_cluster", F.col("flagged_txns") == 0)
    )


def overspend_from_anomalies(
    ledger: DataFrame,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Return over-budget category-months, ``explained`` if within budget excluding anomalies."""
    is_anomaly = F.col("z") > threshold

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return (
            score_transactions(df, fixed=fixed)
            .groupBy(*ACCOUNT_CATEGORY, month_start("txn_date").alias("month_start"))
            .agg(
                total("amount").alias("spent"),
                F.max("budget_allocated").alias("budget"),
                F.count_if(is_anomaly).alias("flagged_txns"),
                sum_where(is_anomaly, "amount").alias("flagged_spent"),
            )
        )

    monthly_spend = apply_with_skew_split(ledger, "account_id", aggregate_by_month)
    is_explained = F.col("spent") - F.col("flagged_spent") <= F.col("budget")
    return monthly_spend.filter(F.col("spent") > F.col("budget")).withColumn(
        "explained", is_explained
    )


def threshold_sweep(
    ledger: DataFrame,
    thresholds: Sequence[Decimal] = SWEEP_THRESHOLDS,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Count the alerts and affected accounts for each detector at each threshold."""

    def sweep_detector(detector: str, scores: DataFrame) -> DataFrame:
        flag_counts = [
            F.count_if(F.col("z") > float(threshold)) for threshold in thresholds
        ]
        account_counts = scores.groupBy(*ACCOUNT).agg(
            F.count("z").alias("scored"), F.array(*flag_counts).alias("flagged")
        )
        outcomes = [
            F.struct(
                F.lit(detector).alias("detector"),
                F.lit(threshold).alias("threshold"),
                coalesce_zero(F.sum("scored")).alias("scored"),
                coalesce_zero(F.sum(F.col("flagged")[index])).alias("flagged"),
                F.count_if(F.col("flagged")[index] > 0).alias("flagged_accounts"),
            )
            for index, threshold in enumerate(thresholds)
        ]
        return account_counts.agg(F.array(*outcomes).alias("outcomes")).select(
            F.inline("outcomes")
        )

    transaction_sweep = sweep_detector(
        "transaction", score_transactions(ledger, fixed=fixed)
    )
    return transaction_sweep.unionByName(
        sweep_detector("day", daily_scores(ledger, fixed=fixed))
    )
