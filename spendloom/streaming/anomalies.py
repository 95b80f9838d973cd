"""Transaction-level and daily anomaly detection on the live feed.

If new transactions arrive in posting-time order, the alerts do not depend on micro-batch
boundaries. Out-of-order transactions are processed on arrival.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import days_late
from spendloom.functions.moments import stddev_from_moments, z_score
from spendloom.functions.money import safe_divide, total
from spendloom.operators.anomalies import score_days
from spendloom.operators.ledger import exclude_fixed_costs, filter_usable_rows
from spendloom.operators.summaries import ACCOUNT, ACCOUNT_CATEGORY
from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.plans.running import running_totals
from spendloom.policy import (
    BASELINE_DAYS,
    DAY_THRESHOLD,
    FIXED_COSTS,
    LATE_AFTER_DAYS,
    TRANSACTION_THRESHOLD,
)
from spendloom.sources.outputs import run_concurrently
from spendloom.sources.storage import read_marker, write_marker
from spendloom.streaming.base import ARRIVAL, FEED_ORDER, LedgerStream


class TransactionAlerts(LedgerStream):
    """Scores each transaction on arrival against its category's history, including itself.

    The state per account and category is an exact count, sum and sum of squares, so it stays small
    and does not accumulate rounding errors.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: float = TRANSACTION_THRESHOLD,
        fixed: Sequence[str] = FIXED_COSTS,
    ):
        super().__init__(spark, output)
        self.threshold, self.fixed = threshold, fixed
        self.histories = self.table(
            "histories",
            """
            account_id bigint, category string,
            txns bigint, spent decimal(28,2), squares decimal(38,4)
            """,
            bucket="account_id",
        )
        self.alerts = self.table(
            "alerts",
            """
            transaction_id bigint, account_id bigint, category string, posted_at timestamp_ntz,
            amount decimal(18,2), history_txns bigint, cat_mean double, z double
            """,
            month="posted_at",
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        variable_spend_df = exclude_fixed_costs(
            filter_usable_rows(batch_df), self.fixed
        )
        return variable_spend_df.select(*ACCOUNT_CATEGORY, *FEED_ORDER, "amount")

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        # State rows have a null posting time, so they sort first and seed the running totals.
        state_df = materialize(
            self.histories.read_matching(new_df, ACCOUNT_CATEGORY, before=batch_id)
        )
        combined_df = new_df.unionByName(state_df, allowMissingColumns=True)
        amount = F.col("amount")
        increments = {
            "txns": F.coalesce("txns", F.lit(1)),
            "spent": F.coalesce("spent", amount),
            "squares": F.coalesce("squares", amount * amount),
        }
        history_exprs = {f"history_{name}": value for name, value in increments.items()}
        alerts_df = (
            running_totals(combined_df, ACCOUNT_CATEGORY, FEED_ORDER, history_exprs)
            .withColumn("cat_mean", safe_divide("history_spent", "history_txns"))
            .withColumn(
                "z", z_score("amount", "cat_mean", stddev_from_moments(*history_exprs))
            )
            .filter(F.col("z") > self.threshold)
        )
        histories_df = combined_df.groupBy(*ACCOUNT_CATEGORY).agg(
            *(F.sum(value).alias(name) for name, value in increments.items())
        )
        run_concurrently(
            self.spark,
            partial(self.alerts.append, batch_id, alerts_df),
            partial(
                self.histories.upsert,
                batch_id,
                histories_df,
                ACCOUNT_CATEGORY,
                cleared=new_df,
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class DailyAnomalies(LedgerStream):
    """Closes each spending day once the allowed lateness has passed, and alerts if it is anomalous.

    Event time is tracked per account in ``clock``, its latest posting date, so one account's rows
    cannot close another's days. A posting date more than ``MAX_LEAP_DAYS`` after the account's
    previous known date may be an error and does not advance the clock. A watermark on the purchase
    date would not work: one future-dated purchase would make every subsequent row look late. The
    state retains only open days and closed days that are still part of a baseline.
    """

    MAX_LEAP_DAYS = 90

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: float = DAY_THRESHOLD,
        wait_days: int = LATE_AFTER_DAYS,
        fixed: Sequence[str] = FIXED_COSTS,
    ):
        super().__init__(spark, output)
        self.threshold = threshold
        self.wait_days = wait_days
        self.fixed = fixed
        daily_ddl = "account_id bigint, txn_date date, amount decimal(28,2)"
        self.recent = self.table(
            "recent", f"{daily_ddl}, closed boolean, clock date", bucket="account_id"
        )
        self.alerts = self.table(
            "alerts", f"{daily_ddl}, roll_mean double, z double", month="txn_date"
        )
        self.too_late = self.table(
            "too_late", f"{daily_ddl}, {ARRIVAL}", month="txn_date"
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        variable_spend_df = exclude_fixed_costs(
            filter_usable_rows(batch_df), self.fixed
        )
        return variable_spend_df.select(*ACCOUNT, "txn_date", "amount", *FEED_ORDER)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if read_marker(self.spark, self.path("_ended")) is not None:
            raise RuntimeError(
                "this feed has been finished and all its days are closed"
            )
        super().process(batch_df, batch_id)

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        state_df = materialize(
            self.recent.read_matching(new_df, ACCOUNT, before=batch_id)
        )
        clocks_df = state_df.groupBy(*ACCOUNT).agg(F.max("clock").alias("clock"))
        with_clock_df = attach(new_df, clocks_df, ACCOUNT)
        is_too_late = (days_late() > self.wait_days) | self._is_closed()
        daily_df = (
            with_clock_df.filter(~is_too_late)
            .select(*ACCOUNT, "txn_date", "amount")
            .unionByName(state_df, allowMissingColumns=True)
            .groupBy(*ACCOUNT, "txn_date")
            .agg(
                total("amount").alias("amount"),
                (F.count_if("closed") > 0).alias("was_closed"),
            )
            .join(self._advanced_clocks(new_df, state_df), [*ACCOUNT])
            .withColumn("closed", self._is_closed())
            .withColumn("closing", F.col("closed") & ~F.col("was_closed"))
        )
        flagged_df = self._mark_needed(self._mark_unusual(daily_df))
        output_df = materialize(flagged_df.filter(F.col("unusual") | F.col("needed")))
        run_concurrently(
            self.spark,
            partial(self.alerts.append, batch_id, output_df.filter("unusual")),
            partial(
                self.recent.upsert,
                batch_id,
                output_df.filter("needed"),
                ACCOUNT,
                cleared=new_df,
            ),
            partial(self.too_late.append, batch_id, with_clock_df.filter(is_too_late)),
        )

    def finish(self) -> None:
        """Mark the feed as permanently ended and close all remaining open days."""
        write_marker(self.spark, self.path("_ended"))
        daily_df = self.recent.read().withColumn("closing", ~F.col("closed"))
        self.alerts.append(
            self.recent.next_batch(), self._mark_unusual(daily_df).filter("unusual")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _is_closed(self) -> Column:
        return F.coalesce(
            F.datediff("clock", "txn_date") > self.wait_days, F.lit(False)
        )

    def _advanced_clocks(self, new_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return each account's updated ``clock``, null until it has a plausible posting date."""
        posting_date = F.col("posted_at").cast("date")
        known_days_df = (
            new_df.select(
                *ACCOUNT, posting_date.alias("day"), posting_date.alias("posted")
            )
            .distinct()
            .unionByName(
                state_df.withColumn("day", F.col("txn_date")), allowMissingColumns=True
            )
            .groupBy(*ACCOUNT, "day")
            .agg(F.max("posted").alias("posted"), F.max("clock").alias("clock"))
        )
        gap_days = F.datediff(
            "day", F.lag("day").over(Window.partitionBy(*ACCOUNT).orderBy("day"))
        )
        return (
            known_days_df.withColumn(
                "credible", F.when(gap_days <= self.MAX_LEAP_DAYS, F.col("posted"))
            )
            .groupBy(*ACCOUNT)
            .agg(F.max(F.greatest("clock", "credible")).alias("clock"))
        )

    def _mark_unusual(self, daily_df: DataFrame) -> DataFrame:
        is_anomalous = F.col("closing") & (F.col("z") > self.threshold)
        return score_days(daily_df).withColumn("unusual", is_anomalous)

    @staticmethod
    def _mark_needed(daily_df: DataFrame) -> DataFrame:
        """Flag the days to retain in state: open days and those a future baseline may need."""
        running_window = Window.partitionBy(*ACCOUNT).orderBy("txn_date")
        account_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        later_closed_count = F.count_if("closed").over(account_window) - F.count_if(
            "closed"
        ).over(running_window)
        return daily_df.withColumn("needed", later_closed_count < BASELINE_DAYS)
