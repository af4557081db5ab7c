"""Forecast when pending costs, such as the freight of unshipped orders, will fall due."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, total
from tillbook.operators.finance import STORE_DAY_KEY
from tillbook.runtime import materialize


class Backlog:
    """Cost items with a start ``business_date``, an ``amount``, and a ``due_on`` date once they have fallen due.

    All dates must be before ``first``. The wait time distribution is pooled across stores and fitted with the
    Kaplan-Meier estimator, which accounts for right-censored recent items and for items that never fall due.
    """

    def __init__(self, items: DataFrame, first: date) -> None:
        days_to_due = F.datediff("due_on", "business_date")
        wait = F.when(days_to_due < 0, 0).otherwise(days_to_due).alias("wait")
        daily_totals = items.groupBy(*STORE_DAY_KEY, wait).agg(
            F.count("*").alias("items"), total("amount").alias("amount")
        )
        self._first = first
        self._days = materialize(
            daily_totals.withColumn("age", F.datediff(F.lit(first), "business_date"))
        )
        self._waits = materialize(self._chances())

    def settled(self) -> DataFrame:
        """Return the total ``amount`` per store that has already fallen due."""
        return (
            self._days.dropna(subset="wait")
            .groupBy("store_id")
            .agg(total("amount").alias("amount"))
        )

    def expected(self) -> DataFrame:
        """Allocate the open items' ``amount`` to future business dates by wait probability, conditional on their age."""
        age = F.col("age")
        open_items = self._days.where(F.col("wait").isNull()).withColumn(
            "waits", self._waits.scalar()
        )
        survival_probability = (1 - _probability_where(lambda wait: wait < age)).alias(
            "still_open"
        )
        possible_waits = open_items.select(
            *STORE_DAY_KEY, age, "amount", survival_probability, F.inline("waits")
        ).where(F.col("wait") >= age)
        expected_amount = F.try_divide(
            F.col("amount") * F.col("chance"), "still_open"
        ).alias("amount")
        return possible_waits.select(
            "store_id",
            F.date_add("business_date", "wait").alias("business_date"),
            expected_amount,
        )

    def with_known_share(self, df: DataFrame) -> DataFrame:
        """Add ``known_share``: the fraction of each future date's due amount that comes from items already started."""
        days_ahead = F.datediff("business_date", F.lit(self._first))
        share = F.try_divide(
            _probability_where(lambda wait: wait > days_ahead),
            _probability_where(lambda wait: wait >= 0),
        )
        return (
            df.withColumn("waits", self._waits.scalar())
            .withColumn("known_share", zero_if_null(share))
            .drop("waits")
        )

    def _chances(self) -> DataFrame:
        """Return one row listing the probability (``chance``) of each ``wait``. The date range bounds the list size."""
        observed_wait = F.coalesce("wait", F.col("age") - 1).alias("wait")
        observations = self._days.select(
            observed_wait,
            "items",
            F.when(F.isnotnull("wait"), F.col("items")).alias("due"),
        )
        counts_by_wait = observations.groupBy("wait").agg(
            total("items").alias("items"), total("due").alias("due")
        )
        hazard_rates = counts_by_wait.withColumn(
            "rate", F.col("due") / F.sum("items").over(Window.orderBy(F.desc("wait")))
        )
        preceding_window = Window.orderBy("wait").rowsBetween(
            Window.unboundedPreceding, -1
        )
        probability = F.col("rate") * F.coalesce(
            F.product(1 - F.col("rate")).over(preceding_window), F.lit(1.0)
        )
        distribution = hazard_rates.withColumn("chance", probability).where(
            F.col("chance") > 0
        )
        return distribution.agg(
            F.collect_list(F.struct("wait", "chance")).alias("waits")
        )


def _probability_where(predicate: Callable[[Column], Column]) -> Column:
    matching_waits = F.filter("waits", lambda entry: predicate(entry["wait"]))
    return F.aggregate(
        matching_waits, F.lit(0.0), lambda acc, entry: acc + entry["chance"]
    )
