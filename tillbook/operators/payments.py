"""Payment gateway reports: outcomes, fees, duplicate charges and unsettled balances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, safe_divide, total, totals
from tillbook.functions.money import basis_points
from tillbook.functions.times import DAY, HOUR, SECOND, micros_between
from tillbook.operators import state
from tillbook.operators.calendar import fill_missing_dates, with_business_date
from tillbook.operators.finance import STORE_DAY_KEY, aggregate_daily
from tillbook.operators.linking import inner_join_orders
from tillbook.operators.quantiles import exact_percentiles
from tillbook.operators.reconcile import refunds_per_payment
from tillbook.operators.relational import (
    broadcast_join_if_small,
    skew_safe_join,
    union_by_name,
)
from tillbook.operators.state import ORDER_KEY, PAYMENT_KEY, PAYOUT_KEY
from tillbook.runtime import materialize

AGE_LIMITS_DAYS = (3, 7, 30)


def net_amount() -> Column:
    """Return the amount the gateway owes for a capture, net of fees."""
    return zero_if_null("amount_minor") - zero_if_null("fee_minor")


def payment_outcomes(payments: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute payment attempts, captures, failures and success rate per store and day."""
    is_captured = F.col("status") == "captured"
    return (
        with_business_date(payments, stores, "event_ts")
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_captured).alias("captures"),
            F.count_if(~is_captured).alias("failures"),
            total(F.when(is_captured, F.col("amount_minor"))).alias("captured_minor"),
            total(F.when(~is_captured, F.col("amount_minor"))).alias("failed_minor"),
        )
        .withColumn("success_rate", safe_divide("captures", "attempts"))
    )


def find_duplicate_charges(
    orders: DataFrame, captures: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return captures with the same order and amount as an earlier capture, with the refund still owed."""
    charge_keys = [*ORDER_KEY, "amount_minor"]
    charges = inner_join_orders(
        captures.where(F.isnotnull("amount_minor")), orders
    ).select(*charge_keys, "event_ts", "payment_id")
    duplicate_groups = (
        charges.groupBy(charge_keys)
        .agg(
            F.min(F.struct("event_ts", "payment_id")).alias("first"),
            F.count("*").alias("charges"),
        )
        .where(F.col("charges") > 1)
    )
    duplicates = skew_safe_join(charges, duplicate_groups, charge_keys, "inner").where(
        F.col("payment_id") != F.col("first.payment_id")
    )
    refunded_amount = zero_if_null("refunded_minor")
    return duplicates.join(
        refunds_per_payment(refunds), list(PAYMENT_KEY), "left"
    ).select(
        "store_id",
        "payment_id",
        "order_id",
        "amount_minor",
        F.col("first.payment_id").alias("first_payment_id"),
        (micros_between("first.event_ts", "event_ts") / SECOND).alias("seconds_after"),
        refunded_amount.alias("refunded_minor"),
        F.greatest(F.col("amount_minor") - refunded_amount, F.lit(0)).alias(
            "owed_minor"
        ),
    )


def unsettled_aging(gateway_events: DataFrame, as_of: datetime) -> DataFrame:
    """Group unsettled captures into aging buckets, using events received by ``as_of``.

    A payout settles all captures assigned to it, regardless of its amount.
    """
    received_events = gateway_events.where(F.col("received_at") <= as_of)
    age = micros_between("event_ts", F.lit(as_of))
    age_bucket = F.coalesce(
        *[F.when(age < days * DAY, f"under_{days}d") for days in AGE_LIMITS_DAYS],
        F.lit("older"),
    )
    batches = (
        state.current_payments(state.captures(received_events))
        .groupBy(*PAYOUT_KEY, age_bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("captures"),
            total(net_amount()).alias("net_minor"),
            F.min("event_ts").alias("oldest"),
        )
    )
    outstanding = batches.join(
        state.current_payouts(received_events), list(PAYOUT_KEY), "left_anti"
    )
    reason = F.when(F.col("settlement_id").isNull(), "unassigned").otherwise(
        "awaiting_payout"
    )
    return outstanding.groupBy("store_id", reason.alias("reason"), "age_bucket").agg(
        *totals("captures", "net_minor"), F.min("oldest").alias("oldest_at")
    )


def gateway_fee_audit(captures: DataFrame, factor: float = 1.25) -> DataFrame:
    """Return captures whose fee rate exceeds ``factor`` times the median for their store and payment method."""
    valid_captures = captures.where(F.col("amount_minor") > 0).dropna(
        subset=["fee_minor", "pay_method"]
    )
    fee_rate = basis_points(F.col("fee_minor"), F.col("amount_minor"))
    fee_rates = materialize(
        valid_captures.select(
            "store_id",
            "payment_id",
            "pay_method",
            "amount_minor",
            "fee_minor",
            fee_rate.alias("rate_bp"),
        )
    )
    group_keys = ["store_id", "pay_method"]
    median_rates = exact_percentiles(
        fee_rates, group_keys, "rate_bp", {"usual_rate_bp": 0.5}, bucket=10
    )
    joined = broadcast_join_if_small(fee_rates, median_rates, group_keys, "inner")
    return joined.where(F.col("rate_bp") > factor * F.col("usual_rate_bp")).select(
        *fee_rates.columns, "usual_rate_bp"
    )


def gateway_balance(
    captures: DataFrame, payouts: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute daily opening and closing gateway balances, starting from 0 before a store's first transaction."""
    transactions = union_by_name(
        [
            captures.select(
                "store_id", "event_ts", net_amount().alias("net_captured_minor")
            ),
            payouts.select(
                "store_id", "event_ts", F.col("amount_minor").alias("paid_out_minor")
            ),
        ]
    )
    daily_totals = fill_missing_dates(
        aggregate_daily(
            with_business_date(transactions, stores, "event_ts").drop("event_ts")
        )
    )
    net_change = F.col("net_captured_minor") - F.col("paid_out_minor")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("store_id").orderBy("business_date")
    )
    return daily_totals.withColumn("closing_minor", closing_balance).select(
        *STORE_DAY_KEY,
        (F.col("closing_minor") - net_change).alias("opening_minor"),
        "net_captured_minor",
        "paid_out_minor",
        "closing_minor",
    )


def failed_payment_recovery(
    orders: DataFrame, payments: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Compute the recovery rate of orders whose first payment failed, per store and initial payment method.

    An order is recovered if a payment is captured at most ``within_hours`` after the first attempt.
    """
    attempt = F.struct("event_ts", "payment_id", "status", "pay_method")
    order_attempts = (
        inner_join_orders(payments, orders, "total_minor")
        .groupBy(*ORDER_KEY, "total_minor")
        .agg(
            F.min(attempt).alias("first"),
            F.min(F.when(F.col("status") == "captured", attempt)).alias("paid"),
        )
    )
    is_recovered = (
        micros_between("first.event_ts", "paid.event_ts") <= within_hours * HOUR
    )
    return (
        order_attempts.where(F.col("first.status") == "failed")
        .groupBy("store_id", F.col("first.pay_method").alias("pay_method"))
        .agg(
            F.count("*").alias("failed_orders"),
            F.count_if(is_recovered).alias("recovered"),
            F.count_if(
                is_recovered & (F.col("first.pay_method") != F.col("paid.pay_method"))
            ).alias("switched_method"),
            safe_divide(F.count_if(is_recovered), F.count("*")).alias("recovery_rate"),
            total(F.when(F.col("paid").isNull(), F.col("total_minor"))).alias(
                "lost_minor"
            ),
        )
    )
