"""Per-store cash flow forecast for the coming weeks.

Captures, refunds, freight and ad spend are forecast from their weekly seasonality. Cash reaches the bank only on
payout, so both unsettled and forecast captures are allocated using the store's historical payout delay distribution.
Some upcoming costs are already known: freight for unshipped orders and refunds for prepaid shipments that are being
returned. These backlogs replace the share of the seasonal forecast that such orders and shipments usually account for.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, safe_divide, total, totals
from tillbook.models.backlog import Backlog
from tillbook.models.forecast import forecast_measures
from tillbook.operators import finance
from tillbook.operators.calendar import with_business_date
from tillbook.operators.finance import STORE_DAY_KEY
from tillbook.operators.linking import group_by_order
from tillbook.operators.relational import broadcast_join_if_small, union_by_name
from tillbook.operators.state import ORDER_KEY, PAYMENT_KEY, PAYOUT_KEY, SHIPMENT_KEY
from tillbook.runtime import materialize

FLOW_COLUMNS = (
    "captured_minor",
    "fees_minor",
    "refunds_minor",
    "freight_minor",
    "ad_spend_minor",
)


def cash_flow_forecast(
    orders: DataFrame,
    captures: DataFrame,
    payouts: DataFrame,
    refunds: DataFrame,
    shipments: DataFrame,
    scans: DataFrame,
    ad_spend: DataFrame,
    stores: DataFrame,
    first: date,
    days: int = 28,
) -> DataFrame:
    """Forecast ``FLOW_COLUMNS``, payouts and net cash per store for ``days`` days from ``first``, using earlier data.

    Net cash is payouts minus refunds, freight and ad spend; ``cash_position_minor`` is its running total from ``first``.
    Captures unsettled for longer than the maximum observed payout delay are overdue and excluded from the forecast.
    """
    end_date = first + timedelta(days=days - 1)
    captures_by_delay = materialize(
        _captures_by_payout_delay(captures, payouts, stores, first)
    )
    facts = finance.aggregate_daily(
        captures_by_delay.select(*STORE_DAY_KEY, "captured_minor", "fees_minor"),
        finance.refund_facts(refunds, stores),
        finance.freight_facts(shipments, stores),
        finance.ad_facts(ad_spend),
    )
    history = materialize(facts.where(F.col("business_date") < first))
    flow_aggs = [
        total(F.when(F.col("measure") == flow, F.col("forecast"))).alias(flow)
        for flow in FLOW_COLUMNS
    ]
    forecast = materialize(
        forecast_measures(history, FLOW_COLUMNS, first, end_date)
        .groupBy(*STORE_DAY_KEY)
        .agg(*flow_aggs)
    )

    unsettled = captures_by_delay.where(F.col("delay").isNull())
    payout_forecast = _expected_payouts(
        union_by_name([unsettled, forecast]), captures_by_delay, first
    )
    progress = materialize(
        _order_progress(orders, captures, refunds, shipments, scans, stores, first)
    )
    upcoming_flows = [payout_forecast]
    for flow, items in (
        ("freight_minor", _shipping_backlog(progress)),
        ("refunds_minor", _refund_backlog(progress)),
    ):
        backlog = Backlog(items, first)
        forecast = _subtract_backlog_share(forecast, flow, backlog, history)
        upcoming_flows.append(backlog.expected().withColumnRenamed("amount", flow))

    flows = union_by_name([forecast, *upcoming_flows]).where(
        F.col("business_date") <= end_date
    )
    daily_totals = flows.groupBy(*STORE_DAY_KEY).agg(
        *totals(*FLOW_COLUMNS, "payouts_minor")
    )
    net_cash = (
        F.col("payouts_minor")
        - F.col("refunds_minor")
        - F.col("freight_minor")
        - F.col("ad_spend_minor")
    )
    cash_position = F.sum(net_cash).over(
        Window.partitionBy("store_id").orderBy("business_date")
    )
    return daily_totals.withColumns(
        {"net_cash_minor": net_cash, "cash_position_minor": cash_position}
    )


def _order_progress(
    orders: DataFrame,
    captures: DataFrame,
    refunds: DataFrame,
    shipments: DataFrame,
    scans: DataFrame,
    stores: DataFrame,
    first: date,
) -> DataFrame:
    """Return each order's amounts and its order, ship, return and refund dates, using only events before ``first``."""

    def filter_history(df: DataFrame, timestamp_col: str, date_col: str) -> DataFrame:
        return with_business_date(df, stores, timestamp_col, date_col).where(
            F.col(date_col) < first
        )

    def min_aggs(*columns: str) -> list[Column]:
        return [F.min(name).alias(name) for name in columns]

    refund_dates = (
        filter_history(refunds, "event_ts", "refunded_on")
        .groupBy(*PAYMENT_KEY)
        .agg(*min_aggs("refunded_on"))
    )
    past_captures = filter_history(captures, "event_ts", "paid_on").join(
        refund_dates, list(PAYMENT_KEY), "left"
    )
    return_scans = filter_history(
        scans.where(F.col("status").isin("returning", "returned")),
        "event_ts",
        "sent_back_on",
    )
    return_dates = return_scans.groupBy(*SHIPMENT_KEY).agg(*min_aggs("sent_back_on"))
    past_shipments = filter_history(shipments, "shipped_at", "shipped_on").join(
        return_dates, list(SHIPMENT_KEY), "left"
    )
    milestones = group_by_order(
        union_by_name([past_captures, past_shipments]), orders
    ).agg(
        *totals("amount_minor", "freight_minor"),
        *min_aggs("shipped_on", "sent_back_on", "refunded_on")
    )
    past_orders = with_business_date(
        filter_history(orders, "created_at", "ordered_on"),
        stores,
        "cancelled_at",
        "cancelled_on",
    )
    is_cancelled = F.coalesce(F.col("cancelled_on") < first, F.lit(False)).alias(
        "cancelled"
    )
    return past_orders.select(*ORDER_KEY, "ordered_on", is_cancelled).join(
        milestones, list(ORDER_KEY), "left"
    )


def _shipping_backlog(progress: DataFrame) -> DataFrame:
    """Return shipped and pending orders, imputing the store's mean freight for those not yet shipped."""
    is_shipped = F.isnotnull("shipped_on")
    mean_freight = (
        progress.where(is_shipped)
        .groupBy("store_id")
        .agg(F.avg("freight_minor").alias("usual"))
    )
    joined = broadcast_join_if_small(
        progress.where(is_shipped | ~F.col("cancelled")),
        mean_freight,
        ["store_id"],
        "inner",
    )
    amount = F.when(is_shipped, F.col("freight_minor")).otherwise(F.col("usual"))
    return joined.withColumns(
        {
            "business_date": F.col("ordered_on"),
            "due_on": F.col("shipped_on"),
            "amount": amount,
        }
    )


def _refund_backlog(progress: DataFrame) -> DataFrame:
    """Return prepaid orders with a returning or returned shipment, valued at the captured amount."""
    returns = progress.where(F.isnotnull("sent_back_on") & (F.col("amount_minor") > 0))
    column_mapping = {
        "sent_back_on": "business_date",
        "refunded_on": "due_on",
        "amount_minor": "amount",
    }
    return returns.withColumnsRenamed(column_mapping)


def _subtract_backlog_share(
    forecast: DataFrame, flow: str, backlog: Backlog, history: DataFrame
) -> DataFrame:
    """Subtract the backlog's share from a forecast flow to avoid double counting."""
    by_store = union_by_name([history, backlog.settled()]).groupBy("store_id")
    explained_shares = by_store.agg(
        F.least(
            zero_if_null(safe_divide(total("amount"), total(flow))), F.lit(1.0)
        ).alias("explained")
    )
    with_shares = backlog.with_known_share(
        broadcast_join_if_small(forecast, explained_shares, ["store_id"])
    )
    residual_share = 1 - F.greatest("explained", F.lit(0.0)) * F.col("known_share")
    return with_shares.withColumn(flow, F.col(flow) * residual_share).select(
        forecast.columns
    )


def _captures_by_payout_delay(
    captures: DataFrame, payouts: DataFrame, stores: DataFrame, first: date
) -> DataFrame:
    """Aggregate captures before ``first`` by store, date and payout ``delay`` in days (null if not yet paid out)."""
    past_payouts = with_business_date(payouts, stores, "event_ts", "paid_on").where(
        F.col("paid_on") < first
    )
    past_captures = with_business_date(captures, stores, "event_ts").where(
        F.col("business_date") < first
    )
    batches = past_captures.groupBy(*PAYOUT_KEY, "business_date").agg(
        F.count("*").alias("captures"),
        total("amount_minor").alias("captured_minor"),
        total("fee_minor").alias("fees_minor"),
    )
    days_to_payout = F.datediff("paid_on", "business_date")
    delay = F.when(days_to_payout < 0, 0).otherwise(days_to_payout).alias("delay")
    joined = batches.join(
        past_payouts.select(*PAYOUT_KEY, "paid_on"), list(PAYOUT_KEY), "left"
    )
    return joined.groupBy(*STORE_DAY_KEY, delay).agg(
        *totals("captures", "captured_minor", "fees_minor")
    )


def _expected_payouts(
    receivables: DataFrame, captures_by_delay: DataFrame, first: date
) -> DataFrame:
    """Allocate each store-day's receivables across the historical payout delays that have not yet elapsed.

    The delay distribution is estimated per store and weekday, because with weekly payouts the delay depends on the
    day of capture. Groups with no history fall back to the distribution across all stores.
    """
    weekday = F.weekday("business_date").alias("weekday")
    settled = captures_by_delay.where(F.col("delay").isNotNull())
    # One element per distinct delay, so the collected arrays stay small.
    histogram = F.collect_list(F.struct("delay", "captures")).alias("delays")
    delay_counts = settled.groupBy("store_id", weekday, "delay").agg(
        *totals("captures")
    )
    store_delays = delay_counts.groupBy("store_id", "weekday").agg(histogram)
    global_delays = (
        settled.groupBy("delay").agg(*totals("captures")).agg(histogram).scalar()
    )

    net_amount = (F.col("captured_minor") - F.col("fees_minor")).alias("net")
    pending = receivables.select(*STORE_DAY_KEY, weekday, net_amount).join(
        store_delays, ["store_id", "weekday"], "left"
    )
    exploded = pending.withColumn("delays", F.coalesce("delays", global_delays)).select(
        *STORE_DAY_KEY, "net", F.inline("delays")
    )
    payout_date = F.date_add("business_date", "delay")
    share = F.col("captures") / F.sum("captures").over(
        Window.partitionBy(*STORE_DAY_KEY)
    )
    allocated = exploded.where(payout_date >= first).withColumn(
        "payouts_minor", F.col("net") * share
    )
    return allocated.select(
        "store_id", payout_date.alias("business_date"), "payouts_minor"
    )
