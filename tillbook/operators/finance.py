"""Sales, cash collection and cost reports per store.

Each fact is assigned to the business date of its own timestamp. Facts are unioned and summed rather than joined, so a
report needs only one aggregation over a few columns. Net cash is not profit: the feeds exclude cost of goods and tax.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import (
    array_median,
    zero_if_null,
    safe_divide,
    totals,
)
from tillbook.operators.calendar import (
    expand_date_range,
    fill_missing_dates,
    with_business_date,
)
from tillbook.operators.registry import with_currency
from tillbook.operators.relational import union_by_name
from tillbook.operators.state import live

STORE_DAY_KEY = ("store_id", "business_date")
MEASURES = (
    "orders",
    "sales_minor",
    "captured_minor",
    "fees_minor",
    "refunds_minor",
    "freight_minor",
    "ad_spend_minor",
)
GRAINS = ("day", "week", "month")


def sales_facts(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one fact per live order, dated by its creation time."""
    return _build_facts(
        live(orders),
        stores,
        "created_at",
        orders=F.lit(1),
        sales_minor=F.col("total_minor"),
    )


def capture_facts(captures: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the amount and fee of each capture, dated by its event time."""
    return _build_facts(
        captures,
        stores,
        "event_ts",
        captured_minor=F.col("amount_minor"),
        fees_minor=F.col("fee_minor"),
    )


def refund_facts(refunds: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the amount of each refund, dated by its event time."""
    return _build_facts(
        refunds, stores, "event_ts", refunds_minor=F.col("amount_minor")
    )


def freight_facts(shipments: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the freight cost of each shipment, dated by its ship time."""
    return _build_facts(
        shipments, stores, "shipped_at", freight_minor=F.col("freight_minor")
    )


def ad_facts(ad_spend: DataFrame) -> DataFrame:
    """Return one spend fact per campaign and day. ``spend_date`` is already a business date."""
    return ad_spend.select(
        "store_id",
        F.col("spend_date").alias("business_date"),
        F.col("spend_minor").alias("ad_spend_minor"),
    )


def remittance_facts(remittance_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each remittance line's cash-on-delivery amount net of courier fees, dated by its remittance time."""
    return _build_facts(
        remittance_lines,
        stores,
        "remitted_at",
        cod_minor=zero_if_null("collected_minor") - zero_if_null("fee_minor"),
    )


def aggregate_daily(*facts: DataFrame) -> DataFrame:
    """Union the fact DataFrames and sum their measures by store and business date."""
    all_facts = union_by_name(facts)
    return all_facts.groupBy(*STORE_DAY_KEY).agg(
        *totals(*[name for name in all_facts.columns if name not in STORE_DAY_KEY])
    )


def aggregate_daily_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the count and value of live orders per store and day, omitting days without orders."""
    return aggregate_daily(sales_facts(orders, stores))


def daily_finance(
    orders: DataFrame,
    captures: DataFrame,
    refunds: DataFrame,
    shipments: DataFrame,
    ad_spend: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Aggregate all ``MEASURES`` for each store and day with at least one fact. Other reports derive from this."""
    return aggregate_daily(
        sales_facts(orders, stores),
        capture_facts(captures, stores),
        refund_facts(refunds, stores),
        freight_facts(shipments, stores),
        ad_facts(ad_spend),
    )


def truncate_to_grain(date_col: Column | str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(
            f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}."
        )
    return F.to_date(date_col) if grain == "day" else F.trunc(date_col, grain)


def finance_summary(
    daily_metrics: DataFrame, stores: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate daily metrics to each grain. Ratios are computed from the aggregated totals."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            truncate_to_grain("business_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    group_keys = ["store_id", "grain", "period_start"]
    aggregated = (
        daily_metrics.select("*", F.inline(F.array(*periods)))
        .groupBy(group_keys)
        .agg(*totals(*MEASURES))
    )
    return with_currency(aggregated, stores).select(
        *group_keys,
        "currency",
        *MEASURES,
        _net_cash(),
        safe_divide("sales_minor", "orders").alias("avg_order_value"),
        _return_on_ad_spend(),
    )


def store_rollup(daily_metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up metrics to month, store and currency level.

    Amounts are never summed across currencies, so unregistered stores, which have no currency, are excluded.
    """
    registered_metrics = with_currency(daily_metrics, stores).where(
        F.col("currency").isNotNull()
    )
    group_keys = ["currency", "store_id", "month_start"]
    aggregated = (
        registered_metrics.withColumn(
            "month_start", truncate_to_grain("business_date", "month")
        )
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(*totals(*MEASURES))
    )
    level = (
        F.when(F.col("store_id").isNull(), "currency")
        .when(F.col("month_start").isNull(), "store")
        .otherwise("month")
    )
    return aggregated.select(
        level.alias("level"),
        *group_keys,
        "orders",
        "sales_minor",
        "captured_minor",
        _total_costs().alias("costs_minor"),
        _net_cash(),
        _return_on_ad_spend(),
    )


def store_totals(
    daily_metrics: DataFrame, counts: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each store's totals and net cash over all dates, followed by the summed columns of ``counts``."""
    count_cols = counts.drop("store_id").columns
    aggregated = (
        union_by_name([daily_metrics, counts, stores.select("store_id")])
        .groupBy("store_id")
        .agg(*totals(*MEASURES, *count_cols))
    )
    return aggregated.select("store_id", *MEASURES, _net_cash(), *count_cols)


def densify_daily_metrics(
    daily_metrics: DataFrame, stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return store metrics for every date from ``start_date`` through ``end_date``, zero-filling missing days."""
    in_period = daily_metrics.where(
        F.col("business_date").between(start_date, end_date)
    )
    return aggregate_daily(
        expand_date_range(stores.select("store_id"), start_date, end_date), in_period
    )


def dashboard_days(
    daily_metrics: DataFrame, stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the measures from ``densify_daily_metrics`` along with net cash."""
    return densify_daily_metrics(daily_metrics, stores, start_date, end_date).select(
        *STORE_DAY_KEY, *MEASURES, _net_cash()
    )


def with_total_cash(daily_metrics: DataFrame) -> DataFrame:
    """Add net cash and total cash (net cash plus ``cod_minor``). The input must include ``cod_minor``."""
    with_net_cash = daily_metrics.select(
        *STORE_DAY_KEY, *MEASURES, _net_cash(), "cod_minor"
    )
    return with_net_cash.withColumn(
        "total_cash_minor", F.col("net_cash_minor") + F.col("cod_minor")
    )


def finance_trend(sales: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Fill missing dates in daily sales and compute running totals, trailing totals and day-over-day change."""
    date_window = Window.partitionBy("store_id").orderBy("business_date")
    previous_sales = F.lag("sales_minor").over(date_window)
    change = F.col("sales_minor") - previous_sales
    return fill_missing_dates(sales).select(
        *STORE_DAY_KEY,
        "sales_minor",
        F.sum("sales_minor").over(date_window).alias("running_sales_minor"),
        F.sum("sales_minor")
        .over(date_window.rowsBetween(1 - trailing_days, 0))
        .alias(f"trailing_{trailing_days}d_minor"),
        change.alias("change_minor"),
        safe_divide(change, previous_sales).alias("change_rate"),
    )


def detect_sales_anomalies(
    sales: DataFrame, history_days: int = 28, threshold: float = 5.0
) -> DataFrame:
    """Score each day's order count against the preceding days using the median absolute deviation (MAD).

    Using medians prevents an earlier spike from masking a later one. The MAD is floored at 1 when scoring;
    otherwise a low-volume store would be flagged for every order.
    """
    history_window = (
        Window.partitionBy("store_id")
        .orderBy("business_date")
        .rowsBetween(-history_days, -1)
    )
    with_history = fill_missing_dates(sales).withColumn(
        "earlier", F.collect_list("orders").over(history_window)
    )
    scored = (
        with_history.where(F.size("earlier") == history_days)
        .withColumn("usual_orders", array_median(F.col("earlier")))
        .withColumn(
            "spread",
            array_median(
                F.transform(
                    "earlier", lambda count: F.abs(count - F.col("usual_orders"))
                )
            ),
        )
        .withColumn(
            "score",
            (F.col("orders") - F.col("usual_orders"))
            / F.greatest("spread", F.lit(1.0)),
        )
    )
    flag = (
        F.when(F.col("score") > threshold, "spike")
        .when(F.col("score") < -threshold, "drop")
        .otherwise("normal")
    )
    return scored.select(
        *STORE_DAY_KEY, "orders", "usual_orders", "spread", "score", flag.alias("flag")
    )


def compare_reports(published: DataFrame, final: DataFrame) -> DataFrame:
    """Compare the published and final daily sales reports, flagging days that differ as ``restated``."""
    comparison = aggregate_daily(
        *[
            report.select(
                *STORE_DAY_KEY,
                *[
                    F.col(name).alias(f"{version}_{name}")
                    for name in ("orders", "sales_minor")
                ],
            )
            for version, report in (("published", published), ("final", final))
        ]
    )
    orders_differ = F.col("published_orders") != F.col("final_orders")
    return comparison.withColumn(
        "restated",
        orders_differ | (F.col("published_sales_minor") != F.col("final_sales_minor")),
    )


def _build_facts(
    df: DataFrame, stores: DataFrame, timestamp_col: str, **measures: Column
) -> DataFrame:
    dated_df = with_business_date(df, stores, timestamp_col)
    return dated_df.select(
        *STORE_DAY_KEY, *[measure.alias(name) for name, measure in measures.items()]
    )


def _total_costs() -> Column:
    return (
        F.col("fees_minor")
        + F.col("refunds_minor")
        + F.col("freight_minor")
        + F.col("ad_spend_minor")
    )


def _net_cash() -> Column:
    return (F.col("captured_minor") - _total_costs()).alias("net_cash_minor")


def _return_on_ad_spend() -> Column:
    return safe_divide("sales_minor", "ad_spend_minor").alias("roas")
