"""Ad spend and marketing performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import safe_divide, total, totals
from tillbook.operators.calendar import with_business_date
from tillbook.operators.finance import (
    ad_facts,
    aggregate_daily,
    truncate_to_grain,
    sales_facts,
)
from tillbook.operators.relational import union_by_name
from tillbook.operators.state import AD_SPEND_KEY, CUSTOMER_KEY, live


def campaign_daily_spend(snapshots: DataFrame) -> DataFrame:
    """Return the latest spend per campaign and day, with the pull count and the correction from peak spend."""
    latest_snapshot = F.max_by(
        F.struct("campaign_name", "spend_minor"),
        F.struct("fetched_at", "landed_id", "pos"),
    )
    daily_spend = snapshots.groupBy(*AD_SPEND_KEY).agg(
        latest_snapshot.alias("last"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("fetched_at").alias("pulls"),
        F.max("spend_minor").alias("peak_minor"),
    )
    correction = (F.col("peak_minor") - F.col("last.spend_minor")).alias(
        "corrected_minor"
    )
    return daily_spend.select(
        "store_id",
        "ad_account_id",
        "campaign_id",
        "spend_date",
        "last.*",
        "last_fetched_at",
        "pulls",
        correction,
    )


def top_campaigns(ad_spend: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's top campaigns by spend, with their spend share. Ties go to the lower campaign id."""
    campaigns = ad_spend.groupBy("store_id", "campaign_id").agg(
        total("spend_minor").alias("spend_minor"),
        F.count_distinct(F.when(F.col("spend_minor") > 0, F.col("spend_date"))).alias(
            "active_days"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.desc("spend_minor"), "campaign_id")
    )
    top_ranked = campaigns.withColumn("spend_rank", rank).where(
        F.col("spend_rank") <= top_n
    )
    store_spend = ad_spend.groupBy("store_id").agg(
        total("spend_minor").alias("store_spend_minor")
    )
    share = safe_divide("spend_minor", "store_spend_minor").alias("spend_share")
    return top_ranked.join(store_spend, "store_id").select(
        "store_id", "campaign_id", "spend_rank", "spend_minor", "active_days", share
    )


def acquisition_cost(
    orders: DataFrame, ad_spend: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute weekly customer acquisition cost: ad spend per customer whose first order was in that week."""
    week_start = truncate_to_grain("business_date", "week").alias("week_start")
    order = F.struct("created_at", "order_id", "total_minor")
    customer_weeks = (
        with_business_date(live(orders), stores, "created_at")
        .groupBy(*CUSTOMER_KEY, week_start)
        .agg(total("total_minor").alias("sales"), F.min(order).alias("first"))
    )
    first_order = F.min("first").over(Window.partitionBy(*CUSTOMER_KEY))
    sales = customer_weeks.withColumn(
        "is_new", F.col("customer_id").isNotNull() & (F.col("first") == first_order)
    )
    new_sales = total(F.when(F.col("is_new"), F.col("first.total_minor")))
    weekly_metrics = (
        union_by_name(
            [sales, ad_facts(ad_spend).select("store_id", week_start, "ad_spend_minor")]
        )
        .groupBy("store_id", "week_start")
        .agg(
            F.count_if("is_new").alias("new_customers"),
            new_sales.alias("new_sales_minor"),
            (total("sales") - new_sales).alias("other_sales_minor"),
            *totals("ad_spend_minor"),
        )
    )
    return weekly_metrics.withColumns(
        {
            "cost_per_new_customer": safe_divide("ad_spend_minor", "new_customers"),
            "new_customer_roas": safe_divide("new_sales_minor", "ad_spend_minor"),
        }
    )


def join_daily_sales_and_ad_spend(
    orders: DataFrame, ad_spend: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return sales and ad spend for each store and day present in the ad feed."""
    daily_metrics = aggregate_daily(
        sales_facts(orders, stores), ad_facts(ad_spend).withColumn("ad_rows", F.lit(1))
    )
    return daily_metrics.where(F.col("ad_rows") > 0).drop("ad_rows")


def ad_spend_response(
    orders: DataFrame, ad_spend: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute each store's least-squares slope of daily sales on daily ad spend, with one intercept per weekday."""
    daily_metrics = join_daily_sales_and_ad_spend(orders, ad_spend, stores).repartition(
        "store_id"
    )
    weekday_window = Window.partitionBy("store_id", F.weekday("business_date"))
    centred = daily_metrics.select(
        "store_id",
        (F.col("ad_spend_minor") - F.avg("ad_spend_minor").over(weekday_window)).alias(
            "dx"
        ),
        (F.col("sales_minor") - F.avg("sales_minor").over(weekday_window)).alias("dy"),
    )
    dx, dy = F.col("dx"), F.col("dy")
    sxx = F.sum(dx * dx)
    sxy = F.sum(dx * dy)
    syy = F.sum(dy * dy)
    return centred.groupBy("store_id").agg(
        F.count("*").alias("days"),
        safe_divide(sxy, sxx).alias("sales_per_spend"),
        safe_divide(sxy * sxy, sxx * syy).alias("partial_r2"),
    )
