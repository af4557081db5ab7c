"""Customer reports. Guests have no customer ID and appear only in order counts.

Orders are always aggregated per customer before any window function, so customers with millions of orders cause no skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, total
from tillbook.functions.identifiers import email_key, phone_key
from tillbook.operators.calendar import fill_gaps, with_business_date
from tillbook.operators.components import connected_components
from tillbook.operators.finance import STORE_DAY_KEY, truncate_to_grain
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.state import CUSTOMER_KEY, live
from tillbook.runtime import materialize


def filter_non_guest_orders(orders: DataFrame) -> DataFrame:
    """Return the live orders that have a customer ID."""
    return live(orders).where(F.col("customer_id").isNotNull())


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate live orders into each customer's order count, sales, and first and last order timestamps."""
    return (
        filter_non_guest_orders(orders)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("orders"),
            total("total_minor").alias("sales_minor"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the totals for each customer with orders, enriched with the name from ``customers``."""
    enriched = customer_totals(orders).join(
        customers.select(*CUSTOMER_KEY, "name"), list(CUSTOMER_KEY), "left"
    )
    return enriched.select(
        "store_id",
        "customer_id",
        "name",
        "orders",
        "sales_minor",
        "first_order_at",
        "last_order_at",
    )


def cohort_retention(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute retention and sales for each monthly acquisition cohort, through the store's last active month."""
    with_date = with_business_date(
        filter_non_guest_orders(orders), stores, "created_at"
    )
    monthly_sales = with_date.groupBy(
        *CUSTOMER_KEY, truncate_to_grain("business_date", "month").alias("month")
    ).agg(total("total_minor").alias("sales_minor"))
    cohort_activity = (
        monthly_sales.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*CUSTOMER_KEY))
        )
        .groupBy("store_id", "cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            total("sales_minor").alias("sales_minor"),
        )
        .withColumn("last_month", F.max("month").over(Window.partitionBy("store_id")))
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
    )
    cohort_key = ["store_id", "cohort_month"]
    filled = fill_gaps(
        cohort_activity,
        cohort_key,
        "months_since",
        F.months_between("last_month", "cohort_month").cast("int"),
    )
    cumulative_window = Window.partitionBy(cohort_key).orderBy("months_since")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return filled.fillna(0).select(
        *cohort_key,
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "sales_minor",
        (F.sum("sales_minor").over(cumulative_window) / cohort_size).alias(
            "sales_per_customer"
        ),
    )


def active_buyers(
    orders: DataFrame, stores: DataFrame, days: int = 30, precision_bits: int = 13
) -> DataFrame:
    """Compute exact order counts and approximate distinct buyers per store-day over the trailing ``days``.

    Each store-day is aggregated into one HyperLogLog sketch, and the window merges sketches instead of recounting
    buyers. The standard error is about 1% at the default precision.
    """
    daily = (
        with_business_date(live(orders), stores, "created_at")
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", precision_bits).alias("buyers"),
        )
    )
    trailing_window = (
        Window.partitionBy("store_id").orderBy("business_date").rowsBetween(1 - days, 0)
    )
    return fill_gaps(daily, ["store_id"], "business_date").select(
        *STORE_DAY_KEY,
        zero_if_null(F.sum("orders").over(trailing_window)).alias(f"orders_{days}d"),
        zero_if_null(
            F.hll_sketch_estimate(F.hll_union_agg("buyers").over(trailing_window))
        ).alias(f"buyers_{days}d"),
    )


def resolve_customer_identities(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Transitively link a store's accounts that share an email or phone number, and compute totals per person."""
    # Email keys contain an @ and phone keys only digits, so the two cannot collide.
    contact_keys = F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    with_sales = customers.join(customer_totals(orders), list(CUSTOMER_KEY), "left")
    accounts = materialize(
        with_sales.select(*CUSTOMER_KEY, "sales_minor", contact_keys.alias("contacts"))
    )

    labels = connected_components(
        _build_contact_edges(accounts), ["store_id"]
    ).withColumnRenamed("node", "customer_id")
    labelled = accounts.join(labels, list(CUSTOMER_KEY), "left")
    members = materialize(
        labelled.select(
            *CUSTOMER_KEY,
            "sales_minor",
            F.coalesce("component", "customer_id").alias("component"),
        )
    )
    person_totals = members.groupBy("component", "store_id").agg(
        F.min("customer_id").alias("person_id"),
        F.count("*").alias("accounts"),
        total("sales_minor").alias("person_sales_minor"),
    )
    return skew_safe_join(
        members, person_totals, ["component", "store_id"], "inner"
    ).select("store_id", "customer_id", "person_id", "accounts", "person_sales_minor")


def _build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest customer ID with the same contact, so the edge count is linear, not quadratic."""
    join_key = ["contact", "store_id"]
    account_contacts = accounts.select(
        *CUSTOMER_KEY, F.explode("contacts").alias("contact")
    )
    shared_contacts = (
        account_contacts.groupBy(join_key)
        .agg(F.min("customer_id").alias("left"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    edges = skew_safe_join(account_contacts, shared_contacts, join_key, "inner").select(
        "store_id", "left", F.col("customer_id").alias("right")
    )
    return edges.where(F.col("left") != F.col("right"))
