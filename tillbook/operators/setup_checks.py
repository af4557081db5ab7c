"""Checks for misconfigured store integrations: rejected credentials, mismatched ad accounts and unmapped scan codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import total
from tillbook.functions.identifiers import valid_ad_account
from tillbook.operators.lockouts import is_auth_error_status, is_auth_error_message
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.operators.tracking import CODE_KEY, normalize_scan_codes

PAGE_ERROR_TYPES = (
    "unauthorized",
    "throttled",
    "bad_request",
    "unavailable",
    "unreadable",
)
# Patterns that identify rate limiting and vendor outages in a response's ``error`` field.
_THROTTLED_PATTERN = "(?i)rate.?limit|too many requests|throttl"
_UNAVAILABLE_PATTERN = "(?i)unavailable|timed? ?out|maintenance"


def api_diagnostics(validated_pages: DataFrame) -> DataFrame:
    """Report error counts by type, the last successful fetch and the latest page's ``diagnosis`` per store and resource.

    Some vendors return errors with HTTP 200, so failed pages are classified by response body as well as status code.
    """
    status = F.col("http_status")
    reason = F.col("reason")
    error = F.get_json_object("body", "$.error")
    page_result = (
        F.when(reason.isNull(), "ok")
        .when(
            is_auth_error_status(status) | is_auth_error_message(F.col("body")),
            "unauthorized",
        )
        .when((status == 429) | error.rlike(_THROTTLED_PATTERN), "throttled")
        .when(status.between(400, 499) & (status != 408), "bad_request")
        .when(
            (reason == "http_error") | error.rlike(_UNAVAILABLE_PATTERN), "unavailable"
        )
        .otherwise("unreadable")
    )
    classified_pages = validated_pages.select(
        "page_id", "store_id", "resource", "fetched_at", page_result.alias("verdict")
    ).distinct()
    return classified_pages.groupBy("store_id", "resource").agg(
        F.count("*").alias("pages"),
        *[
            F.count_if(F.col("verdict") == error_type).alias(error_type)
            for error_type in PAGE_ERROR_TYPES
        ],
        F.max(F.when(F.col("verdict") == "ok", F.col("fetched_at"))).alias(
            "last_good_at"
        ),
        F.max_by("verdict", F.struct("fetched_at", "page_id")).alias("diagnosis"),
    )


def check_ad_account_ownership(
    ad_spend: DataFrame, store_feeds: DataFrame
) -> DataFrame:
    """Classify each ad account a store has spend on as its own, another store's or not configured.

    Spend on another store's account usually means that credentials were copied when the store was set up.
    """
    ad_feeds = store_feeds.where(F.col("feed") == "ads")
    # The size of the collected set is bounded by the store registry.
    account_owners = ad_feeds.groupBy(
        valid_ad_account(F.col("account_ref")).alias("account")
    ).agg(F.collect_set("store_id").alias("owners"))
    account_spend = ad_spend.groupBy("store_id", "ad_account_id").agg(
        total("spend_minor").alias("spend_minor"),
        F.max("spend_date").alias("last_spend_date"),
    )
    ownership = (
        F.when(F.col("owners").isNull(), "not_configured")
        .when(F.array_contains("owners", F.col("store_id")), "own")
        .otherwise("other_store")
    )
    joined_df = broadcast_join_if_small(
        account_spend.withColumn("account", valid_ad_account(F.col("ad_account_id"))),
        account_owners,
        ["account"],
    )
    return joined_df.select(*account_spend.columns, ownership.alias("finding"))


def find_unmapped_scan_codes(
    raw_scans: DataFrame, courier_codes: DataFrame
) -> DataFrame:
    """Return the scan codes missing from the courier code mapping, with the number of parcels affected."""
    unmapped_scans = broadcast_join_if_small(
        normalize_scan_codes(raw_scans), courier_codes, CODE_KEY, "left_anti"
    )
    return unmapped_scans.groupBy(*CODE_KEY).agg(
        F.count_distinct("awb", "store_id").alias("parcels"),
        F.min("event_ts").alias("first_scan_at"),
        F.max("event_ts").alias("last_scan_at"),
    )
