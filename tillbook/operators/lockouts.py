"""Detect periods during which a vendor rejected a store's access token."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import DAY, period_index
from tillbook.operators.relational import union_by_name
from tillbook.runtime import materialize

INTEGRATION_KEY = ("store_id", "integration")
# Integrations with their own token, and resources that share the storefront token.
INTEGRATIONS = ("orders", "ads", "payments", "velocity", "itl")
STOREFRONT_RESOURCES = ("products", "customers")
# Vendor error messages for a rejected token. Some are returned with HTTP 200.
_AUTH_ERROR_PATTERN = "(?i)token rejected|Access Token Not Match"


def is_auth_error_status(http_status: Column) -> Column:
    """Return whether the HTTP status indicates an auth error (401 or 403)."""
    return F.coalesce(http_status.isin(401, 403), F.lit(False))


def is_auth_error_message(message: Column) -> Column:
    """Return whether a response body or error message indicates a rejected token."""
    return F.coalesce(message.rlike(_AUTH_ERROR_PATTERN), F.lit(False))


def credential_lockouts(validated_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per streak of auth failures. ``recovered_at`` is the first strictly later success, or null.

    Other failure types neither start nor end a lockout. Attempts are partitioned by day for sorting; failures with
    no later success that day use the first success of a subsequent day.
    """
    attempts = materialize(
        _get_auth_attempts(validated_pages, runs).withColumn(
            "day", period_index("at", DAY)
        )
    )
    success_ts = F.when(F.col("ok"), F.col("at"))
    day_keys = [*INTEGRATION_KEY, "day"]
    later_days_window = (
        Window.partitionBy(*INTEGRATION_KEY)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_successes = attempts.groupBy(day_keys).agg(
        F.min(success_ts).alias("first_ok_at")
    )
    next_successes = first_successes.select(
        *day_keys, F.min("first_ok_at").over(later_days_window).alias("later_ok_at")
    )

    rest_of_day_window = (
        Window.partitionBy(day_keys)
        .orderBy(F.desc("at"), "ok")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        attempts.join(next_successes, day_keys)
        .withColumn(
            "recovered_at",
            F.coalesce(F.min(success_ts).over(rest_of_day_window), "later_ok_at"),
        )
        .where(~F.col("ok"))
        .groupBy(*INTEGRATION_KEY, "recovered_at")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("last_refused_at"),
            F.count("*").alias("refusals"),
            F.count_if(~F.col("by_status")).alias("text_only"),
        )
    )


def _get_auth_attempts(validated_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return deduplicated successes and auth failures from fetched pages and run logs."""
    page_attempts = validated_pages.withColumnsRenamed(
        {"resource": "feed", "fetched_at": "at", "body": "message"}
    )
    run_attempts = runs.withColumnRenamed("finished_at", "at")
    all_attempts = union_by_name(
        [
            page_attempts.withColumn("ok", F.isnull("reason")),
            run_attempts.withColumn("ok", F.col("status") == "ok"),
        ]
    )
    integration = F.when(F.col("feed").isin(*STOREFRONT_RESOURCES), "orders").otherwise(
        F.col("feed")
    )
    has_auth_error_status = is_auth_error_status(F.col("http_status"))
    auth_attempts = all_attempts.where(
        F.col("ok") | has_auth_error_status | is_auth_error_message(F.col("message"))
    )
    with_integration = auth_attempts.withColumns(
        {"integration": integration, "by_status": has_auth_error_status}
    )
    with_integration = with_integration.where(F.col("integration").isin(*INTEGRATIONS))
    return with_integration.select(
        *INTEGRATION_KEY, "page_id", "run_id", "at", "ok", "by_status"
    ).distinct()
