"""Map courier scans to canonical statuses and derive the current status of each shipment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null
from tillbook.functions.times import micros_between
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.operators.state import SHIPMENT_KEY
from tillbook.runtime import materialize

# Canonical statuses. The order breaks ties between scans with the same timestamp: later entries sort later.
STATUSES = (
    "unknown",
    "picked_up",
    "in_transit",
    "out_for_delivery",
    "attempt_failed",
    "delivered",
    "returning",
    "returned",
)
BOOKED = "booked"
TERMINAL_STATUSES = ("delivered", "returned")
CODE_KEY = ("shipping_partner", "code")

_STATUS_BITS = (len(STATUSES) - 1).bit_length()


def normalize_scan_codes(raw_scans: DataFrame) -> DataFrame:
    """Drop scans without a timestamp, and trim and uppercase their codes to match the courier code mapping."""
    return raw_scans.where(F.col("event_ts").isNotNull()).withColumn(
        "code", F.upper(F.trim("code"))
    )


def map_codes_to_statuses(raw_scans: DataFrame, courier_codes: DataFrame) -> DataFrame:
    """Map the courier code of each timestamped scan to a canonical status, defaulting to ``unknown``."""
    return broadcast_join_if_small(
        normalize_scan_codes(raw_scans), courier_codes, CODE_KEY
    ).select(
        *SHIPMENT_KEY,
        "event_ts",
        F.coalesce("status", F.lit("unknown")).alias("status"),
        F.col("fetched_at").alias("first_seen_at"),
    )


def encode_scan_sort_key() -> Column:
    """Pack a scan's timestamp and status into a single integer sort key.

    Scans are the largest table, and ``max`` over an integer uses hash aggregation, whereas a struct requires a sort.
    """
    rank = F.coalesce(
        *[
            F.when(F.col("status") == status, rank)
            for rank, status in enumerate(STATUSES)
        ],
        F.lit(0),
    )
    return F.shiftleft(F.unix_micros("event_ts"), _STATUS_BITS) + rank


def decode_status_rank(sort_key: Column) -> Column:
    """Extract the status's index in ``STATUSES`` from a scan sort key."""
    return F.pmod(sort_key, 2**_STATUS_BITS).cast("int")


def decode_status(sort_key: Column) -> Column:
    """Extract the status from a scan sort key, defaulting to ``booked`` when there is no scan."""
    return F.coalesce(
        F.get(F.lit(list(STATUSES)), decode_status_rank(sort_key)), F.lit(BOOKED)
    )


def decode_scan_time(sort_key: Column) -> Column:
    """Extract the timestamp from a scan sort key."""
    return F.timestamp_micros(F.shiftright(sort_key, _STATUS_BITS))


def with_shipment_status(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Add ``status``, ``last_scan_at``, ``delivered_at``, ``failed_attempts`` and ``transit`` to each shipment.

    ``transit`` is the time in microseconds to the first delivery scan, and is null if that scan predates ``shipped_at``.
    """

    def event_ts_for_status(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("event_ts"))

    scan_summary = scans.groupBy(*SHIPMENT_KEY).agg(
        F.max(encode_scan_sort_key()).alias("last_scan"),
        F.min(event_ts_for_status("delivered")).alias("delivered_at"),
        F.count_distinct(event_ts_for_status("attempt_failed")).alias(
            "failed_attempts"
        ),
    )
    transit_micros = micros_between("shipped_at", "delivered_at")
    derived_cols = {
        "status": decode_status(F.col("last_scan")),
        "last_scan_at": decode_scan_time(F.col("last_scan")),
        "failed_attempts": zero_if_null("failed_attempts"),
        "transit": F.when(transit_micros >= 0, transit_micros),
    }
    return (
        shipments.join(scan_summary, list(SHIPMENT_KEY), "left")
        .withColumns(derived_cols)
        .drop("last_scan")
    )


def get_open_shipments(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Return non-terminal shipments with their ``status`` and the time they last entered it, ``status_since``.

    This is the time of the first scan with that status, unless the shipment left the status and re-entered it. Only
    the scans of those few shipments need a second pass.
    """
    key_cols = list(SHIPMENT_KEY)
    sort_key = F.col("position")
    encoded_scans = scans.select(*key_cols, encode_scan_sort_key().alias("position"))
    sort_keys_by_status = [
        F.when(decode_status_rank(sort_key) == rank, sort_key)
        for rank in range(len(STATUSES))
    ]
    status_ranges = F.array(
        *[
            F.struct(F.max(expr).alias("last"), F.min(expr).alias("first"))
            for expr in sort_keys_by_status
        ]
    )
    sorted_ranges = encoded_scans.groupBy(key_cols).agg(
        F.sort_array(status_ranges, asc=False).alias("spans")
    )
    latest_ranges = sorted_ranges.select(
        *key_cols,
        F.col("spans")[0].alias("now"),
        F.col("spans")[1]["last"].alias("last_other"),
    )
    shipments_with_status = shipments.join(latest_ranges, key_cols, "left").withColumn(
        "status", decode_status(F.col("now.last"))
    )
    open_shipments = materialize(
        shipments_with_status.where(~F.col("status").isin(*TERMINAL_STATUSES))
    )

    reentered_shipments = open_shipments.where(
        F.col("now.first") < F.col("last_other")
    ).select(*key_cols, "last_other")
    latest_run_scans = broadcast_join_if_small(
        encoded_scans, reentered_shipments, key_cols, "inner"
    ).where(sort_key > F.col("last_other"))
    latest_run_starts = latest_run_scans.groupBy(key_cols).agg(
        F.min(sort_key).alias("back_at")
    )
    status_since = F.coalesce(
        decode_scan_time(F.coalesce("back_at", "now.first")), "shipped_at"
    )
    return open_shipments.join(latest_run_starts, key_cols, "left").select(
        *shipments.columns, "status", status_since.alias("status_since")
    )
