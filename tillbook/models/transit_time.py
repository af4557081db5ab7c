"""Predicted transit time (the median) and promised transit time (an upper quantile) for shipments.

The model is a small lookup table of quantiles per lane, i.e. per courier and zone. A lane with too few deliveries
falls back to its zone's quantiles, and then to the global quantiles.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import HOUR, MINUTE
from tillbook.operators.quantiles import exact_percentiles
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.operators.tracking import with_shipment_status
from tillbook.runtime import materialize
from tillbook.sources.table import TableSpec

MODEL = TableSpec(
    "transit_time_model",
    {
        "lane": "string",
        "parcels": "bigint",
        "predicted_hours": "double",
        "promised_hours": "double",
    },
    ("lane",),
    per_store=False,
)

_GLOBAL_GROUP = "all"


def train(
    shipments: DataFrame,
    scans: DataFrame,
    cutoff: datetime,
    service_level: float = 0.9,
    min_parcels: int = 20,
) -> DataFrame:
    """Compute the ``MODEL`` table from shipments first delivered before ``cutoff``."""
    delivery_scans = scans.where(
        (F.col("status") == "delivered") & (F.col("event_ts") < cutoff)
    )
    delivered = with_shipment_status(shipments, delivery_scans).where(
        F.col("transit").isNotNull()
    )
    transit_times = materialize(
        delivered.select("shipping_partner", "dest_zone", "transit")
    )
    by_lane = transit_times.select(
        "transit",
        F.explode(F.array(*_lane_and_zone_keys(), F.lit(_GLOBAL_GROUP))).alias("lane"),
    )
    quantiles = {"predicted_hours": 0.5, "promised_hours": service_level}
    lane_quantiles = exact_percentiles(
        by_lane, ["lane"], "transit", quantiles, bucket=15 * MINUTE, unit=HOUR
    )
    lane_stats = (
        by_lane.groupBy("lane")
        .agg(F.count("*").alias("parcels"))
        .join(lane_quantiles, "lane")
    )
    return lane_stats.where(
        (F.col("parcels") >= min_parcels) | (F.col("lane") == _GLOBAL_GROUP)
    )


def predict(model: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` and ``promised_hours`` from the most specific matching lane, defaulting to 0."""
    output_cols = ["predicted_hours", "promised_hours"]
    lookup = model.select("lane", F.struct(*output_cols).alias("offer"))
    df = shipments.withColumn("best", F.lit(None))
    for lane_key in _lane_and_zone_keys():
        joined = broadcast_join_if_small(
            df.withColumn("lane", lane_key), lookup, ["lane"]
        )
        df = joined.withColumn("best", F.coalesce("best", "offer")).drop("offer")
    global_estimate = (
        lookup.where(F.col("lane") == _GLOBAL_GROUP).select("offer").scalar()
    )
    return (
        df.withColumn("best", F.coalesce("best", global_estimate))
        .select(*shipments.columns, "best.*")
        .fillna(0.0, output_cols)
    )


def _lane_and_zone_keys() -> list[Column]:
    """Return the lookup keys for a shipment's lane and zone, most specific first."""
    zone_key = F.concat(F.lit("zone="), F.coalesce("dest_zone", F.lit("")))
    return [
        F.concat(F.lit("courier="), "shipping_partner", F.lit(" "), zone_key),
        zone_key,
    ]
