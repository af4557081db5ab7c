"""Parse landed API pages from bulk pulls into typed records, and validate both pages and records.

All requested resources are read in a single pass over the pages, and page bodies are never shuffled.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillbook.functions import money, payloads
from tillbook.operators.relational import with_pushdown_barrier
from tillbook.sources import layouts
from tillbook.sources.layouts import Field, RecordLayout, parse_bodies, get_parsed_body


@dataclass(frozen=True)
class Resource:
    """An API resource: the JSON array field holding its records, their layout and the primary amount column."""

    array: str
    layout: RecordLayout
    amount: str | None = None


RESOURCES = {
    "orders": Resource("data", layouts.ORDER, "total_minor"),
    "payments": Resource("data", layouts.API_PAYMENT, "amount_minor"),
    "ads": Resource("data", layouts.AD_SNAPSHOT, "spend_minor"),
    "products": Resource("data", layouts.PRODUCT, "price_minor"),
    "customers": Resource("data", layouts.CUSTOMER),
    "velocity": Resource("shipments", layouts.VELOCITY_SHIPMENT, "freight_minor"),
    "itl": Resource("result", layouts.ITL_SHIPMENT, "freight_minor"),
    "tracking": Resource("data", layouts.SCAN_HISTORY),
}
COURIERS = ("velocity", "itl")

_PAGE_METADATA_COLUMNS = ("page_id", "store_id", "resource", "fetched_at")


def filter_resources(pages_df: DataFrame, resource_names: Collection[str]) -> DataFrame:
    """Filter pages to the given resources."""
    return pages_df.where(F.col("resource").isin(*resource_names))


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each page, null if it is valid, without decoding its records."""
    fieldless_resources = {
        name: replace(resource, layout=RecordLayout())
        for name, resource in RESOURCES.items()
    }
    return _parse_pages(pages_df, fieldless_resources).select(
        *pages_df.columns, "reason"
    )


def screen(
    pages_df: DataFrame,
    resource_names: Collection[str] = tuple(RESOURCES),
    *,
    evidence: bool = False
) -> DataFrame:
    """Explode and validate pages: one row per record, or one row with a null ``pos`` per empty or invalid page.

    Each row has a ``reason``, null unless the page or record is invalid, and its typed record in a column named after
    its resource. Pages for resources outside ``resource_names`` are invalid. Split the result with
    ``select_valid_records`` and ``rejected``.
    With ``evidence=True``, an invalid record keeps its raw JSON in ``body``, which requires reparsing its page.
    """
    return _screen(
        pages_df, {name: RESOURCES[name] for name in resource_names}, evidence
    )


def select_valid_records(validated_df: DataFrame, *resource_names: str) -> DataFrame:
    """Select valid records with their page metadata and position. The resources must share a schema."""
    valid_df = validated_df.where(
        F.col("resource").isin(*resource_names)
        & F.col("pos").isNotNull()
        & F.col("reason").isNull()
    )
    return valid_df.withColumn("record", F.coalesce(*resource_names)).select(
        F.col("page_id").alias("landed_id"),
        "pos",
        "store_id",
        "resource",
        "fetched_at",
        "record.*",
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Select invalid pages with their full body, and invalid records with their raw JSON if it was retained."""
    return validated_df.where(F.col("reason").isNotNull()).select(
        *_PAGE_METADATA_COLUMNS, "pos", "reason", "body"
    )


def extract_records(pages_df: DataFrame, *resource_names: str) -> DataFrame:
    """Extract valid records from raw pages. The resources must share a schema."""
    return select_valid_records(
        screen(filter_resources(pages_df, resource_names), resource_names),
        *resource_names
    )


def to_events(records_df: DataFrame) -> DataFrame:
    """Convert pulled orders or payments to change log rows. Event time is the record's own, not the fetch time."""
    event_id = F.concat_ws("-", F.lit("pull"), "landed_id", "pos")
    return records_df.withColumns(
        {
            "topic": F.lit("pull"),
            "event_id": event_id,
            "received_at": F.col("fetched_at"),
        }
    )


def to_shipments(records_df: DataFrame) -> DataFrame:
    """Convert pulled waybills to shipments, using the resource name as the shipping partner."""
    return records_df.withColumnRenamed("resource", "shipping_partner")


def to_raw_scans(records_df: DataFrame) -> DataFrame:
    """Explode pulled scan histories into one row per scan, leaving courier status codes unmapped."""
    return records_df.select(
        "store_id", "shipping_partner", "awb", "fetched_at", F.inline("scans")
    )


def count_pages_and_records(validated_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count pages, invalid pages, valid records and rejected records per group. Duplicate pages count once."""
    is_record = F.col("pos").isNotNull()
    is_rejected = F.col("reason").isNotNull()
    deduplicated_df = validated_df.select(
        *group_cols, "page_id", "pos", "reason"
    ).distinct()
    counts_df = deduplicated_df.groupBy(*group_cols).agg(
        F.count_if(~is_record | (F.col("pos") == 0)).alias("pages"),
        F.count_if(~is_record & is_rejected).alias("bad_pages"),
        F.count_if(is_record & ~is_rejected).alias("rows_written"),
        F.count_if(is_record & is_rejected).alias("rows_rejected"),
    )
    return counts_df.withColumn(
        "status", F.when(F.col("bad_pages") > 0, "error").otherwise("ok")
    )


def extract_amounts(pages_df: DataFrame) -> DataFrame:
    """Extract the primary amount of every record, valid or not, both as raw text and in exact minor units."""
    amount_fields = {
        name: resource.layout.field(resource.amount)
        for name, resource in RESOURCES.items()
        if resource.amount
    }
    raw_resources = {
        name: replace(
            RESOURCES[name], layout=RecordLayout(Field("raw_amount", field.path))
        )
        for name, field in amount_fields.items()
    }
    minor_unit_resources = [
        name
        for name, field in amount_fields.items()
        if field.encoding is layouts.INTEGER
    ]

    records_df = _screen(
        filter_resources(pages_df, raw_resources), raw_resources
    ).where(F.col("pos").isNotNull())
    amounts_df = records_df.select(
        "page_id",
        "pos",
        "store_id",
        "resource",
        F.coalesce(*raw_resources)["raw_amount"].alias("raw"),
    )
    raw_amount = F.col("raw")
    amount_minor = F.when(
        F.col("resource").isin(minor_unit_resources),
        money.parse_minor_units(raw_amount),
    ).otherwise(money.from_decimal_text(raw_amount))
    return (
        amounts_df.distinct()
        .withColumn("amount_minor", amount_minor)
        .withColumnRenamed("raw", "raw_amount")
    )


def _screen(
    pages_df: DataFrame, resources: Mapping[str, Resource], keep_raw_json: bool = False
) -> DataFrame:
    exploded_df = _explode_records(pages_df, resources, keep_raw_json)
    record_cols = {name: F.col("element")[name] for name in resources}
    decoded_df = with_pushdown_barrier(
        exploded_df,
        {
            name: F.when(
                record_cols[name].isNotNull(),
                resources[name].layout.decode(record_cols[name]),
            )
            for name in record_cols
        },
    )
    rejection_reasons = {
        name: F.when(F.col(name).isNull(), "not_an_object").otherwise(
            resource.layout.rejection(F.col(name))
        )
        for name, resource in resources.items()
    }
    is_page = F.col("pos").isNull()
    validated_df = decoded_df.withColumn(
        "reason",
        F.when(is_page, F.col("reason")).otherwise(
            _case_by_resource(rejection_reasons)
        ),
    )
    body = F.when(is_page, F.col("body"))
    if keep_raw_json:
        body = body.when(F.col("reason").isNotNull(), F.col("element.raw"))
    return validated_df.select(
        *_PAGE_METADATA_COLUMNS, "pos", "reason", body.alias("body"), *resources
    )


def _parse_pages(pages_df: DataFrame, resources: Mapping[str, Resource]) -> DataFrame:
    """Add each page's parsed body and its rejection ``reason``, which is null for valid pages."""
    page_schemas = {
        name: StructType().add(resource.array, ArrayType(resource.layout.shape()))
        for name, resource in resources.items()
    }
    rejection_reasons = {
        name: F.when(get_parsed_body(name).isNull(), "malformed_body").when(
            get_parsed_body(name)[resource.array].isNull(), "missing_array"
        )
        for name, resource in resources.items()
    }
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(~F.col("resource").isin(*resources), "unknown_resource")
        .otherwise(_case_by_resource(rejection_reasons))
    )
    return parse_bodies(pages_df, "resource", page_schemas).withColumn("reason", reason)


def _explode_records(
    pages_df: DataFrame, resources: Mapping[str, Resource], keep_raw_json: bool
) -> DataFrame:
    """Explode valid pages into one row per record, stored in the ``element`` field named after the resource.

    Only one resource array per page can be non-empty, so zipping them lets a single generator handle all resources.
    """
    is_valid = F.col("reason").isNull()
    arrays = [
        F.coalesce(get_parsed_body(name)[resource.array], F.array()).alias(name)
        for name, resource in resources.items()
    ]
    if keep_raw_json:
        raw_arrays = [
            _raw_json_if_invalid(get_parsed_body(name)[resource.array], resource)
            for name, resource in resources.items()
        ]
        arrays.append(F.coalesce(*raw_arrays, F.array()).alias("raw"))
    parsed_df = _parse_pages(pages_df, resources).withColumns(
        {
            "body": F.when(~is_valid, F.col("body")),
            "elements": F.when(is_valid, F.arrays_zip(*arrays)),
        }
    )
    return parsed_df.select(
        *_PAGE_METADATA_COLUMNS,
        "reason",
        "body",
        F.posexplode_outer("elements").alias("pos", "element")
    )


def _raw_json_if_invalid(records: Column, resource: Resource) -> Column:
    """Return the raw JSON of a page's records if any of them is invalid, otherwise null."""
    layout = resource.layout
    has_invalid_record = F.exists(
        records,
        lambda record: record.isNull()
        | layout.rejection(layout.decode(record)).isNotNull(),
    )
    return F.when(
        has_invalid_record, payloads.extract_raw_elements(F.col("body"), resource.array)
    )


def _case_by_resource(exprs_by_resource: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("resource") == name, expr)
            for name, expr in exprs_by_resource.items()
        ]
    )
