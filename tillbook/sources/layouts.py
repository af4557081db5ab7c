"""Field mappings for vendor payloads: each column's JSON path, its encoding and whether it is required.

Supporting a new vendor or a changed payload only requires a new ``RecordLayout``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from tillbook.functions import identifiers, money, payloads, times

_PARSED_COLUMN_TEMPLATE = "parsed_{}"


@dataclass(frozen=True)
class Encoding:
    """A value's JSON type and its decoder, which returns null for unparseable input."""

    json_type: DataType
    decode: Callable[[Column], Column] = lambda value: value


TEXT = Encoding(VariantType(), payloads.text_of)
INTEGER = Encoding(LongType())
MONEY_TEXT = Encoding(StringType(), money.from_decimal_text)
ISO_TIME = Encoding(StringType(), times.from_iso_text)
EPOCH_SECONDS = Encoding(LongType(), times.from_epoch_seconds)
DATE_TEXT = Encoding(StringType(), times.from_date_text)
WAYBILL = Encoding(
    VariantType(), lambda value: identifiers.waybill(payloads.text_of(value))
)


@dataclass(frozen=True)
class Field:
    """Maps a dotted JSON path to a column. ``if_null`` marks it as required and gives the rejection reason."""

    column: str
    path: str
    encoding: Encoding = TEXT
    if_null: str | None = None


class RecordLayout:
    """The fields of one record type. If several required fields are null, the first sets the rejection reason."""

    def __init__(self, *fields: Field) -> None:
        self.fields = fields

    def field(self, column: str) -> Field:
        """Return the field mapped to ``column``."""
        return {field.column: field for field in self.fields}[column]

    def shape(self) -> StructType:
        """Build the JSON parsing schema, containing only the declared paths."""
        root = StructType()
        for field in self.fields:
            *parents, leaf = field.path.split(".")
            node = root
            for name in parents:
                if name not in node.names:
                    node.add(name, StructType())
                node = node[name].dataType
            node.add(leaf, field.encoding.json_type)
        return root

    def decode(self, record: Column) -> Column:
        """Decode a parsed record into a struct of typed columns."""
        return F.struct(
            *[
                field.encoding.decode(_get_nested_field(record, field.path)).alias(
                    field.column
                )
                for field in self.fields
            ]
        )

    def rejection(self, decoded: Column) -> Column:
        """Return the rejection reason for a decoded record, or null if it is valid."""
        reasons = [
            F.when(decoded[field.column].isNull(), field.if_null)
            for field in self.fields
            if field.if_null
        ]
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    def as_list(self) -> Encoding:
        """Return the encoding for a JSON array of records with this layout."""
        return Encoding(
            ArrayType(self.shape()),
            lambda values: F.transform(values, lambda value: self.decode(value)),
        )


def parse_bodies(
    df: DataFrame, kind_column: str, schemas_by_kind: Mapping[str, StructType]
) -> DataFrame:
    """Parse each ``body`` with the schema for the row's kind. Access the result with ``get_parsed_body``."""
    parse_exprs = {}
    reparse_exprs = {}
    unwrap_exprs = {}
    for kind, schema in schemas_by_kind.items():
        name = _PARSED_COLUMN_TEMPLATE.format(kind)
        parse_exprs[name] = F.when(
            F.col(kind_column) == kind, payloads.try_parse_json(F.col("body"), schema)
        )
        reparse_exprs[name] = payloads.reparse_corrupt_json(F.col(name), schema)
        unwrap_exprs[name] = payloads.unwrap_payload(F.col(name), F.col("body"))
    return (
        df.withColumns(parse_exprs).withColumns(reparse_exprs).withColumns(unwrap_exprs)
    )


def get_parsed_body(kind: str) -> Column:
    """Return the parsed body column. It is null for other kinds, or if the body is not one complete JSON object."""
    return F.col(_PARSED_COLUMN_TEMPLATE.format(kind))


def _get_nested_field(record: Column, path: str) -> Column:
    for name in path.split("."):
        record = record[name]
    return record


def _prefix_field_paths(prefix: str, *fields: Field) -> list[Field]:
    return [replace(field, path=f"{prefix}.{field.path}") for field in fields]


ORDER_LINE = RecordLayout(
    Field("product_id", "product_id", INTEGER),
    Field("quantity", "quantity", INTEGER),
    Field("amount_minor", "amount", MONEY_TEXT),
)
ORDER = RecordLayout(
    Field("order_id", "id", INTEGER, "missing_key"),
    Field("order_ref", "name"),
    Field("customer_id", "customer.id", INTEGER),
    Field("created_at", "created_at", ISO_TIME, "bad_time"),
    Field("event_ts", "updated_at", ISO_TIME, "bad_time"),
    Field("cancelled_at", "cancelled_at", ISO_TIME),
    Field("total_minor", "total", MONEY_TEXT),
    Field("line_items", "items", ORDER_LINE.as_list()),
)
FULFILLMENT = RecordLayout(
    Field("fulfillment_id", "id", INTEGER, "missing_key"),
    Field("order_id", "order_id", INTEGER),
    Field("status", "status"),
    Field("awb", "tracking_number"),
    Field("event_ts", "updated_at", ISO_TIME, "bad_time"),
)
PRODUCT = RecordLayout(
    Field("product_id", "id", INTEGER, "missing_key"),
    Field("title", "title"),
    Field("price_minor", "price", MONEY_TEXT),
    Field("on_hand", "on_hand", INTEGER),
    Field("updated_at", "updated_at", ISO_TIME, "bad_time"),
)
CUSTOMER = RecordLayout(
    Field("customer_id", "id", INTEGER, "missing_key"),
    Field("name", "name"),
    Field("email", "email"),
    Field("phone", "phone"),
    Field("updated_at", "updated_at", ISO_TIME, "bad_time"),
)

_PAYMENT_FIELDS = (
    Field("payment_id", "id", TEXT, "missing_key"),
    Field("amount_minor", "amount", INTEGER),
    Field("fee_minor", "fee", INTEGER),
    Field("pay_method", "method"),
    Field("settlement_id", "settlement_id"),
    Field("order_id", "notes.order_id", INTEGER),
    Field("order_ref", "notes.order_ref"),
)
_GATEWAY_TIME_FIELD = Field("event_ts", "created_at", EPOCH_SECONDS, "bad_time")

WEBHOOK_PAYMENT = RecordLayout(
    *_prefix_field_paths("payload.payment", *_PAYMENT_FIELDS), _GATEWAY_TIME_FIELD
)
API_PAYMENT = RecordLayout(
    *_PAYMENT_FIELDS,
    Field("status", "status"),
    Field("event_ts", "updated_at", EPOCH_SECONDS, "bad_time"),
)
REFUND = RecordLayout(
    Field("refund_id", "payload.refund.id", TEXT, "missing_key"),
    Field("payment_id", "payload.refund.payment_id"),
    Field("amount_minor", "payload.refund.amount", INTEGER),
    _GATEWAY_TIME_FIELD,
)
PAYOUT = RecordLayout(
    Field("settlement_id", "payload.settlement.id", TEXT, "missing_key"),
    Field("amount_minor", "payload.settlement.amount", INTEGER),
    _GATEWAY_TIME_FIELD,
)

AD_SNAPSHOT = RecordLayout(
    Field("ad_account_id", "account_id", TEXT, "missing_key"),
    Field("campaign_id", "campaign_id", TEXT, "missing_key"),
    Field("campaign_name", "campaign_name"),
    Field("spend_date", "date", DATE_TEXT, "bad_time"),
    Field("spend_minor", "spend", MONEY_TEXT, "bad_amount"),
)

VELOCITY_SHIPMENT = RecordLayout(
    Field("awb", "awb", WAYBILL, "missing_key"),
    Field("order_id", "order_id", INTEGER),
    Field("order_ref", "order_ref"),
    Field("shipped_at", "shipped_at", ISO_TIME, "bad_time"),
    Field("freight_minor", "freight", MONEY_TEXT),
    Field("dest_zone", "zone"),
    Field("weight_grams", "weight_grams", INTEGER),
)
ITL_SHIPMENT = RecordLayout(
    Field("awb", "awb_no", WAYBILL, "missing_key"),
    Field("order_id", "shop_order_id", INTEGER),
    Field("order_ref", "order_no"),
    Field("shipped_at", "booked_on", EPOCH_SECONDS, "bad_time"),
    Field("freight_minor", "charge", MONEY_TEXT),
    Field("dest_zone", "lane"),
    Field("weight_grams", "grams", INTEGER),
)
SCAN = RecordLayout(Field("code", "code"), Field("event_ts", "time", ISO_TIME))
SCAN_HISTORY = RecordLayout(
    Field("shipping_partner", "partner", TEXT, "missing_key"),
    Field("awb", "awb", WAYBILL, "missing_key"),
    Field("scans", "scans", SCAN.as_list()),
)
