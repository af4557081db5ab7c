"""JSON payload parsing that is strict about syntax and tolerant of type mismatches in individual fields.

``from_json`` alone is neither: it ignores trailing content after the first value, and one mismatched value can null
out neighboring fields. Parsing takes three steps: ``try_parse_json``, ``reparse_corrupt_json`` and
``unwrap_payload``. Put each in its own column so that a well-formed body is parsed exactly once.

The body is parsed as the middle element of a three-element array, between two sentinels that carry its hash. A body
cannot contain its own hash, so the sentinels enclose a single element only if the body is exactly one complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_SENTINEL_FIELD = "body_seal"


def try_parse_json(body: Column, schema: StructType) -> Column:
    """Wrap ``body`` in sentinels and parse it against ``schema``, capturing corrupt records in ``flawed``."""
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":'), F.xxhash64(body).cast("string"), F.lit("}")
    )
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped, _wrapper_schema(schema).add("flawed", StringType()), _JSON_OPTIONS
    )


def reparse_corrupt_json(parsed: Column, schema: StructType) -> Column:
    """Reparse a corrupt record through a variant, so that only the fields that do not match ``schema`` become null."""
    variant_schema = _with_variant_leaves(_wrapper_schema(schema)).simpleString()
    normalized_json = F.to_json(
        F.try_variant_get(F.try_parse_json(parsed["flawed"]), "$", variant_schema)
    )
    reparsed = F.from_json(
        normalized_json,
        _wrapper_schema(schema).add("flawed", StringType()),
        _JSON_OPTIONS,
    )
    return F.when(parsed["flawed"].isNull(), parsed).otherwise(reparsed)


def unwrap_payload(parsed: Column, body: Column) -> Column:
    """Return the payload as a struct, or null if ``body`` is not exactly one complete JSON object."""
    leading, payload, trailing = (F.get(parsed["parts"], index) for index in range(3))
    sentinels_match = (leading[_SENTINEL_FIELD] == trailing[_SENTINEL_FIELD]) & (
        trailing[_SENTINEL_FIELD] == F.xxhash64(body)
    )
    return F.when(
        sentinels_match & (F.size(parsed["parts"]) == 3),
        payload.dropFields(_SENTINEL_FIELD),
    )


def text_of(value: Column) -> Column:
    """Cast a string or numeric variant to a string. Objects, arrays and booleans return null."""
    return F.when(
        ~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY|BOOLEAN)"),
        value.try_cast("string"),
    )


def extract_raw_elements(body: Column, array_field: str) -> Column:
    """Return each element of ``array_field`` as compact JSON, preserving all fields and their order."""

    def to_element_json(raw_text: Column, variant: Column) -> Column:
        is_string = F.schema_of_variant(variant) == "STRING"
        return F.when(is_string, F.to_json(variant)).otherwise(
            F.coalesce(raw_text, F.lit("null"))
        )

    raw_texts, variants = (
        F.from_json(body, f"{array_field} array<{dtype}>", _JSON_OPTIONS)[array_field]
        for dtype in ("string", "variant")
    )
    return F.zip_with(raw_texts, F.coalesce(variants, F.array()), to_element_json)


def _wrapper_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                "parts",
                ArrayType(
                    StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
                ),
            )
        ]
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()
