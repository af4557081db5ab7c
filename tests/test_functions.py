"""Test column functions against literal cases. Secrets and malformed inputs are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.samples import make_df, sign
from tillbook.functions import identifiers, money, times
from tillbook.functions.signatures import hmac_key, hmac_sha256
from tillbook.sources.layouts import (
    INTEGER,
    Field,
    RecordLayout,
    parse_bodies,
    get_parsed_body,
)


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    results = (
        input_df.select("given", column_fn(F.col("given")).alias("result"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(results["given"], results["result"])) == cases


def test_money_parsing_is_exact_and_strict(spark):
    valid = {
        "19.99": 1999,
        "1.005": 101,
        "-1.005": -101,
        " 7 ": 700,
        "0.00499999999999999999999": 0,
        "007.10": 710,
    }
    boundary_cases = {
        "92233720368547758.07": 2**63 - 1,
        "92233720368547758.08": None,
        "9" * 60: None,
    }
    invalid = dict.fromkeys(
        ["1,299.00", "₹5", "", "1e3", ".5", "5.", "+5", "5\n", "\t5", "１２", None]
    )
    assert_maps(spark, money.from_decimal_text, {**valid, **boundary_cases, **invalid})


def test_basis_points_round_toward_negative_infinity(spark):
    cases = {1: 0, -1: -1, 10**17 - 1: 9_999, 10**17: 10_000}
    assert_maps(
        spark, lambda fee: money.basis_points(fee, F.lit(10**17)), cases, "bigint"
    )


def test_iso_timestamp_parsing_requires_offset_and_valid_date(spark):
    instant = datetime(2024, 3, 1, 4, 30, tzinfo=UTC)
    valid = ["2024-03-01T10:00:00+05:30", "2024-03-01T04:30:00Z"]
    valid += ["2024-03-01T10:00+0530", "2024-02-29T23:30:00.0-05"]
    invalid = [
        "2024-03-01T10:00:00",
        "2024-02-30T10:00:00Z",
        "2024-03-01",
        "01/03/2024 10:00",
        "now",
        "",
        None,
    ]
    assert_maps(
        spark,
        times.from_iso_text,
        {**dict.fromkeys(valid, instant), **dict.fromkeys(invalid)},
    )


def test_out_of_range_epoch_seconds_are_null(spark):
    cases = {
        0: datetime(1970, 1, 1, tzinfo=UTC),
        1_709_251_200_000: None,
        2**63 - 1: None,
    }
    assert_maps(spark, times.from_epoch_seconds, cases, "bigint")


def test_business_date_rolls_over_at_store_local_midnight(spark):
    def make_local_date_fn(tz):
        return lambda text: times.local_date(
            times.from_iso_text(text), F.lit(tz).cast("string")
        )

    kolkata_cases = {
        "2024-03-01T18:29:59Z": date(2024, 3, 1),
        "2024-03-01T18:30:00Z": date(2024, 3, 2),
    }
    new_york_cases = {
        "2024-03-10T04:30:00Z": date(2024, 3, 9),
        "2024-03-11T04:30:00Z": date(2024, 3, 11),
    }
    assert_maps(spark, make_local_date_fn("Asia/Kolkata"), kolkata_cases)
    assert_maps(spark, make_local_date_fn("America/New_York"), new_york_cases)
    assert_maps(
        spark,
        make_local_date_fn(None),
        {"1969-12-31T23:59:59.5Z": date(1969, 12, 31), "never": None},
    )


def test_manually_entered_identifiers_are_normalized_and_validated(spark):
    domains = {" HTTPS://My-Shop.example/ ": "my-shop.example", "a.b.c": "a.b.c"}
    assert_maps(
        spark,
        identifiers.valid_domain,
        {**domains, **dict.fromkeys(["shop", "a..b", "a.b//", "K.b", ""])},
    )
    accounts = {"123": "act_123", " ACT_123": "act_123"}
    assert_maps(
        spark,
        identifiers.valid_ad_account,
        {**accounts, **dict.fromkeys(["act_", "act_1x", "١٢٣"])},
    )
    assert_maps(
        spark,
        identifiers.valid_waybill,
        {" zq1 ": "ZQ1", **dict.fromkeys(["straße", "ZQ1\n", "Z Q", " "])},
    )


def test_contact_keys_are_null_for_placeholder_values(spark):
    assert_maps(
        spark,
        identifiers.email_key,
        {" A@B.example ": "a@b.example", "n/a": None, "": None},
    )
    assert_maps(
        spark,
        identifiers.phone_key,
        {"+00 (12) 3-4": "001234", "000-000": None, "none": None},
    )


def test_hmac_matches_standard_library_for_any_key_length(spark):
    secrets = ["", "k", "k" * 63, "k" * 64, "k" * 65, "é" * 32, "é" * 33, "k" * 500]
    cases = [
        (secret, body)
        for secret in secrets
        for body in ("", '{"total": "₹1"} ', "x" * 70_000)
    ]
    signed_df = make_df(spark, "secret string, body string", cases).withColumn(
        "signature", hmac_sha256(hmac_key(F.col("secret")), F.col("body"))
    )
    assert all(
        row.signature == sign(row.secret, row.body) for row in signed_df.collect()
    )


def test_type_mismatch_nulls_only_the_field_and_malformed_json_nulls_the_body(spark):
    layout = RecordLayout(
        Field("items", "items", RecordLayout(Field("id", "id", INTEGER)).as_list()),
        Field("id", "id", INTEGER),
    )
    parseable = {
        ' {\n "id": 1, "extra": [{}]}\n': {"items": None, "id": 1},
        '{"items": [5, {"id": 2}, null], "id": 1}': {
            "items": [None, {"id": 2}, None],
            "id": 1,
        },
        '{"items": {"id": 2}, "id": 1}': {"items": None, "id": 1},
        '{"id": "1", "items": [{"id": 1.5}, {"id": true}]}': {
            "items": [{"id": None}, {"id": None}],
            "id": None,
        },
        '{"id": 99999999999999999999, "items": []}': {"items": [], "id": None},
        "{}": {"items": None, "id": None},
    }
    malformed = [
        '{"id": 1',
        '{"id": 1}}',
        '{"id": 1}]',
        '{"id": 1},{}',
        '{"id": 1} x',
        "{'id': 1}",
        '{"id": tru}',
    ]
    cases = {
        **parseable,
        **dict.fromkeys([*malformed, '[{"id": 1}]', '"{}"', "null", "", None]),
    }
    bodies_df = make_df(
        spark, "kind string, body string", [("thing", body) for body in cases]
    )
    results = (
        parse_bodies(bodies_df, "kind", {"thing": layout.shape()})
        .select("body", get_parsed_body("thing"))
        .toArrow()
    )
    assert dict(zip(*results.to_pydict().values())) == cases
