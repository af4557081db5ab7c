"""Tests for the input that loaders must reject and the diagnostics they record. Payloads are synthetic and deliberately corrupted."""

import json

from tests.comparison import collect_sorted_rows
from tests.samples import (
    START,
    delivery,
    make_order_payload,
    page,
    make_payment_payload,
)
from tillbook.plans import ingestion, job_trials, setup_checks


def test_body_cannot_escape_json_parsing_wrapper(spark, sample):
    order_json = json.dumps(make_order_payload(1))
    suffixes = [
        '],"x":[',
        '],"closed":true} junk',
        "]} junk",
        ",{}]} junk",
        f'],"parts":[{{}},{order_json}',
        f",{order_json}",
    ]
    malformed = [delivery("orders/create", order_json + suffix) for suffix in suffixes]
    valid = delivery(
        "orders/create", make_order_payload(2, body_seal="its own field", parts=[1])
    )
    sample.land("webhook_inbox", [*malformed, valid])
    sample.land("api_pages", [page("ads", [], body='{"data":[]}],"x":[')])

    quarantined_df = job_trials.quarantine_deliveries(spark, sample.path)
    assert collect_sorted_rows(quarantined_df, "delivery_id", "reason") == [
        (row["delivery_id"], "malformed_body") for row in malformed
    ]
    assert collect_sorted_rows(
        ingestion.normalize_time(spark, sample.path), "event_ts"
    ) == [*[(None,)] * len(suffixes), (START,)]
    assert collect_sorted_rows(
        job_trials.log_sync_runs(spark, sample.path), "status", "bad_pages"
    ) == [("error", 1)]
    assert collect_sorted_rows(
        ingestion.quarantine_rows(spark, sample.path), "reason"
    ) == [("malformed_body",)]


def test_objects_arrays_and_booleans_are_not_coerced_to_strings(spark, sample):
    values = [{"a": 1}, [], False, '{"a":1}', "false"]
    sample.land(
        "webhook_inbox",
        [
            delivery("order.paid", make_payment_payload(value), feed="payments")
            for value in values
        ],
    )
    shipments = [{"awb": value, "shipped_at": START.isoformat()} for value in values]
    sample.land(
        "api_pages",
        [
            page("velocity", shipments),
            page("payments", [{"amount": 1999}, {"amount": [1]}]),
        ],
    )

    assert (
        collect_sorted_rows(
            job_trials.quarantine_deliveries(spark, sample.path), "reason"
        )
        == [("missing_key",)] * 3
    )
    assert collect_sorted_rows(
        ingestion.ingest_payment_events(spark, sample.path), "payment_id"
    ) == [("false",), ('{"a":1}',)]
    sync_log_df = job_trials.log_sync_runs(spark, sample.path).where(
        "resource = 'velocity'"
    )
    assert collect_sorted_rows(sync_log_df, "rows_written", "rows_rejected") == [(2, 3)]
    amounts_df = ingestion.normalize_money(spark, sample.path).where(
        "resource = 'payments'"
    )
    assert collect_sorted_rows(amounts_df, "pos", "raw_amount", "amount_minor") == [
        (0, "1999", 1999),
        (1, None, None),
    ]


def test_webhook_and_sync_order_previews_include_line_items(spark, sample):
    order = make_order_payload(
        1, items=[{"product_id": 5, "quantity": 2, "amount": "1.50"}]
    )
    sample.land("webhook_inbox", [delivery("orders/create", order)])
    sample.land("api_pages", [page("orders", [order])])
    expected_item = {"product_id": 5, "quantity": 2, "amount_minor": 150}
    for preview in (ingestion.ingest_order_events, ingestion.sync_orders):
        assert collect_sorted_rows(preview(spark, sample.path), "line_items") == [
            ([expected_item],)
        ]


def test_api_errors_are_classified_by_response_body_and_http_status(spark, sample):
    cases = {
        "ads": (200, '{"error":"token rejected"}', "unauthorized"),
        "customers": (200, '{"data":[],"error":"token rejected"}', "ok"),
        "itl": (500, "Access Token Not Match", "unauthorized"),
        "orders": (200, '{"error":"Rate limit exceeded"}', "throttled"),
        "payments": (404, "", "bad_request"),
        "products": (503, "", "unavailable"),
        "velocity": (200, "<html>", "unreadable"),
    }
    sample.land(
        "api_pages",
        [
            page(resource, [], http_status=code, body=body)
            for resource, (code, body, _) in cases.items()
        ],
    )
    diagnoses = collect_sorted_rows(
        setup_checks.api_diagnostics(spark, sample.path), "resource", "diagnosis"
    )
    assert diagnoses == [(resource, case[2]) for resource, case in cases.items()]
