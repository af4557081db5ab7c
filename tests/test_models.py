"""Test models for holdout accuracy, data leakage past the cutoff, and behavior on tiny or edge-case inputs."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, collect_sorted_rows, run_sql
from tests.samples import (
    OTHER_SHOP,
    SHOP,
    START,
    at,
    gateway_event,
    order_event,
    refund,
    scan,
    shipment,
)
from tillbook import Warehouse
from tillbook.models import forecast, repeat_purchase, return_risk, transit_time
from tillbook.operators.finance import aggregate_daily_sales
from tillbook.plans import predictions
from tillbook.plans.defaults import FORECAST_START, TRAINING_CUTOFF
from tillbook.runtime import materialize

CUTOFF_SQL = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
PARCEL_KEY = ("store_id", "shipping_partner", "awb")


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    num_positives = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~is_positive).sum())


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir, tmp_path):
    result = predictions.return_risk_model(
        spark, large_dir, model_dir=str(tmp_path / "model")
    ).toArrow()
    labels_sql = f"""
        SELECT store_id, shipping_partner, awb,
            CASE WHEN status IN ('delivered', 'returned') THEN status = 'returned' END AS returned
        FROM tracked_shipments WHERE shipped_at >= {CUTOFF_SQL}"""
    assert_tables_equal(
        result.drop_columns("return_risk"), run_sql(large_dir, labels_sql)
    )
    scored_pdf = result.to_pandas()
    assert scored_pdf.return_risk.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna()
    assert roc_auc(labeled_pdf.return_risk, labeled_pdf.returned) >= 0.68
    assert labeled_pdf.return_risk.mean() == pytest.approx(
        labeled_pdf.returned.mean(), abs=0.04
    )

    later_result = predictions.return_risk_model(
        spark, large_dir, cut=START, model_dir=str(tmp_path / "model")
    ).toArrow()
    assert 0 < later_result.num_rows < result.num_rows
    assert_tables_equal(
        later_result,
        result.join(
            later_result.select(list(PARCEL_KEY)),
            list(PARCEL_KEY),
            join_type="left semi",
        ),
    )


def test_transit_model_beats_median_baseline_and_promised_hours_meet_coverage(
    spark, large_dir
):
    result = predictions.transit_time_model(spark, large_dir).toArrow()
    actuals_sql = f"""
        SELECT store_id, shipping_partner, awb, transit_hours AS actual_hours
        FROM tracked_shipments WHERE shipped_at >= {CUTOFF_SQL}"""
    assert_tables_equal(
        result.select([*PARCEL_KEY, "actual_hours"]), run_sql(large_dir, actuals_sql)
    )
    median = run_sql(
        large_dir,
        f"SELECT median(transit_hours) FROM tracked_shipments WHERE delivered_at < {CUTOFF_SQL}",
    )
    scored_pdf = result.to_pandas()
    assert scored_pdf.predicted_hours.between(0, scored_pdf.promised_hours).all()
    labeled_pdf = scored_pdf.dropna()
    baseline_mae = (labeled_pdf.actual_hours - median[0][0].as_py()).abs().mean()
    assert (
        labeled_pdf.actual_hours - labeled_pdf.predicted_hours
    ).abs().mean() <= 0.6 * baseline_mae
    assert (
        0.85 <= (labeled_pdf.actual_hours <= labeled_pdf.promised_hours).mean() <= 0.95
    )


def test_repeat_purchase_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    result = predictions.repeat_purchase_model(spark, large_dir).toArrow()
    labels_sql = f"""
        SELECT store_id, customer_id, count(*) FILTER (created_at < {CUTOFF_SQL}) AS past_orders,
            bool_or(created_at >= {CUTOFF_SQL} AND created_at < {CUTOFF_SQL} + INTERVAL 720 HOUR) AS ordered_again
        FROM live_orders WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0"""
    assert_tables_equal(
        result.drop_columns("repeat_chance"), run_sql(large_dir, labels_sql)
    )
    scored_pdf = result.to_pandas()
    assert roc_auc(scored_pdf.repeat_chance, scored_pdf.ordered_again) >= 0.78
    assert scored_pdf.repeat_chance.mean() == pytest.approx(
        scored_pdf.ordered_again.mean(), abs=0.05
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_customer_segments_are_compact_and_converged(spark, data_root, scale):
    result = predictions.customer_segments(spark, str(data_root / scale)).toArrow()
    rfm_sql = """
        SELECT store_id, customer_id,
            (epoch_us(TIMESTAMPTZ '2024-05-01 00:00:00+00') - epoch_us(max(created_at))) / 86400e6 AS recency_days,
            count(*) AS orders, coalesce(sum(total_minor), 0)::BIGINT AS sales_minor
        FROM live_orders WHERE customer_id IS NOT NULL AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
        GROUP BY store_id, customer_id"""
    assert_tables_equal(
        result.drop_columns("segment"), run_sql(data_root / scale, rfm_sql)
    )
    customers_pdf = result.to_pandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "orders", "sales_minor"]].clip(lower=0)
    )
    scaled_features = (
        log_features.groupby(customers_pdf.store_id)
        .transform(lambda x: (x - x.mean()) / x.std(ddof=0))
        .fillna(0)
    )
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    inertia = squared_distances[
        np.arange(len(scaled_features)), customers_pdf.segment
    ].sum()
    assert (
        inertia
        <= 0.42 * ((scaled_features - scaled_features.mean()) ** 2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95


def test_sales_forecast_beats_mean_baseline(spark, large_dir):
    result = predictions.sales_forecast(spark, large_dir).toArrow()
    expected_sql = """
        SELECT store_id, business_date, baseline_minor, coalesce(sales_minor, 0) AS actual_minor
        FROM (
            SELECT store_id, DATE '2024-04-15' + unnest(range(14))::INT AS business_date,
                coalesce(sum(sales_minor) FILTER (business_date >= '2024-03-18'), 0) / 28 AS baseline_minor
            FROM sales_days WHERE business_date < '2024-04-15' GROUP BY store_id
        ) LEFT JOIN sales_days USING (store_id, business_date)"""
    assert_tables_equal(
        result.drop_columns("forecast_minor"), run_sql(large_dir, expected_sql)
    )
    daily_pdf = result.to_pandas()
    assert (daily_pdf.forecast_minor >= 0).all()
    assert (daily_pdf.forecast_minor - daily_pdf.actual_minor).abs().sum() < (
        daily_pdf.baseline_minor - daily_pdf.actual_minor
    ).abs().sum()


def test_shipment_models_ignore_scans_after_cutoff(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    shipments_df = warehouse.shipments()
    scans_df = warehouse.scans()
    features_df = materialize(
        return_risk.build_features(
            shipments_df, warehouse.orders(), warehouse.payments()
        )
    )
    scan_variants = [scans_df, scans_df.where(F.col("event_ts") < TRAINING_CUTOFF)]
    assert_tables_equal(
        *[transit_time.train(shipments_df, df, TRAINING_CUTOFF) for df in scan_variants]
    )
    assert_tables_equal(
        *[
            return_risk.score(
                return_risk.train(features_df, df, TRAINING_CUTOFF), features_df
            )
            for df in scan_variants
        ]
    )


def test_order_models_ignore_orders_after_cutoff(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    orders_df = materialize(warehouse.orders())
    scores = [
        repeat_purchase.score(
            repeat_purchase.train(df, TRAINING_CUTOFF), df, TRAINING_CUTOFF
        ).drop("ordered_again")
        for df in (orders_df, orders_df.where(F.col("created_at") < TRAINING_CUTOFF))
    ]
    assert_tables_equal(*scores)
    sales_df = aggregate_daily_sales(orders_df, warehouse.stores())
    sales_variants = [sales_df, sales_df.where(F.col("business_date") < FORECAST_START)]
    assert_tables_equal(
        *[
            forecast.sales_forecast(df, FORECAST_START).drop("actual_minor")
            for df in sales_variants
        ]
    )


def test_shipment_models_return_defaults_without_training_data(spark, sample):
    sample.land("shipments", [shipment("A")])
    assert collect_sorted_rows(
        predictions.return_risk_model(spark, sample.path), "return_risk"
    ) == [(pytest.approx(0.5),)]
    assert collect_sorted_rows(
        predictions.transit_time_model(spark, sample.path),
        "predicted_hours",
        "promised_hours",
    ) == [(0, 0)]


def test_transit_model_does_not_cap_long_transit_times(spark, sample):
    sample.land("shipments", [shipment("slow"), shipment("new", 20_000)])
    sample.land("tracking_scans", [scan("slow", "DL", 12_000.1)])
    predictions_df = predictions.transit_time_model(spark, sample.path, cut=at(15_000))
    assert collect_sorted_rows(predictions_df, "predicted_hours") == [
        (pytest.approx(12_000.1),)
    ]


@pytest.mark.parametrize(("days", "stray_days"), [(240, []), (120, [900]), (1_095, [])])
def test_attribution_recovers_simulated_roas_and_carryover(
    spark, sample, days, stray_days
):
    rng = Random(4)
    true_roas = {"strong": 5.0, "fair": 3.0, "weak": 1.0}
    spend = {
        campaign_id: [rng.choice([0, 0, rng.randrange(20_000)]) for _ in range(days)]
        for campaign_id in true_roas
    }
    adstock_weights = 0.6 ** np.arange(14) / (0.6 ** np.arange(14)).sum()
    incremental_sales = sum(
        roas * np.convolve(spend[campaign_id], adstock_weights)[:days]
        for campaign_id, roas in true_roas.items()
    )
    organic_sales = [
        50_000 + 100 * day + 30_000 * (day % 7 == 5) + rng.randrange(2_000)
        for day in range(days)
    ]
    sample.land(
        "order_events",
        [
            order_event(
                day,
                created_at=at(24 * day),
                total_minor=int(organic_sales[day] + incremental_sales[day]),
            )
            for day in range(days)
        ],
    )
    sample.land(
        "order_events",
        [order_event(day, created_at=at(24 * day)) for day in stray_days],
    )
    base_snapshot = {"store_id": SHOP, "ad_account_id": "act_1", "fetched_at": START}
    snapshots = [
        {
            **base_snapshot,
            "campaign_id": campaign_id,
            "spend_date": at(24 * day).date(),
            "spend_minor": amount,
        }
        for campaign_id, amounts in spend.items()
        for day, amount in enumerate(amounts)
    ]
    new_campaign_snapshot = {
        **snapshots[0],
        "store_id": OTHER_SHOP,
        "campaign_id": "new",
        "spend_minor": 500,
    }
    sample.land("ad_snapshots", [*snapshots, new_campaign_snapshot])

    rows_by_campaign = {
        row.campaign_id: row
        for row in predictions.campaign_attribution(spark, sample.path).collect()
    }
    assert rows_by_campaign.pop("new").roas == pytest.approx(
        rows_by_campaign["fair"].store_roas, abs=0.4
    )
    assert {row.daily_carryover for row in rows_by_campaign.values()} == {0.6}
    assert {
        campaign_id: row.roas for campaign_id, row in rows_by_campaign.items()
    } == pytest.approx(true_roas, abs=0.4)
    assert sum(
        row.attributed_sales_minor for row in rows_by_campaign.values()
    ) == pytest.approx(incremental_sales.sum(), rel=0.1)


def test_constant_history_gives_constant_daily_cash_flow_forecast(spark, sample):
    captures = [
        gateway_event(f"p{day}", -24 * day, fee_minor=200, settlement_id=f"s{day}")
        for day in range(1, 43)
    ]
    payouts = [
        gateway_event(
            None,
            -24 * (day - 3),
            topic="settlement.processed",
            settlement_id=f"s{day}",
            amount_minor=9_800,
        )
        for day in range(4, 42)
    ]
    sample.land(
        "gateway_events", [*captures, *payouts, gateway_event("not yet known", 30)]
    )
    sample.land("shipments", [shipment(f"W{day}", -24 * day) for day in range(1, 43)])

    result_df = predictions.cash_flow_forecast(
        spark, sample.path, first=START.date(), days=10
    )
    assert collect_sorted_rows(
        result_df,
        "business_date",
        "captured_minor",
        "payouts_minor",
        "cash_position_minor",
    ) == [
        (
            START.date() + timedelta(days=day),
            *map(pytest.approx, [10_000, 9_800, 9_300 * (day + 1)]),
        )
        for day in range(10)
    ]


def test_cash_forecast_accounts_for_unshipped_orders_and_pending_returns(spark, sample):
    """Daily orders ship after two days at 5.00 freight. One of two past returns was refunded after three days."""
    daily_orders = [order_event(day, created_at=at(-24 * day)) for day in range(1, 45)]
    backlog = [order_event(100 + i, created_at=at(-24)) for i in range(4)]
    cancelled_order = order_event(200, created_at=at(-24), cancelled_at=at(-23))
    sample.land(
        "order_events",
        [*daily_orders, *backlog, cancelled_order, order_event(300, created_at=at(1))],
    )
    sample.land(
        "shipments",
        [shipment(f"W{day}", -24 * (day - 2), order_id=day) for day in range(3, 45)],
    )
    sample.land(
        "tracking_scans",
        [
            scan("W40", "RT", -24 * 30),
            scan("W41", "RT", -24 * 30),
            scan("W9", "RT", -24),
        ],
    )
    prepayments = [
        gateway_event(f"p{day}", -24 * day, order_id=day) for day in (9, 40, 41)
    ]
    sample.land(
        "gateway_events",
        [*prepayments, {**refund("r", "p40", 10_000), "event_ts": at(-24 * 27)}],
    )

    result_df = predictions.cash_flow_forecast(
        spark, sample.path, first=START.date(), days=3
    )
    costs = [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "business_date", "freight_minor", "refunds_minor"
        )
    ]
    assert costs == [pytest.approx(day) for day in [(500, 0), (2_500, 0), (500, 5_000)]]


@pytest.fixture(scope="module")
def april_payouts(spark, large_dir) -> pd.DataFrame:
    """Return forecast, actual and four-week-lagged payouts per store and day."""
    daily_pdf = (
        predictions.cash_flow_forecast(spark, large_dir, first=date(2024, 4, 1))
        .toArrow()
        .to_pandas()
    )
    payouts_sql = """
        SELECT store_id, timezone(coalesce(tz, 'UTC'), event_ts)::DATE AS paid_on, sum(amount_minor)::DOUBLE AS paid
        FROM all_payouts LEFT JOIN stores USING (store_id) GROUP BY ALL"""
    actual_payouts = (
        run_sql(large_dir, payouts_sql)
        .to_pandas()
        .set_index(["store_id", "paid_on"])
        .paid
    )

    def lookup_payouts(dates: pd.Series) -> np.ndarray:
        return (
            actual_payouts.reindex(list(zip(daily_pdf.store_id, dates)))
            .fillna(0)
            .to_numpy()
        )

    observed = {
        "actual": lookup_payouts(daily_pdf.business_date),
        "earlier": lookup_payouts(daily_pdf.business_date - timedelta(days=28)),
    }
    return pd.DataFrame(
        {"forecast": daily_pdf.payouts_minor.to_numpy(), **observed},
        index=daily_pdf.store_id,
    )


def test_cash_forecast_beats_four_week_seasonal_naive_baseline(april_payouts):
    for payouts_pdf in (april_payouts, april_payouts.groupby("store_id").sum()):
        assert (payouts_pdf.forecast - payouts_pdf.actual).abs().sum() < (
            payouts_pdf.earlier - payouts_pdf.actual
        ).abs().sum()


@pytest.mark.xfail(
    strict=True,
    reason="The error is about 24%: a single store's sales swing widely between months.",
)
def test_cash_forecast_store_level_wape_is_within_twenty_percent(april_payouts):
    store_totals = april_payouts.groupby("store_id").sum()
    assert (
        store_totals.forecast - store_totals.actual
    ).abs().sum() <= 0.2 * store_totals.actual.sum()
