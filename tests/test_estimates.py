"""Test that sketch-based approximate aggregations stay within their error bounds."""

from math import ceil, floor

import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tillbook.plans.customers import approx_active_buyers
from tillbook.plans.shipping import approx_transit_percentiles

EXACT_BUYERS_SQL = """
SELECT d.store_id, d.business_date, count(order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM sales_days d LEFT JOIN live_orders o
    ON o.store_id = d.store_id AND o.business_date BETWEEN d.business_date - 29 AND d.business_date
GROUP BY ALL
"""
EXACT_TRANSIT_TIMES_SQL = """
SELECT shipping_partner, dest_zone, date_trunc('month', timezone(coalesce(tz, 'UTC'), shipped_at))::DATE AS month_start,
    list(transit_hours ORDER BY transit_hours) AS hours
FROM tracked_shipments LEFT JOIN stores USING (store_id) WHERE transit_hours IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_active_buyers_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(data_dir, EXACT_BUYERS_SQL).to_pylist()
    )
    result_df = approx_active_buyers(spark, data_dir)
    estimates = collect_sorted_rows(result_df, *result_df.columns)
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact_buyers) in zip(estimates, exact_rows):
        assert abs(estimate - exact_buyers) <= 0.05 * exact_buyers


def test_transit_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    hours_by_group = {
        tuple(row.values())[:3]: row["hours"]
        for row in run_sql(data_dir, EXACT_TRANSIT_TIMES_SQL).to_pylist()
    }
    estimates = {
        tuple(row[:3]): row[3:]
        for row in approx_transit_percentiles(spark, data_dir).collect()
    }
    assert estimates.keys() == hours_by_group.keys()
    for group, (count, *percentiles) in estimates.items():
        hours = hours_by_group[group]
        assert count == len(hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
