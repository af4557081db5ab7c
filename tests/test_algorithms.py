"""Test the distributed algorithms against brute-force references on data with ties, nulls and hot keys."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tests.samples import at, make_df
from tillbook.functions.times import HOUR
from tillbook.operators.baskets import products_bought_together
from tillbook.operators.components import connected_components
from tillbook.operators.matching import match_nearest
from tillbook.operators.runs import collapse_runs
from tillbook.plans.predictions import delivery_odds
from tillbook.plans.reconciliation import match_orphan_payments


@pytest.mark.parametrize("slice_hours", [1, 5, 10**4])
def test_collapse_runs_is_independent_of_slice_size(spark, slice_hours):
    rng = Random(2)
    states = {"steady": ["x"], "sticky": ["x"] * 9 + [None], "busy": ["x", "y", None]}
    histories = {
        key: sorted(
            (at(rng.randrange(120) / 3), tiebreaker, rng.choice(choices))
            for tiebreaker in range(150)
        )
        for key, choices in states.items()
    }
    expected = []
    for key, history in sorted(histories.items()):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run_no, *run[0], len(run), end_time)
            for run_no, (run, end_time) in enumerate(zip(runs, end_times), 1)
        ]

    rows = [(key, *row) for key, history in histories.items() for row in history]
    events_df = make_df(
        spark, "key string, time timestamp, tie int, state string", rows
    )
    result = collapse_runs(
        events_df, ["key"], ["time", "tie"], ["state"], slice_hours * HOUR
    )
    assert (
        collect_sorted_rows(
            result, "key", "run_no", "time", "tie", "state", "run_length", "next_run_at"
        )
        == expected
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    expected = [
        ("a", list(range(100))),
        ("a", list(range(200, 260))),
        ("a", [-1, 2**62, 2**62 + 1]),
        ("b", [0, 200]),
    ]
    chain, star, cycle, pair = (nodes for _, nodes in expected)
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star[1:]],
        *combinations(cycle, 2),
        (1, 0),
    ]
    rows = [("b", *pair), *[("a", *edge) for edge in edges]]
    edges_df = make_df(spark, "store_id string, left bigint, right bigint", rows)
    nodes_by_component = defaultdict(list)
    for store, component, node in collect_sorted_rows(
        connected_components(edges_df, ["store_id"]), "store_id", "component", "node"
    ):
        nodes_by_component[store, component].append(node)
    assert sorted(
        (store, nodes) for (store, _), nodes in nodes_by_component.items()
    ) == sorted(expected)


def test_empty_graph_has_no_components(spark):
    result = connected_components(make_df(spark, "left bigint, right bigint", []))
    assert (result.columns, result.count()) == (["node", "component"], 0)


def reference_greedy_matches(orders: list[tuple], captures: list[tuple]) -> list[tuple]:
    """Greedily match payments to orders by ascending time gap, using each payment and order at most once."""
    pairs = sorted(
        (gap, store, payment, order)
        for store, payment, amount, paid_at in captures
        for order_store, order, total, created_at in orders
        if store == order_store and amount is not None and amount == total
        if 0 <= (gap := (paid_at - created_at).total_seconds()) <= 48 * 3600
    )
    matches, matched_orders = {}, set()
    for gap, store, payment, order in pairs:
        if (store, payment) not in matches and (store, order) not in matched_orders:
            matches[store, payment] = order, gap
            matched_orders.add((store, order))
    candidate_counts = Counter((store, payment) for _, store, payment, _ in pairs)
    keys = sorted(capture[:2] for capture in captures)
    return [
        (*key, candidate_counts[key], *matches.get(key, (None, None))) for key in keys
    ]


MATCH_COLUMNS = ("store_id", "payment_id", "candidates", "order_id", "gap_seconds")


@pytest.mark.parametrize("steps", [12, 300])
def test_match_nearest_equals_greedy_reference(spark, steps):
    rng = Random(steps)

    def make_rows(id_type):
        amounts = [100, 100, 100, 200, None]
        timestamps = [at(12 * step) for step in range(steps)]
        return [
            (rng.choice("aab"), id_type(n), rng.choice(amounts), rng.choice(timestamps))
            for n in range(300)
        ]

    orders, captures = make_rows(int), make_rows(str)
    result = match_nearest(
        make_df(
            spark,
            "store_id string, order_id bigint, total_minor bigint, created_at timestamp",
            orders,
        ),
        make_df(
            spark,
            "store_id string, payment_id string, amount_minor bigint, event_ts timestamp",
            captures,
        ),
        48 * HOUR,
    )
    assert collect_sorted_rows(result, *MATCH_COLUMNS) == reference_greedy_matches(
        orders, captures
    )


def fetch_tuples(data_dir, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def test_matches_only_orphan_payments_to_unpaid_live_orders(spark, awkward_dir):
    unpaid_orders_sql = """
        SELECT store_id, order_id, total_minor, created_at
        FROM live_orders ANTI JOIN paid_orders USING (store_id, order_id)"""
    orphan_payments_sql = "SELECT store_id, payment_id, amount_minor, event_ts FROM linked_captures WHERE linked_order IS NULL"
    expected = reference_greedy_matches(
        fetch_tuples(awkward_dir, unpaid_orders_sql),
        fetch_tuples(awkward_dir, orphan_payments_sql),
    )
    assert any(order is not None for *_, order, _ in expected)
    assert (
        collect_sorted_rows(match_orphan_payments(spark, awkward_dir), *MATCH_COLUMNS)
        == expected
    )


def test_delivery_probabilities_match_value_iteration(spark, awkward_dir):
    histories = {
        key: ["booked"]
        for key in fetch_tuples(
            awkward_dir, "SELECT store_id, shipping_partner, awb FROM shipments"
        )
    }
    scans_sql = "SELECT store_id, shipping_partner, awb, event_ts, status_rank, status FROM all_scans"
    for *key, _, _, status in sorted(fetch_tuples(awkward_dir, scans_sql)):
        history = histories.get(tuple(key))
        if (
            history
            and status != "unknown"
            and history[-1] not in ("delivered", "returned")
        ):
            history.append(status)
    transitions = defaultdict(list)
    for (_, courier, _), history in histories.items():
        for source, target in pairwise(history):
            transitions[courier, source].append(target)
    probabilities = defaultdict(
        float, {(courier, "delivered"): 1.0 for _, courier, _ in histories}
    )
    for _ in range(500):
        for (courier, source), targets in transitions.items():
            probabilities[courier, source] = sum(
                probabilities[courier, target] for target in targets
            ) / len(targets)

    expected = [
        (*key, history[-1], pytest.approx(probabilities[key[1], history[-1]]))
        for key, history in sorted(histories.items())
        if history[-1] not in ("delivered", "returned")
    ]
    result = delivery_odds(spark, awkward_dir)
    assert collect_sorted_rows(result, *result.columns) == expected


def make_orders_df(spark, baskets: list[list]):
    rows = [
        ("a", order_id, None, [{"product_id": item} for item in basket])
        for order_id, basket in enumerate(baskets)
    ]
    schema = "store_id string, order_id bigint, cancelled_at timestamp, line_items array<struct<product_id:bigint>>"
    return make_df(spark, schema, rows)


@pytest.mark.parametrize("long_above", [40, 256])
def test_pair_counts_are_exact_for_large_and_duplicate_baskets(spark, long_above):
    rng = Random(3)
    baskets = [
        rng.choices(range(150), k=size)
        for size in [0, 1, 2, 2, 3, 5, 33, 34, 65, 140, 400] * 2
    ]
    baskets += [[1, 2, None]] * 30

    itemsets = [sorted(set(basket) - {None}) for basket in baskets if basket]
    product_counts = Counter(product for products in itemsets for product in products)
    pair_counts = Counter(
        pair for products in itemsets for pair in combinations(products, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            product_counts[a],
            product_counts[b],
            pytest.approx(
                count * len(itemsets) / product_counts[a] / product_counts[b]
            ),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= 2
    ]
    result = products_bought_together(
        make_orders_df(spark, baskets), long_above=long_above
    )
    assert collect_sorted_rows(result, *result.columns[1:]) == expected


def test_full_catalogue_order_does_not_explode_into_200_million_pairs(spark):
    pairs = [[product, product + 1] for product in range(0, 20_000, 2)]
    result = products_bought_together(
        make_orders_df(spark, [list(range(20_000)), *pairs])
    )
    assert collect_sorted_rows(result, "product_a", "product_b", "orders_both") == [
        (*pair, 2) for pair in pairs
    ]
