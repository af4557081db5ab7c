"""Minimum-cost flow solver for transportation problems with few suppliers and consumers."""

import numpy as np


def min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the integer ``flow[i, j]`` that meets all demand at minimum total ``cost``. Total supply must equal demand.

    Uses successive shortest paths, where each augmenting path may cancel earlier flow. Costs must be integers.
    """
    if supply.sum() != demand.sum():
        raise ValueError("Supply and demand must add up to the same amount.")
    flow = np.zeros(cost.shape, np.int64)
    supply = supply.copy()
    demand = demand.copy()
    while supply.any():
        forward_edges, reverse_edges = _shortest_path(
            cost, flow, supply > 0, demand > 0
        )
        source = forward_edges[-1][0]
        sink = forward_edges[0][1]
        amount = min(
            supply[source], demand[sink], *(flow[edge] for edge in reverse_edges)
        )
        for edge in forward_edges:
            flow[edge] += amount
        for edge in reverse_edges:
            flow[edge] -= amount
        supply[source] -= amount
        demand[sink] -= amount
    return flow


def _shortest_path(
    cost: np.ndarray, flow: np.ndarray, has_supply: np.ndarray, has_demand: np.ndarray
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Run Bellman-Ford on the residual graph and return the path's forward and reverse edges, from sink to source."""
    supplier_dist = np.where(has_supply, 0.0, np.inf)
    consumer_dist = np.full(len(has_demand), np.inf)
    supplier_pred = np.full(len(has_supply), -1)
    consumer_pred = np.full(len(has_demand), -1)
    reverse_cost = np.where(flow > 0, -cost, np.inf)
    while True:
        _relax(consumer_dist, consumer_pred, supplier_dist[:, None] + cost)
        if not _relax(supplier_dist, supplier_pred, (consumer_dist + reverse_cost).T):
            break

    forward_edges, reverse_edges = [], []
    consumer = int(np.where(has_demand, consumer_dist, np.inf).argmin())
    while consumer >= 0:
        supplier = int(consumer_pred[consumer])
        forward_edges.append((supplier, consumer))
        consumer = int(supplier_pred[supplier])
        reverse_edges += [(supplier, consumer)] if consumer >= 0 else []
    return forward_edges, reverse_edges


def _relax(
    distance: np.ndarray, predecessor: np.ndarray, candidates: np.ndarray
) -> bool:
    """Lower each distance in place to its column minimum in ``candidates``, and return whether any improved."""
    best = candidates.min(axis=0)
    improved = best < distance
    distance[improved], predecessor[improved] = (
        best[improved],
        candidates.argmin(axis=0)[improved],
    )
    return bool(improved.any())
