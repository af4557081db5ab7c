"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its representative the node with the lowest hash among itself and its
neighbours. This shrinks any graph, including long chains and large stars, by a constant fraction in expectation, so
the number of iterations is logarithmic and each is cheaper than the last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import skew_safe_join
from tillbook.runtime import materialize


def connected_components(
    edges: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(node, component)`` for the integer nodes of ``(left, right)`` edges.

    Each component is labelled with an arbitrary member. ``partition_cols`` separates independent graphs, e.g. by store.
    """
    contractions = []
    edges = materialize(edges)
    while edges.count():
        representatives = materialize(
            _choose_representatives(edges, partition_cols, seed=len(contractions))
        )
        edges = materialize(_contract_edges(edges, representatives, partition_cols))
        contractions.append(representatives)

    last_contraction = (
        contractions.pop()
        if contractions
        else _choose_representatives(edges, partition_cols, seed=0)
    )
    labels = last_contraction.select(
        *partition_cols, "node", F.col("head").alias("component")
    )
    for representatives in reversed(contractions):
        propagated = skew_safe_join(
            representatives,
            labels.withColumnRenamed("node", "head"),
            ["head", *partition_cols],
        )
        labels = propagated.select(
            *partition_cols, "node", F.coalesce("component", "head").alias("component")
        )
    return labels


def _choose_representatives(
    edges: DataFrame, partition_cols: Sequence[str], seed: int
) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("head"),
        )

    candidates = edges.select(
        *partition_cols,
        F.least(rank_by_hash("left"), rank_by_hash("right")).alias("offer"),
        F.explode(F.array("left", "right")).alias("node"),
    )
    return candidates.groupBy("node", *partition_cols).agg(
        F.min("offer")["head"].alias("head")
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("left", "right"):
        joined = skew_safe_join(
            edges,
            representatives.withColumnRenamed("node", endpoint),
            [endpoint, *partition_cols],
        )
        edges = joined.drop(endpoint).withColumnRenamed("head", endpoint)
    without_self_loops = edges.where(F.col("left") != F.col("right"))
    return without_self_loops.withColumns(
        {"left": F.least("left", "right"), "right": F.greatest("left", "right")}
    ).distinct()
