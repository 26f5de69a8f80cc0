"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has two columns `a` and `b` of one sortable type; direction, repeats and
    self-links do not matter. Returns (node, component) for every node that is not
    itself the smallest of its component; a node that is missing from the result is
    its own component. No links give an empty result.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of rounds
    grows with the logarithm of the component size, and no step lists the pairs of a
    component. Each round is checkpointed, so a lost executor costs one round.
    """
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        edges = cut_lineage(_link_smaller(_link_larger(edges)))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("next"))
    )
    smallest = both.groupBy("node").agg(F.min("next").alias("least")).select(
        "node", F.least("node", "least").alias("root")
    )
    return (
        both.where(F.col("next") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("next").alias("high"), F.col("root").alias("low"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = (
        edges.join(smallest, "high")
        .where(F.col("low") > F.col("root"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
    )
    return moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()
