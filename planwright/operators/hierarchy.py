"""Parent-child hierarchies: edges, descendants, closure, cycles and roll-ups.

Hierarchies are DAGs (a member may have several parents), so roll-ups either count
each leaf once (distinct leaves) or sum weights along every path. Traversals are
level-synchronous frontier joins: one join and one small action per level, with a
reliable checkpoint per level, so a lost executor recomputes one level at most and
the number of Spark jobs grows with the depth of the hierarchy, not its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.session import cut_lineage


class HierarchyCycleError(ValueError):
    """Raised when a dimension's edges loop back on themselves."""


def edge_table(raw_edges: DataFrame, dimension: str | None = None) -> DataFrame:
    """Distinct (parent, child, weight) edges below the roots; a root's parent '' is not a member.

    With `dimension`, a `dimension` column tags the edges so several hierarchies can
    be traversed together.
    """
    edges = (
        raw_edges.select(
            F.col("parent_member").alias("parent"),
            F.col("child_member").alias("child"),
            F.col("edge_weight").alias("weight_text"),
        )
        .filter(F.col("parent").isNotNull() & (F.col("parent") != "") & F.col("child").isNotNull())
        .distinct()
        .withColumn("weight", F.col("weight_text").try_cast("double"))
        .drop("weight_text")
    )
    if dimension is not None:
        edges = edges.withColumn("dimension", F.lit(dimension))
    return edges


def tagged_edges(raw: dict[str, DataFrame]) -> DataFrame:
    """The edges of several dimensions in one table, tagged by dimension name."""
    return reduce(DataFrame.unionByName, [edge_table(df, name) for name, df in raw.items()])


def _single(edges: DataFrame) -> DataFrame:
    return edges if "dimension" in edges.columns else edges.withColumn("dimension", F.lit(""))


def closure(edges: DataFrame) -> DataFrame:
    """Ancestor-descendant pairs with fewest edges, number of paths and summed path weight.

    `edges` comes from `edge_table` or `tagged_edges`. Level k holds, per (ancestor,
    member), the paths of exactly k edges; level k+1 extends them by one edge. A pair
    (m, m) means a cycle, which fails the job with the dimension's name.
    """
    e = _single(edges)
    # A self-edge (a family and a label sharing one name) is its own one-edge pair
    # and is never extended; any longer loop is a cycle.
    step = e.filter(F.col("parent") != F.col("child")).select("dimension", "parent", "child", "weight")
    level = e.groupBy("dimension", F.col("parent").alias("ancestor"), F.col("child").alias("member")).agg(
        F.count(F.lit(1)).alias("paths"), F.sum("weight").alias("weight")
    )
    levels = []
    depth = 1
    while True:
        level = cut_lineage(level.withColumn("min_depth", F.lit(depth)))
        looped = (F.col("ancestor") == F.col("member")) & F.lit(depth > 1)
        stats = level.agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(looped, F.col("dimension"))).alias("looped"),
        ).first()
        if stats["n"] == 0:
            break
        if stats["looped"] is not None:
            raise HierarchyCycleError(f"cycle in dimension {stats['looped'] or 'edges'}")
        levels.append(level)
        level = level.filter((F.col("ancestor") != F.col("member")) | F.lit(depth > 1))
        level = (
            level.join(step, (level["dimension"] == step["dimension"]) & (level["member"] == step["parent"]))
            .groupBy(level["dimension"], level["ancestor"], step["child"].alias("member"))
            .agg(F.sum(level["paths"]).alias("paths"), F.sum(level["weight"] * step["weight"]).alias("weight"))
        )
        depth += 1
    if not levels:
        return e.sparkSession.createDataFrame(
            [], "dimension string, ancestor string, member string, min_depth int, paths bigint, weight double"
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .groupBy("dimension", "ancestor", "member")
        .agg(
            F.min("min_depth").cast("int").alias("min_depth"),
            F.sum("paths").cast("bigint").alias("paths"),
            F.sum("weight").alias("weight"),
        )
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Every (ancestor, member) pair joined by one or more edges, cycles allowed.

    Semi-naive evaluation on distinct pairs: each level keeps only pairs not seen
    before, so it ends on cyclic graphs too.
    """
    e = _single(edges).select("dimension", "parent", "child").distinct()
    step = e.select("dimension", F.col("parent").alias("member"), F.col("child").alias("below"))
    seen = cut_lineage(e.select("dimension", F.col("parent").alias("ancestor"), F.col("child").alias("member")))
    delta = seen
    while True:
        grown = (
            delta.join(step, ["dimension", "member"])
            .select("dimension", "ancestor", F.col("below").alias("member"))
            .distinct()
            .join(seen, ["dimension", "ancestor", "member"], "left_anti")
        )
        grown = cut_lineage(grown)
        if grown.isEmpty():
            return seen
        # a union of checkpointed levels: its lineage stays one step deep per level
        seen = seen.unionByName(grown)
        delta = grown


def cycle_members(edges: DataFrame) -> DataFrame:
    """Members that can reach themselves by following edges downward.

    Edges at the top and the bottom of the hierarchy are taken away until only cycles
    and the paths between them remain, so an acyclic hierarchy is never expanded.
    """
    left = cut_lineage(_single(edges).select("dimension", "parent", "child").distinct())
    before, size = None, left.count()
    while size != before:
        parents = left.select("dimension", F.col("parent").alias("child"))
        children = left.select("dimension", F.col("child").alias("parent"))
        inner = left.join(parents, ["dimension", "child"], "left_semi").join(children, ["dimension", "parent"], "left_semi")
        left = cut_lineage(inner)
        before, size = size, left.count()
    pairs = reachable_pairs(left)
    return pairs.filter(F.col("ancestor") == F.col("member")).select("dimension", "member").distinct()


def descendants(spark: SparkSession, edges: DataFrame, root: str) -> DataFrame:
    """The root and every member below it, with the length of the shortest path from the root."""
    e = edges.select("parent", "child").distinct()
    step = e
    seen = spark.createDataFrame([(root, 0)], "member string, depth int")
    frontier = seen
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.join(step, frontier["member"] == step["parent"])
            .select(step["child"].alias("member"))
            .distinct()
            .join(seen.select("member"), "member", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            return seen
        # a union of checkpointed levels: its lineage stays one step deep per level
        seen = seen.unionByName(nxt)
        frontier = nxt


def leaves_of(raw_edges: DataFrame) -> DataFrame:
    """Distinct members of a raw edge list that never occur as a non-empty parent."""
    parents = (
        raw_edges.select(F.col("parent_member").alias("member"))
        .filter(F.col("member").isNotNull() & (F.col("member") != ""))
        .distinct()
    )
    return raw_edges.select(F.col("child_member").alias("member")).distinct().join(
        parents, "member", "left_anti"
    )


def leaf_closure(raw_edges: DataFrame, weighted: bool = False, include_self: bool = False) -> DataFrame:
    """(node, leaf, w) for every consolidated node and each distinct leaf below it.

    `w` is 1 for distinct-leaf roll-ups, or the summed path weight when `weighted`.
    `include_self` adds (leaf, leaf, 1) so a leaf reports its own cells.
    """
    pairs = closure(edge_table(raw_edges)).drop("dimension")
    leaves = leaves_of(raw_edges)
    below = pairs.join(leaves, pairs["member"] == leaves["member"], "left_semi").select(
        F.col("ancestor").alias("node"),
        F.col("member").alias("leaf"),
        (F.col("weight") if weighted else F.lit(1.0)).alias("w"),
    )
    if include_self:
        below = below.unionByName(leaves.select(F.col("member").alias("node"), F.col("member").alias("leaf"),
                                                F.lit(1.0).alias("w")))
    return below


def rollup(cells: DataFrame, axis: str, node_leaf: DataFrame, by: list[str], value: str = "value_num",
           weighted: bool = False) -> DataFrame:
    """Sum cell values onto hierarchy nodes through a (node, leaf, w) table.

    Cells are first summed per leaf and `by` (map-side partial aggregation), so the
    join sees one row per leaf group however hot a member is; each cell is counted
    once per (node, leaf) pair, times `w` when weighted.
    """
    per_leaf = cells.groupBy(F.col(axis).alias("_leaf"), *by).agg(F.sum(value).alias("_v"))
    links = node_leaf
    joined = per_leaf.join(links, per_leaf["_leaf"] == links["leaf"])
    contrib = F.col("_v") * F.col("w") if weighted else F.col("_v")
    return joined.groupBy("node", *by).agg(F.sum(contrib).alias("value"))


def subtree_leaves(spark: SparkSession, raw_edges: DataFrame, root: str) -> DataFrame:
    """Distinct leaves at any depth below `root` (the root itself if it is a leaf)."""
    below = descendants(spark, edge_table(raw_edges), root)
    return below.join(leaves_of(raw_edges), "member", "left_semi")


def subtree_cells(spark: SparkSession, cube: DataFrame, raw_edges: DataFrame, axis: str, root: str) -> DataFrame:
    """Cells whose member on `axis` is a leaf under `root`, each cell once however many paths lead there."""
    leaves = subtree_leaves(spark, raw_edges, root).withColumnRenamed("member", "_leaf")
    return cube.join(leaves, cube[axis] == leaves["_leaf"], "left_semi")


def subtree_total(spark: SparkSession, cells: DataFrame, raw_edges: DataFrame, axis: str, root: str) -> DataFrame:
    """One total over the distinct leaves below `root`; NULL when nothing matches."""
    return subtree_cells(spark, cells, raw_edges, axis, root).agg(F.sum("value_num").alias("total"))


def consolidate(cells: DataFrame, raw_edges: DataFrame, axis: str, by: list[str], weighted: bool = False,
                non_additive: tuple[str, ...] = ()) -> DataFrame:
    """The value of every consolidated node of one axis from its leaves, per `by`.

    Distinct leaves by default; with `weighted`, the product of edge weights summed
    over every path. Refuses measures listed in `non_additive` (rates, headcount):
    their values have no meaning as sums.
    """
    if non_additive and "measure" in cells.columns:
        bad = cells.filter(F.col("measure").isin(*non_additive)).limit(1).count()
        if bad:
            raise ValueError("rates, headcount and presence cannot be consolidated by summing")
    links = leaf_closure(raw_edges, weighted=weighted)
    return rollup(cells, axis, links, by, weighted=weighted)
