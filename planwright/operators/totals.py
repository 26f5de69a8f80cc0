"""Totals over several hierarchies at once, and totals that sit beside the leaf cells they summarise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.functions.values import year_of
from planwright.operators.conform import distinct_parents
from planwright.operators.hierarchy import leaf_closure
from planwright.session import cut_lineage, partitions_for

SLICE = ("version", "period", "measure")


def consolidate_axes(pivot: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Yearly revenue, days and day rate of every combination of organisation, project and resource nodes.

    Only combinations that some leaf row belongs to appear. One axis is rolled up after the
    other, the largest first, and every step adds up before the next one: a row counts once
    per combination, and far fewer rows than cells times combinations are ever made.
    """
    rows = pivot.where(F.coalesce("t_m_revenue", "t_m_days_produced").isNotNull()).select(
        "version", year_of("period").alias("year"), "org", "project", "resource",
        F.col("t_m_revenue").alias("revenue"), F.col("t_m_days_produced").alias("days"),
    )
    keys = ["version", "year", "org", "project", "resource"]
    sums = [F.sum("revenue").alias("revenue"), F.sum("days").alias("days")]
    totals = rows.groupBy(*keys).agg(*sums)
    for axis in ("resource", "project", "org"):
        above = leaf_closure(dims[axis]).select(F.col("node").alias(f"{axis}_node"), F.col("leaf").alias(axis))
        keys = [f"{axis}_node" if key == axis else key for key in keys]
        totals = totals.join(above, axis).groupBy(*keys).agg(*sums)
    rate = F.when(F.col("days") != 0, F.col("revenue") / F.col("days"))
    return totals.select("version", "year", "org_node", "project_node", "resource_node", "revenue", "days", rate.alias("day_rate"))


def leaf_total_mix(cube: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Stored totals that share version, period and measure with leaf cells below them, per axis.

    One shuffle brings the cells of a version, period and measure together. There they are summed
    per member of each axis, and each leaf's sum is handed to the stored totals above it.
    """
    axes = ("org", "project", "resource")
    parents = reduce(DataFrame.unionByName, [distinct_parents(dims[axis]).withColumn("axis", F.lit(axis)) for axis in axes])
    used = reduce(DataFrame.unionByName, [cube.select(F.lit(axis).alias("axis"), F.col(axis).alias("member")).distinct() for axis in axes])
    stored = cut_lineage(used.join(parents, ["axis", "member"], "left_semi"))
    links = reduce(DataFrame.unionByName, [leaf_closure(dims[axis]).select(F.lit(axis).alias("axis"), "node", "leaf") for axis in axes])
    below = links.join(F.broadcast(stored.withColumnRenamed("member", "node")), ["axis", "node"], "left_semi")
    # whose sums a member adds to: a total to its own, a leaf to those of the totals above it
    adds = stored.select("axis", "member", F.col("member").alias("node"), F.lit(True).alias("is_total")).unionByName(
        below.select("axis", F.col("leaf").alias("member"), "node", F.lit(False).alias("is_total"))
    )
    targets = adds.groupBy("axis", "member").agg(F.collect_list(F.struct("node", "is_total")).alias("targets"))

    members = F.explode(F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("member")) for axis in axes]))
    cells = cube.select(*SLICE, *axes, "value_num").repartition(partitions_for(cube), *SLICE)
    sums = cells.select(*SLICE, members.alias("at"), "value_num").groupBy(*SLICE, "at.axis", "at.member").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value_num").alias("value")
    )
    # lists of members are small beside the cells, which then need no further shuffle
    sent = sums.join(F.broadcast(targets), ["axis", "member"]).select(*SLICE, "axis", "rows", "value", F.explode("targets").alias("to"))

    def total(column: str, stored: bool) -> Column:
        return F.sum(F.when(F.col("to.is_total") == stored, F.col(column)))

    mix = sent.groupBy("axis", *SLICE, F.col("to.node").alias("member")).agg(
        total("rows", True).alias("total_rows"), total("value", True).alias("total_value"),
        total("rows", False).alias("leaf_rows"), total("value", False).alias("leaf_value"),
    )
    return mix.where(F.col("total_rows").isNotNull() & F.col("leaf_rows").isNotNull())
