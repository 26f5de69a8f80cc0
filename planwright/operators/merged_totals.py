"""Stored organisation totals brought up to date from changed cells alone.

A refresh compares the cube with the cells that earlier refreshes stored. It writes the
cells that differ and, for the nodes above them, by how much their totals move; a
total is the sum of its moves. What has not changed is neither rolled up nor written again.

Below `place` lie `cells` and `totals`, with one partition per refresh, and `refreshes`, which
lists the finished ones. A refresh is listed last, so one that was stopped half-way is not
read, and the next one takes its number and replaces its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planwright.functions.values import is_month
from planwright.operators.hierarchy import leaf_closure
from planwright.session import cut_lineage, partitions_for
from planwright.sources import is_stored, table_location
from planwright.spec import AXES, DEFAULT_SPEC

SLICE = ("version", "period", "measure")
CELLS = "refresh int, " + ", ".join(f"{axis} string" for axis in AXES) + ", old_value double, value double"
MONEY = "decimal(38,6)"  # doubles would leave a remainder where a number is added and taken off again
TOTALS = f"refresh int, node string, version string, period string, measure string, total {MONEY}, cells bigint"
REFRESHES = "refresh int, since int, rollup bigint, changed_cells bigint"


def refresh_totals(cube: DataFrame, org_dim: DataFrame, measure_dim: DataFrame, place: str, full_every: int = 16) -> DataFrame:
    """Bring the monthly totals below `place` in line with `cube`, and return them.

    Totals cover additive measures and every organisation node, leaves included. The largest
    number of a cell counts, as do cells with a NULL coordinate other than the unit. Every
    `full_every` refreshes, and whenever the organisation or the list of additive measures has
    changed, everything is stored anew; earlier partitions are then no longer read.
    """
    spark = cube.sparkSession
    links = cut_lineage(leaf_closure(org_dim, include_self=True).select("node", "leaf"))
    additive = cut_lineage(
        measure_dim.where(F.col("parent_member").isin(*DEFAULT_SPEC.additive_families)).select(F.col("child_member").alias("measure")).distinct()
    )
    rollup = _fingerprint(links) ^ _fingerprint(additive)
    last = last_refresh(spark, place)
    number = last.refresh + 1 if last else 0
    goes_on = last is not None and last.rollup == rollup and number - last.since < full_every
    since = last.since if goes_on else number

    cells = cube.where(is_month("period") & F.col("value_num").isNotNull()).join(F.broadcast(additive), "measure", "left_semi")
    earlier = _between(spark, place, "cells", CELLS, since, number - 1) if goes_on else None
    cell_changes(cells, earlier, partitions_for(cube)).write.mode("overwrite").parquet(f"{table_location(place, 'cells')}/refresh={number}")
    changes = _between(spark, place, "cells", CELLS, number, number)
    total_moves(changes, links).write.mode("overwrite").parquet(f"{table_location(place, 'totals')}/refresh={number}")
    done = spark.createDataFrame([(number, since, rollup, changes.count())], REFRESHES)
    done.write.mode("append").parquet(table_location(place, "refreshes"))
    return read_totals(spark, place)


def cell_changes(cells: DataFrame, earlier: DataFrame | None, partitions: int) -> DataFrame:
    """(coordinates, old_value, value) of the cells that differ from the `earlier` changes; a NULL value means removed.

    One aggregation finds both the present number of a cell and the last one stored. The cells of a
    version, month and measure lie in one of the `partitions`, so each unit's moves are later
    added up where they are read.
    """
    none = F.lit(None)
    rows = cells.select(*AXES, F.col("value_num").alias("new"), none.cast("double").alias("stored"), none.cast("int").alias("refresh"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*AXES, none.cast("double").alias("new"), F.col("value").alias("stored"), "refresh"))
    both = rows.repartition(partitions, *SLICE).groupBy(*AXES).agg(F.max_by("stored", "refresh").alias("old_value"), F.max("new").alias("value"))
    return both.where(~F.col("old_value").eqNullSafe(F.col("value")))


def total_moves(changes: DataFrame, links: DataFrame) -> DataFrame:
    """By how much the changed cells move the total and the number of cells of each node above them.

    Numbers are rounded to six decimals and added exactly.
    """
    new, old = (F.coalesce(F.col(c), F.lit(0.0)).cast(MONEY) for c in ("value", "old_value"))
    moved = (new - old).cast(MONEY)
    cells = F.col("value").isNotNull().cast("bigint") - F.col("old_value").isNotNull().cast("bigint")
    per_unit = changes.groupBy("org", *SLICE).agg(F.sum(moved).alias("total"), F.sum(cells).alias("cells"))
    sums = [F.sum("total").alias("total"), F.sum("cells").alias("cells")]
    return per_unit.join(links, F.col("org") == F.col("leaf")).groupBy("node", *SLICE).agg(*sums).select(
        "node", *SLICE, F.col("total").cast(MONEY).alias("total"), "cells"
    )


def read_totals(spark: SparkSession, place: str) -> DataFrame:
    """(node, version, period, measure, total, cells) as of the last finished refresh."""
    last = last_refresh(spark, place)
    if last is None:
        raise ValueError(f"no totals are stored below {place}")
    moves = _between(spark, place, "totals", TOTALS, last.since, last.refresh)
    totals = moves.groupBy("node", *SLICE).agg(F.sum("total").cast("double").alias("total"), F.sum("cells").alias("cells"))
    return totals.where(F.col("cells") > 0)


def last_refresh(spark: SparkSession, place: str) -> Row | None:
    """The last finished refresh: its number, the first one it builds on, and how many cells had changed."""
    if not is_stored(spark, place, "refreshes"):
        return None
    return spark.read.schema(REFRESHES).parquet(table_location(place, "refreshes")).orderBy(F.desc("refresh")).first()


def _between(spark: SparkSession, place: str, table: str, schema: str, first: int, last: int) -> DataFrame:
    """The partitions of the refreshes from `first` to `last`; no others are read."""
    return spark.read.schema(schema).parquet(table_location(place, table)).where(F.col("refresh").between(first, last))


def _fingerprint(rows: DataFrame) -> int:
    """A number that changes when the distinct rows do."""
    return rows.distinct().agg(F.bit_xor(F.xxhash64(*rows.columns))).first()[0] or 0
