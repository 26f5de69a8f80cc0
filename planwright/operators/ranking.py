"""Ordering and ranking of results without gathering them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total order, computed in a distributed way.

    The rows are range-partitioned and sorted, each row gets its partition and
    position within it, and a table of per-partition counts (one row per partition)
    turns those into global positions. The sorted rows are checkpointed once so both
    passes see the same partitioning.
    """
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("int"))
        .drop("_row_id", "_part", "_offset")
    )


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of a total order with their positions; a distributed top-k then k rows ranked."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
