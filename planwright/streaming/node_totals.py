"""Monthly totals of every organisation node, kept current while cells keep arriving.

Each batch of arrivals is written to a log of cells as it is, then the totals of the versions it
touches are worked out anew from the log and written beside the earlier ones. The largest
number of a cell counts, so it does not matter in which order, how often or how late a cell
arrives, and a batch that is repeated after a stop writes the same files again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planwright.functions.values import is_month
from planwright.operators.conform import build_cube
from planwright.operators.hierarchy import leaf_closure
from planwright.session import cut_lineage, partitions_for
from planwright.spec import AXES, DEFAULT_SPEC
from planwright.streaming.ingest import cell_stream

CELLS = "batch int, " + ", ".join(f"{axis} string" for axis in AXES) + ", value double"
TOTALS = "batch int, node string, version string, period string, measure string, total double, cells bigint"


def start_node_totals(
    spark: SparkSession, landing_dir: str, org_dim: DataFrame, measure_dim: DataFrame, place: str,
    available_now: bool = True, max_files_per_batch: int | None = None, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start keeping totals of the cell files landing in `landing_dir`; log, totals and progress lie below `place`.

    `available_now` works through what has landed and stops; otherwise the query looks for
    new files every `processing_time`. Started again on the same `place`, it resumes.
    """
    nodes = cut_lineage(leaf_closure(org_dim, include_self=True).select("node", "leaf"))
    additive = cut_lineage(
        measure_dim.where(F.col("parent_member").isin(*DEFAULT_SPEC.additive_families)).select(F.col("child_member").alias("measure")).distinct()
    )

    def update(arrived: DataFrame, batch: int) -> None:
        cells = (
            build_cube(arrived)
            .where(is_month("period") & F.col("value_num").isNotNull())
            .join(F.broadcast(additive), "measure", "left_semi")
            .select(*AXES, F.col("value_num").alias("value"))
        )
        cells.write.mode("overwrite").parquet(f"{place}/cells/batch={batch}")
        log = spark.read.schema(CELLS).parquet(f"{place}/cells").where(F.col("batch") <= batch)
        touched = log.where(F.col("batch") == batch).select(F.col("version").alias("_version")).distinct()  # a short list
        current = log.join(F.broadcast(touched), F.col("version").eqNullSafe(F.col("_version")), "left_semi")
        # one shuffle by version, month and measure serves all three steps
        leaf_totals = (
            current.drop("batch").repartition(partitions_for(log), "version", "period", "measure")
            .groupBy(*AXES).agg(F.max("value").alias("value"))
            .groupBy("org", "version", "period", "measure")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("cells"))
        )
        totals = (
            leaf_totals.join(F.broadcast(nodes), F.col("org") == F.col("leaf"))
            .groupBy("node", "version", "period", "measure")
            .agg(F.sum("total").alias("total"), F.sum("cells").alias("cells"))
        )
        totals.write.mode("overwrite").parquet(f"{place}/totals/batch={batch}")

    writer = cell_stream(spark, landing_dir, max_files_per_batch).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", f"{place}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_node_totals(spark: SparkSession, place: str) -> DataFrame:
    """(node, version, period, measure, total, cells) as of the last finished batch."""
    totals = spark.read.schema(TOTALS).parquet(f"{place}/totals")
    latest = totals.groupBy(F.col("version").alias("_version")).agg(F.max("batch").alias("_batch"))  # one row per version
    newest = reduce(lambda a, b: a & b, [F.col("version").eqNullSafe(F.col("_version")), F.col("batch") == F.col("_batch")])
    return totals.join(F.broadcast(latest), newest).select("node", "version", "period", "measure", "total", "cells")
