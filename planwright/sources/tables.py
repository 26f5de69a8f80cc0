"""Sinks: built models as Parquet tables under a warehouse folder."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def materialize(df: DataFrame, warehouse: str, name: str, partition_by: list[str] | None = None,
                gather: bool = True) -> str:
    """Replace table `name` under `warehouse` in full with `df` and return its location.

    With `gather`, rows of a partition meet before the write, so that it has few files. For a
    few large partitions leave it off: every task then writes its own rows, without a shuffle.

    Spark's file commit protocol publishes the new files only when every task has
    committed, so a stopped run leaves no half table behind a rerun.
    """
    location = table_location(warehouse, name)
    if partition_by and gather:
        # large partitions are split over several tasks
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location


def replace_partition(df: DataFrame, warehouse: str, name: str, column: str, value: str) -> str:
    """Replace the rows of one partition in full, also when `df` is empty; all others stay as they are."""
    location = f"{table_location(warehouse, name)}/{column}={quote(value, safe=' ')}"
    df.filter(F.col(column) == value).drop(column).write.mode("overwrite").parquet(location)
    return location


def is_stored(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether a finished table of that name is stored under `warehouse`."""
    try:
        return len(read_materialized(spark, warehouse, name).columns) > 0
    except AnalysisException:
        return False


def read_materialized(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(warehouse, name))
