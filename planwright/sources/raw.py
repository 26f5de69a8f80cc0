"""Readers of the raw Parquet extracts: the cell export, the six edge lists and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from planwright.spec import DIMENSION_TABLES, RAW_CELL_COLUMNS

# The cell export is text throughout; reading it with a fixed schema keeps a file
# that happens to hold only numbers from changing the column types.
CELL_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_CELL_COLUMNS])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table `<source_dir>/<name>.parquet`, with the types it was written with."""
    return spark.read.parquet(table_path(source_dir, name))


def read_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tall cell export under an explicit all-text schema."""
    return spark.read.schema(CELL_SCHEMA).parquet(table_path(source_dir, "cube_cells"))


def read_dimension(spark: SparkSession, source_dir: str, dimension: str) -> DataFrame:
    """The edge list of one dimension: 'period', 'version', 'org', 'measure', 'project' or 'resource'."""
    return read_table(spark, source_dir, DIMENSION_TABLES[dimension])


def read_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six edge lists, keyed by dimension name."""
    return {d: read_dimension(spark, source_dir, d) for d in DIMENSION_TABLES}
