"""Dimension extracts delivered as CSV text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_dimension_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a header-first CSV extract with every column as text and empty fields as ''.

    With `columns` the schema is fixed up front, which avoids a pass over the file to
    read the header; without it the header names the columns.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    # An empty field comes back as NULL; the extracts mean ''.
    return df.select([F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])


def write_dimension_csv(df: DataFrame, path: str) -> None:
    """Write an edge list as one header-first CSV file (NULL and '' both as empty fields)."""
    (
        df.select([F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
