"""Continuous load of cell export files into the tall cube table.

A Structured Streaming query reads Parquet files as they land, conforms each batch
with the same `build_cube` as the batch load, and appends to a Parquet table through
the file sink. The checkpoint records which files were read and the sink's log
records which batches were committed, so a restart resumes where it stopped and no
row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from planwright.operators.conform import build_cube
from planwright.sources.raw import CELL_SCHEMA


def cell_stream(spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Raw cells of every Parquet file landing in `landing_dir`, under the fixed all-text schema."""
    reader = spark.readStream.schema(CELL_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)


def start_cell_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_batch: int | None = None,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest: conformed cells appended to `table_dir`, progress kept in `checkpoint_dir`.

    `available_now` processes what has landed and stops (a scheduled catch-up run);
    otherwise the query polls every `processing_time`.
    """
    writer = (
        build_cube(cell_stream(spark, landing_dir, max_files_per_batch))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table; only files committed in the sink's log are read."""
    return spark.read.parquet(table_dir)
