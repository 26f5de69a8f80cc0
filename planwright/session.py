"""Session helpers: cluster settings, the shared work folder and reliable checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(app: str = "planwright", cores: str = "*") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def cluster_settings(
    input_bytes: int, executors: int, cores_per_executor: int = 8, shuffled_share: float = 0.05
) -> dict[str, str]:
    """Spark settings sized for a cluster run over `input_bytes` of cell exports.

    Cells are aggregated before they are shuffled, so only about `shuffled_share` of the
    input moves. Shuffle partitions hold about 512 MB of that, with two per core at
    least (AQE coalesces what turns out smaller and splits skewed join partitions); file
    splits are 512 MB; speculation re-runs stragglers; decommissioned executors hand their
    shuffle files on. Apply them when building the session, e.g.
    `SparkSession.builder.config(map=cluster_settings(100 * 2**40, 1000))`.
    """
    slots = executors * cores_per_executor
    partitions = max(slots * 2, int(input_bytes * shuffled_share) // (512 * 2**20))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.speculation": "true",
        "spark.decommission.enabled": "true",
        "spark.storage.decommission.shuffleBlocks.enabled": "true",
    }


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from `spark.checkpoint.dir`.

    On a cluster the setting must name shared storage. Only a local session without
    it gets a folder of its own, which is then also used for checkpoints.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="planwright-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def tables_dir(spark: SparkSession) -> str:
    """The folder of the built tables, at the same place for every job that shares `spark.checkpoint.dir`."""
    return f"{shared_dir(spark)}/planwright-tables"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(cells: DataFrame) -> int:
    """How many partitions to shuffle `cells` into: eight for each task that reads them, so that they stay small.

    A shuffle into more than 200 sorts the rows of each reading task in memory first. So 200 serve until
    partitions would get more than twice as large; beyond that their number grows with the input again.
    """
    own = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = 8 * cells.rdd.getNumPartitions()
    return max(own, wanted if wanted > 400 else min(200, wanted))


def broadcast_lookup(lookup: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """The lookup marked for broadcast if it has at most `most_rows` rows; else Spark chooses how to join it."""
    return F.broadcast(lookup) if lookup.count() <= most_rows else lookup


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint, so lost executors recompute from stored data, not lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
