"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC instants, adaptive execution (runtime
# broadcast decisions from real sizes, partition coalescing, skew-join
# splitting) and no web UI. The cleaner types 29 columns in one projection,
# whose fused code is larger than the JVM compiles; with the method limit at
# the JVM's own (8000 bytes) that projection falls back to split, compiled
# expression code while the rest of the plan keeps whole-stage code
# generation.
JOB_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "roadstar") -> SparkSession:
    """A session with the job settings; local ones get 8 shuffle partitions unless told otherwise."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = 8 << 20
"""Stored bytes for each shuffle partition; rows take about twenty times as much where they are sorted."""


def partitions_for(df: DataFrame) -> int:
    """Shuffle partitions that let every task sort its share of the tables that ``df`` reads in memory.

    Up to 200 partitions a task writes without sorting, so there are more only
    if shares would exceed four times the usual size.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    size = sum(s for s in sizes if s < 1 << 60)  # an unknown size is given as an enormous one
    return max(min(size // PARTITION_BYTES, 200), size // (4 * PARTITION_BYTES))


@contextmanager
def write_settings(spark: SparkSession, df: DataFrame):
    """Settings for writing ``df`` to a table, whatever the session has; its own return afterwards.

    The cleaner stays compiled (see ``JOB_SETTINGS``), and a task that writes
    several yearly files keeps them open instead of sorting its rows by file.
    Large tables are shuffled into more partitions than the session asks for;
    adaptive execution merges those that turn out small.
    """
    wanted = {k: JOB_SETTINGS[k] for k in ("spark.sql.codegen.hugeMethodLimit",)} | {"spark.sql.maxConcurrentOutputFileWriters": "32"}
    partitions = partitions_for(df)
    if partitions > int(spark.conf.get(PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        wanted[PARTITIONS] = str(partitions)
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. In
    local mode, where no such folder is configured, a fresh temporary folder
    becomes the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="roadstar-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run under the shared root."""
    return f"{shared_root(spark)}/roadstar/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    This cuts the lineage, so work done before is not repeated and survives
    the loss of executors.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
