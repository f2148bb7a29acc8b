"""Session helpers: a local session for tests and tools, and a shared scratch area.

Jobs that cut lineage or stage intermediate files write under the folder named
by the session's ``spark.checkpoint.dir`` setting, which on a cluster must be a
shared file system.  Only a local-mode session without that setting falls back
to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Has Spark delete intermediate results that nothing refers to any more.
CLEAN_UP = "spark.cleaner.referenceTracking.cleanCheckpoints"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vidtally") -> SparkSession:
    """A local session configured the way the library expects: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(CLEAN_UP, "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Settings this library is designed for on a cluster (set them in the cluster's defaults or
# the session builder): adaptive execution sizes and merges shuffle partitions and splits
# skewed join partitions; a high initial partition count keeps tasks spill-free at the
# largest stage, and adaptive coalescing removes the cost of that count on small stages.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    CLEAN_UP: "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, configuring it when needed.

    The cluster's ``spark.checkpoint.dir`` wins.  Without it, a local session gets
    a private temporary folder; a cluster session is refused, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vidtally-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/vidtally-{name}-{uuid.uuid4().hex}"


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one file to wherever ``path`` leads, a shared file system included."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


_stages: ContextVar[str | None] = ContextVar("stages", default=None)


@contextmanager
def compact_stages(spark: SparkSession) -> Iterator[None]:
    """Within this block ``cut_lineage`` keeps its results as compressed Parquet files, which the block's end removes.

    Checkpoints hold rows as they are in memory, many times larger, and stay until Spark notices that they are unused.
    For jobs that write what they make: nothing that was cut here can be read after the block."""
    folder = scratch_path(spark, "stages")
    outer = _stages.set(folder)
    try:
        yield
    finally:
        _stages.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later stages, retries and repeated actions then see exactly the same rows
    (needed where values depend on physical partitioning, or where a table is
    read and then written), and the plan above is computed once.  Spark deletes the
    files when nothing refers to the result any more (``CLEAN_UP``).  ``name``
    describes the jobs that write them."""
    checkpoint_dir(df.sparkSession)
    df.sparkSession.sparkContext.setJobDescription(name)
    try:
        if _stages.get() is None:
            return df.checkpoint()
        path = f"{_stages.get()}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        df.sparkSession.sparkContext.setJobDescription(None)


def by_day(df: DataFrame) -> DataFrame:
    """``df`` dealt by ExtractionDay for a write partitioned by it: small days end up in one file, large ones in several."""
    return df.hint("rebalance", F.col("ExtractionDay"))
