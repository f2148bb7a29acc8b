"""Streaming ingest of raw pulls into keyed snapshot tables ("latest pull wins").

Each micro-batch is validated, reduced to one winner per key and appended, so
it writes in proportion to its own size.  Reading keeps the row with the greatest
(pulled_at, pull_id) of each key, so the result does not depend on batch
boundaries, arrival order or replays of a batch.  ``compact`` removes the rows
that lost; run it on a schedule, between batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vidtally import schemas
from vidtally.plans import ingest
from vidtally.session import by_day, cut_lineage

VERSION = ["pulled_at", "pull_id"]


class KeyedUpsert:
    """foreachBatch sink of a table with one row per key: the one with the greatest (pulled_at, pull_id)."""

    def __init__(self, spark: SparkSession, root: str, name: str, source_schema: T.StructType, keys: list[str],
                 winners: Callable[[DataFrame], DataFrame], rejects: Callable[[DataFrame], DataFrame],
                 parse: Callable[[DataFrame], DataFrame] = lambda b: b):
        self.spark = spark
        self.parse = parse
        self.table_path = f"{root}/{name}_snapshots"
        self.rejects_path = f"{root}/{name}_rejects"
        self.source_schema = source_schema
        self.keys = keys
        self.winners = winners
        self.rejects = rejects
        shape = winners(spark.createDataFrame([], source_schema))
        self.columns = [c for c in shape.columns if c not in VERSION]
        self.schema = shape.schema

    def create(self) -> KeyedUpsert:
        (self.spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy("ExtractionDay")
         .parquet(self.table_path))
        return self

    def _latest(self) -> DataFrame:
        rest = [c for c in self.schema.fieldNames() if c not in self.keys and c not in VERSION]
        best = (self.spark.read.schema(self.schema).parquet(self.table_path)
                .groupBy(*self.keys).agg(F.max(F.struct(*VERSION, *rest)).alias("_s")))
        return best.select(*self.keys, "_s.*").select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        return self._latest().select(*self.columns)

    def compact(self, days: Sequence[dt.date]) -> None:
        """Rewrite the given days with their latest rows only; no batch may write them meanwhile."""
        latest = cut_lineage(self._latest().where(F.col("ExtractionDay").isin(list(days))))
        (by_day(latest).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ExtractionDay").parquet(self.table_path))

    def read_rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.rejects_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Parsed once; the raw text is not needed after parsing, so it is not written again.
        batch = cut_lineage(self.parse(batch).drop("body"), "batch")
        (self.rejects(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.rejects_path))
        by_day(self.winners(batch).select(*self.schema.fieldNames())).write.mode("append").partitionBy("ExtractionDay").parquet(self.table_path)


def video_upsert(spark: SparkSession, root: str) -> KeyedUpsert:
    return KeyedUpsert(spark, root, "video", schemas.VIDEO_PULLS, ["video_id", "ExtractionDay"],
                       lambda b: ingest.flatten_video_pulls(b, with_version=True), ingest.video_pull_rejects,
                       ingest.parse_video_pulls).create()


def channel_upsert(spark: SparkSession, root: str) -> KeyedUpsert:
    return KeyedUpsert(spark, root, "channel", schemas.CHANNEL_PULLS, ["ChannelID", "ExtractionDay"],
                       lambda b: ingest.flatten_channel_pulls(b, with_version=True), ingest.channel_pull_rejects,
                       ingest.parse_channel_pulls).create()


def start_stream(spark: SparkSession, source_dir: str, sink, source_schema: T.StructType, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Read Parquet files as they appear in ``source_dir`` and hand each micro-batch to ``sink``."""
    reader = spark.readStream.schema(source_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_video_pulls(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert every available video pull file and return the keyed video snapshot table."""
    sink = video_upsert(spark, root)
    start_stream(spark, source_dir, sink, schemas.VIDEO_PULLS, f"{root}/_checkpoint_video", files_per_batch).awaitTermination()
    return sink.read()


def stream_channel_pulls(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert every available channel pull file and return the keyed channel snapshot table."""
    sink = channel_upsert(spark, root)
    start_stream(spark, source_dir, sink, schemas.CHANNEL_PULLS, f"{root}/_checkpoint_channel",
                 files_per_batch).awaitTermination()
    return sink.read()
