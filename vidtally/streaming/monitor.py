"""Streaming health counts of video pulls per extraction day.

The stream itself is stateless: each micro-batch is summarised per
(extraction_day, video_id) and written to its own ``batch_id=`` partition, so
a replayed batch overwrites its own summary instead of counting twice.  The
report sums the summaries (distinct videos counted over all of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally import schemas
from vidtally.functions.dates import utc_date
from vidtally.plans import ingest
from vidtally.streaming.upserts import start_stream


def summarise_pulls(batch: DataFrame) -> DataFrame:
    """Per (extraction_day, video_id): pulls, valid pulls and late pulls of a set of rows."""
    checked = ingest.video_pull_checks(batch)
    return checked.groupBy("extraction_day", "video_id").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.sum(F.col("reason").isNull().cast("long")).alias("valid"),
        F.sum((utc_date(F.col("pulled_at")) > F.col("extraction_day")).cast("long")).alias("late"),
    )


class PullMonitorSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/pull_summaries"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (summarise_pulls(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def report(self) -> DataFrame:
        s = self.spark.read.parquet(self.path)
        return pull_report(s)


def pull_report(summaries: DataFrame) -> DataFrame:
    per_video = summaries.groupBy("extraction_day", "video_id").agg(
        F.sum("pulls").alias("pulls"), F.sum("valid").alias("valid"), F.sum("late").alias("late"))
    day = per_video.groupBy(F.col("extraction_day").alias("ExtractionDay")).agg(
        F.sum("pulls").cast("long").alias("pulls"), F.sum("valid").cast("long").alias("valid"),
        F.count(F.lit(1)).alias("videos"), F.sum("late").cast("long").alias("late"))
    return day.select("ExtractionDay", "pulls", "valid", (F.col("pulls") - F.col("valid")).alias("rejected"),
                      "videos", (F.col("pulls") - F.col("videos")).alias("repeated"), "late")


def pull_monitor(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the monitor stream over every available pull file and return the per-day report."""
    sink = PullMonitorSink(spark, root)
    start_stream(spark, source_dir, sink, schemas.VIDEO_PULLS, f"{root}/_checkpoint_monitor",
                 files_per_batch).awaitTermination()
    return sink.report()


PULL_MONITOR_SQL = """
WITH c AS (
  SELECT p.extraction_day, p.video_id, p.pulled_at, r.pull_id IS NULL AS ok
  FROM video_pulls p LEFT JOIN ({rejects}) r ON r.pull_id = p.pull_id
)
SELECT extraction_day AS ExtractionDay, count(*) AS pulls, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS rejected, count(DISTINCT video_id) AS videos,
       count(*) - count(DISTINCT video_id) AS repeated,
       count(*) FILTER (WHERE CAST(timezone('UTC', pulled_at) AS DATE) > extraction_day) AS late
FROM c GROUP BY 1
"""
