"""Keeping the stored video long table current without rebuilding it.

The long table is stored partitioned by ExtractionDay.  When new or late
snapshots arrive, the rows that change are the arrivals themselves and, for a
late arrival, the next snapshot of the same video (its Evolution values now
compare with the late one).  Only those (video, day) rows are recomputed, and
only the day partitions holding them are rewritten, with dynamic partition
overwrite; the other rows of those days are carried over unchanged.  A daily
refresh therefore rewrites the new day plus the few days late rows touch, and
reads the snapshot table only from the earliest arrival on plus a short
look-back window (older history only for videos with no snapshot in it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidtally.plans.snapshots import video_over_time
from vidtally.session import by_day, cut_lineage

LONG_SCHEMA = T.StructType([
    T.StructField("ChannelID", T.StringType()), T.StructField("video_id", T.StringType()),
    T.StructField("Attribute", T.StringType()), T.StructField("AnalysisType", T.StringType()),
    T.StructField("Values", T.DoubleType()), T.StructField("ExtractionDay", T.DateType()),
])
COLUMNS = ["ChannelID", "ExtractionDay", "video_id", "Attribute", "AnalysisType", "Values"]
# Days searched for a touched video's previous snapshot before older history is read.
LOOKBACK_DAYS = 31


def write_long_table(long_rows: DataFrame, path: str) -> None:
    """Store a new video long table, partitioned by day, at a path that does not exist yet."""
    by_day(long_rows.select(*LONG_SCHEMA.fieldNames())).write.mode("errorifexists").partitionBy("ExtractionDay").parquet(path)


def read_long_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LONG_SCHEMA).parquet(path).select(*COLUMNS)


def affected_rows(series: DataFrame, arrived: DataFrame) -> DataFrame:
    """(video_id, ExtractionDay) snapshots whose long rows change: each arrival and the
    snapshot that follows it.  ``series`` holds the touched videos' snapshots."""
    keys = arrived.select("video_id", "ExtractionDay").distinct()
    snaps = series.select("video_id", "ExtractionDay").distinct()
    prev = snaps.withColumn("_prev", F.lag("ExtractionDay").over(Window.partitionBy("video_id").orderBy("ExtractionDay")))
    marks = keys.withColumn("_arr", F.lit(True))
    prev_marks = keys.select("video_id", F.col("ExtractionDay").alias("_prev"), F.lit(True).alias("_prev_arr"))
    flagged = prev.join(marks, ["video_id", "ExtractionDay"], "left").join(prev_marks, ["video_id", "_prev"], "left")
    return flagged.where(F.col("_arr").isNotNull() | F.col("_prev_arr").isNotNull()).select("video_id", "ExtractionDay")


def touched_series(video_variables: DataFrame, touched: DataFrame, first_day: dt.date,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The touched videos' snapshots from ``first_day`` on, plus each one's last snapshot
    before it (needed for the first change).

    The earlier snapshot is looked for in the ``lookback_days`` before ``first_day``
    (a few day partitions); only videos without one there are looked up in the
    older history, so a routine refresh never reads the whole table."""
    vv = video_variables.join(touched, "video_id", "left_semi")
    day = F.col("ExtractionDay")
    recent = vv.where(day >= F.lit(first_day))
    edge = first_day - dt.timedelta(days=lookback_days)
    latest = F.max(F.struct("ExtractionDay", "viewCount", "likeCount", "commentCount")).alias("_s")
    near = cut_lineage(vv.where((day < F.lit(first_day)) & (day >= F.lit(edge))).groupBy("video_id").agg(latest),
                       "refresh")
    before = near
    missing = touched.join(near.select("video_id"), "video_id", "left_anti")
    if missing.limit(1).count():
        far = vv.where(day < F.lit(edge)).join(missing, "video_id", "left_semi").groupBy("video_id").agg(latest)
        before = near.unionByName(far)
    return recent.unionByName(before.select("video_id", "_s.*").select(*recent.columns))


def refresh_video_over_time(spark: SparkSession, path: str, video_variables: DataFrame, video_statics: DataFrame,
                            arrived: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bring the stored long table in line with ``video_variables`` after ``arrived`` rows landed.

    ``video_variables`` is the snapshot table including the arrivals; ``arrived``
    needs video_id and ExtractionDay.  Returns the refreshed table."""
    keys = cut_lineage(arrived.select("video_id", "ExtractionDay").distinct(), "refresh")
    first_day = keys.agg(F.min("ExtractionDay")).first()[0]
    if first_day is None:
        return read_long_table(spark, path)
    touched = keys.select("video_id").distinct()
    series = cut_lineage(touched_series(video_variables, touched, first_day, lookback_days), "refresh")
    changed = cut_lineage(affected_rows(series, keys), "refresh")
    days = [r[0] for r in changed.select("ExtractionDay").distinct().collect()]
    fresh = video_over_time(series, video_statics).join(changed, ["video_id", "ExtractionDay"], "left_semi")
    kept = read_long_table(spark, path).where(F.col("ExtractionDay").isin(days)).join(
        changed, ["video_id", "ExtractionDay"], "left_anti")
    rewritten = cut_lineage(kept.unionByName(fresh.select(*COLUMNS)).select(*LONG_SCHEMA.fieldNames()), "refresh")
    (by_day(rewritten).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ExtractionDay")
     .parquet(path))
    return read_long_table(spark, path)
