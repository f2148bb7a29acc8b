"""The weekly report per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.sources.tables import Tables


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def weekly_last(snapshots: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per ``key`` and week with a snapshot, the last one's ``day`` and ``values``, and as ``prev_*`` those of the last one before the week.

    The last snapshot before a week is the last one of the latest earlier week that has any, so the look-back needs no join."""
    last = snapshots.groupBy(key, week_start(F.col("ExtractionDay")).alias("week_start")).agg(
        F.max(F.struct(F.col("ExtractionDay").alias("day"), *values)).alias("_s"))
    before = F.lag("_s").over(Window.partitionBy(key).orderBy("week_start"))
    return last.withColumn("_p", before).select(key, "week_start", "_s.*", *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in ["day", *values]])


def channel_weekly_report(channel_details: DataFrame, channel_evolution: DataFrame, video_statics: DataFrame,
                          video_variables: DataFrame) -> DataFrame:
    """One row per channel and week (Monday to Sunday) with a snapshot: totals, gains, uploads, and the video that gained most views.

    Gains compare with the last snapshot before the week, ``days`` earlier.  A video without one counts with all its views
    in the week of its creation and otherwise does not compete; of equal gains the smaller video_id leads."""
    totals = weekly_last(channel_evolution, "ChannelID", ["subscribers", "views"])
    uploads = video_statics.groupBy("ChannelID", week_start(F.col("CreatedOn")).alias("week_start")).agg(F.count(F.lit(1)).alias("uploads"))
    videos = weekly_last(video_variables, "video_id", ["viewCount"]).join(video_statics.select("ChannelID", "video_id", "CreatedOn"), "video_id")
    created = F.when(week_start(F.col("CreatedOn")) == F.col("week_start"), F.col("viewCount"))
    gain = F.when(F.col("prev_day").isNull(), created).otherwise(F.col("viewCount") - F.col("prev_viewCount"))
    # The smallest of (loss, id) is the largest gain with the smallest id; it is combined within each task before the shuffle.
    leaders = videos.withColumn("_gain", gain).where(F.col("_gain").isNotNull()).groupBy("ChannelID", "week_start").agg(
        F.min(F.struct((-F.col("_gain")).alias("loss"), "video_id")).alias("_best"))
    names = channel_details.select("ChannelID", "ChannelName")
    return (totals.join(uploads, ["ChannelID", "week_start"], "left").join(leaders, ["ChannelID", "week_start"], "left").join(names, "ChannelID", "left")
            .select("ChannelID", "week_start", "ChannelName", "subscribers", "views",
                    (F.col("subscribers") - F.col("prev_subscribers")).alias("subscribers_gain"), (F.col("views") - F.col("prev_views")).alias("views_gain"),
                    F.datediff("day", "prev_day").alias("days"), F.coalesce("uploads", F.lit(0).cast("long")).alias("uploads"),
                    F.col("_best.video_id").alias("top_video")))


def channel_weekly_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_weekly_report(t.channel_details, t.channel_evolution, t.video_statics, t.video_variables)


CHANNEL_WEEKLY_REPORT_SQL = """
WITH w AS (
  SELECT ChannelID, CAST(date_trunc('week', ExtractionDay) AS DATE) AS wk, max(ExtractionDay) AS d FROM channel_evolution GROUP BY 1, 2
), c AS (
  SELECT w.ChannelID, w.wk, w.d, e.subscribers, e.views, b.ExtractionDay AS bd, b.subscribers AS bs, b.views AS bv
  FROM w JOIN channel_evolution e ON e.ChannelID = w.ChannelID AND e.ExtractionDay = w.d
  ASOF LEFT JOIN channel_evolution b ON b.ChannelID = w.ChannelID AND b.ExtractionDay < w.wk
), vw AS (
  SELECT video_id, CAST(date_trunc('week', ExtractionDay) AS DATE) AS wk, arg_max(viewCount, ExtractionDay) AS n FROM video_variables GROUP BY 1, 2
), vg AS (
  SELECT vw.video_id, vw.wk, vw.n, b.viewCount AS bn FROM vw ASOF LEFT JOIN video_variables b ON b.video_id = vw.video_id AND b.ExtractionDay < vw.wk
), g AS (
  SELECT s.ChannelID, vg.wk, vg.video_id, CASE WHEN bn IS NOT NULL THEN n - bn WHEN date_trunc('week', s.CreatedOn) = vg.wk THEN n END AS gain
  FROM vg JOIN video_statics s USING (video_id)
), t AS (
  SELECT ChannelID, wk, video_id FROM g WHERE gain IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ChannelID, wk ORDER BY gain DESC, video_id) = 1
)
SELECT c.ChannelID, c.wk AS week_start, d.ChannelName, c.subscribers, c.views, c.subscribers - bs AS subscribers_gain, c.views - bv AS views_gain,
       CAST(datediff('day', bd, c.d) AS INTEGER) AS days,
       (SELECT count(*) FROM video_statics s WHERE s.ChannelID = c.ChannelID AND date_trunc('week', s.CreatedOn) = c.wk) AS uploads, t.video_id AS top_video
FROM c LEFT JOIN channel_details d ON d.ChannelID = c.ChannelID LEFT JOIN t ON t.ChannelID = c.ChannelID AND t.wk = c.wk
"""
