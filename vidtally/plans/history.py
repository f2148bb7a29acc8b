"""What videos said over time: versions of their texts, and the web sites that their descriptions promote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.functions.dates import file_day
from vidtally.plans.drops import FILE_DAY_SQL
from vidtally.plans.ingest import FLATTEN_VIDEO_PULLS_SQL, flatten_video_pulls
from vidtally.sources.tables import Tables

# A link starts a word; its site is what follows the scheme, or starts with "www.".
LINK_SITE = r"(?i)(?<![\p{L}\p{N}./-])(?:https?://|(?=www\.))([\p{L}\p{N}.-]+)"


def video_history(drop_videos: DataFrame, video_pulls: DataFrame) -> DataFrame:
    """One row per version of a video's title, description and length, with the days on which it was valid and observed.

    A day's texts are those of its first drop row, or of the raw response where no drop has the video.  A return to earlier
    texts is a version of its own; a missing description equals an empty one."""
    texts = ["title", F.coalesce("descr", F.lit("")).alias("descr"), "duration"]
    dropped = drop_videos.select("video_id", "ExtractionDay", F.struct(
        F.lit(0).alias("source"), file_day(F.col("drop_file")).alias("file_day"), "drop_file", "sheet_row", *texts).alias("_row"))
    pulled = flatten_video_pulls(video_pulls).select("video_id", "ExtractionDay", F.struct(
        F.lit(1).alias("source"), F.lit(None).cast("date").alias("file_day"), F.lit(None).cast("string").alias("drop_file"),
        F.lit(None).cast("int").alias("sheet_row"), *texts).alias("_row"))
    # Texts are dealt out once, by video, which serves all steps below.  Sorted first, a video's texts lie together and compress well.
    rows = dropped.union(pulled).sortWithinPartitions("video_id", "ExtractionDay").repartition("video_id")
    days = rows.groupBy("video_id", "ExtractionDay").agg(F.min_by("_row", "_row").alias("_row")).select(
        "video_id", "ExtractionDay", F.struct("_row.title", "_row.descr", "_row.duration").alias("_now"))
    series = Window.partitionBy("video_id").orderBy("ExtractionDay")
    numbered = days.select("*", F.lag("_now").over(series).alias("_before"), F.row_number().over(series).alias("_at"),
                           F.count(F.lit(1)).over(Window.partitionBy("video_id")).alias("_all"))
    starts = numbered.where((F.col("_at") == 1) | ~F.col("_now").eqNullSafe(F.col("_before")))
    following = F.coalesce(F.lead("_at").over(series), F.col("_all") + 1)
    return starts.select("video_id", F.row_number().over(series).alias("version"), F.col("ExtractionDay").alias("valid_from"),
                         F.date_sub(F.lead("ExtractionDay").over(series), 1).alias("valid_to"), "_now.*", (following - F.col("_at")).alias("days"))


def video_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return video_history(t.drop_videos, t.video_pulls)


VIDEO_HISTORY_SQL = f"""
WITH d AS (
  SELECT video_id, ExtractionDay AS d, title, coalesce(descr, '') AS descr, duration FROM drop_videos
  QUALIFY row_number() OVER (PARTITION BY video_id, ExtractionDay ORDER BY {FILE_DAY_SQL}, drop_file, sheet_row) = 1
), o AS (
  SELECT * FROM d UNION ALL
  SELECT video_id, ExtractionDay, title, descr, duration FROM ({FLATTEN_VIDEO_PULLS_SQL}) p
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.video_id = p.video_id AND d.d = p.ExtractionDay)
), c AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w OR descr <> lag(descr) OVER w OR duration IS DISTINCT FROM lag(duration) OVER w
                 THEN 1 ELSE 0 END AS fresh
  FROM o WINDOW w AS (PARTITION BY video_id ORDER BY d)
), v AS (SELECT *, CAST(sum(fresh) OVER (PARTITION BY video_id ORDER BY d) AS INTEGER) AS version FROM c),
g AS (SELECT video_id, version, min(d) AS valid_from, any_value(title) AS title, any_value(descr) AS descr, any_value(duration) AS duration, count(*) AS days FROM v GROUP BY 1, 2)
SELECT video_id, version, valid_from, CAST(lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) - 1 AS DATE) AS valid_to, title, descr, duration, days FROM g
"""


def promoted_sites(drop_videos: DataFrame) -> DataFrame:
    """Web sites linked in a channel's video descriptions: distinct videos, and the first and last day with such a link.

    Sites are lower-cased, without a leading ``www.`` and trailing dots.  Days are first combined per video, so repeated
    rows and files change nothing and no distinct count has to be held."""
    sites = F.transform(F.regexp_extract_all("descr", F.lit(LINK_SITE), 1), lambda s: F.regexp_replace(F.regexp_replace(F.lower(s), r"^www\.", ""), r"\.+$", ""))
    linked = drop_videos.select("ChannelID", "video_id", "ExtractionDay", F.explode(F.array_distinct(sites)).alias("site")).where("site != ''")
    per_video = linked.groupBy("ChannelID", "site", "video_id").agg(F.min("ExtractionDay").alias("_first"), F.max("ExtractionDay").alias("_last"))
    return per_video.groupBy("ChannelID", "site").agg(F.count(F.lit(1)).alias("videos"), F.min("_first").alias("first_day"), F.max("_last").alias("last_day"))


def promoted_sites_job(spark: SparkSession, folder: str) -> DataFrame:
    return promoted_sites(Tables(spark, folder).drop_videos)


PROMOTED_SITES_SQL = r"""
WITH l AS (
  SELECT ChannelID, video_id, ExtractionDay,
         unnest(regexp_extract_all(descr, '(?i)(?:^|[^\p{L}\p{N}./-])((?:https?://|www\.)[\p{L}\p{N}.-]*)', 1)) AS link
  FROM drop_videos
), s AS (
  SELECT *, rtrim(regexp_replace(regexp_replace(lower(link), '^https?://', ''), '^www\.', ''), '.') AS site FROM l
)
SELECT ChannelID, site, count(DISTINCT video_id) AS videos, min(ExtractionDay) AS first_day, max(ExtractionDay) AS last_day
FROM s WHERE site <> '' GROUP BY 1, 2
"""
