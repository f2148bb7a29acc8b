"""How videos do against what is usual: others of their age, other words in titles, and the same video before a new title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.functions import text as tx
from vidtally.functions.dates import age_days, file_day
from vidtally.functions.numbers import drop_counter
from vidtally.operators.medians import group_medians, in_value_order, middle, values_at
from vidtally.plans.drops import FILE_DAY_SQL, TITLE_CHANGES_SQL
from vidtally.plans.snapshots import latest_video_state
from vidtally.sources.tables import Tables


def video_age_benchmark(video_variables: DataFrame, video_statics: DataFrame) -> DataFrame:
    """Each snapshot's views against those that the channel's other videos had at the same age in days.

    ``peers`` is the number of the others, ``peer_median`` the median of their views (NULL without any), and ``rank`` one more
    than the number of others with more views.  The others' median follows from the group's order: below the video's own
    place nothing changes, from there on everything moves down by one; so no group is joined to itself."""
    group = ["ChannelID", "VideoAge"]
    pairs = (video_variables.select("video_id", "ExtractionDay", "viewCount")
             .join(video_statics.select("video_id", "ChannelID", "CreatedOn"), "video_id")
             .withColumn("VideoAge", age_days(F.col("CreatedOn"), F.col("ExtractionDay"))).drop("CreatedOn"))
    rows, groups = in_value_order(pairs, group, "viewCount")
    peers = F.col("_n") - 1
    low, high = (F.col("_start") + F.floor((peers - k) / 2) for k in (1, 0))
    places = F.filter(F.array(low, low + 1, high, high + 1), lambda p: (p >= F.col("_start")) & (p < F.col("_start") + F.col("_n")))
    groups = values_at(rows, groups, group, "viewCount", places)
    # The last place of each view count tells how many videos have more.
    ties = rows.groupBy(*group, "viewCount").agg(F.max("_at").alias("_last"))

    def without_own(place):
        return place + (place >= F.col("_at")).cast("long")

    return rows.join(groups, group).join(ties, [*group, "viewCount"]).select(
        "ChannelID", "video_id", "ExtractionDay", "VideoAge", "viewCount", peers.alias("peers"),
        F.when(peers > 0, middle(F.col("_values"), without_own(low), without_own(high))).alias("peer_median"),
        (F.col("_start") + F.col("_n") - F.col("_last")).alias("rank"))


def video_age_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return video_age_benchmark(t.video_variables, t.video_statics)


VIDEO_AGE_BENCHMARK_SQL = """
WITH p AS (
  SELECT s.ChannelID, v.video_id, v.ExtractionDay, CAST(datediff('day', s.CreatedOn, v.ExtractionDay) AS INTEGER) AS VideoAge, v.viewCount
  FROM video_variables v JOIN video_statics s USING (video_id)
)
SELECT a.ChannelID, a.video_id, a.ExtractionDay, a.VideoAge, a.viewCount, count(b.video_id) AS peers,
       CAST(median(b.viewCount) AS DOUBLE) AS peer_median, 1 + count(*) FILTER (WHERE b.viewCount > a.viewCount) AS rank
FROM p a LEFT JOIN p b ON b.ChannelID = a.ChannelID AND b.VideoAge = a.VideoAge AND b.video_id <> a.video_id
GROUP BY ALL
"""


def title_word_performance(video_statics: DataFrame, video_variables: DataFrame) -> DataFrame:
    """Per title word, the number of videos with it and the median of their scores.

    A video's score is its latest view count over the median of its channel's; channels whose median is 0 are left out."""
    latest = latest_video_state(video_variables).select("video_id", "viewCount")
    scored = video_statics.select("ChannelID", "video_id", "title").join(latest, "video_id")
    usual = group_medians(scored, ["ChannelID"], "viewCount").where("median != 0").select("ChannelID", "median")
    words = scored.join(usual, "ChannelID").select(
        F.explode(F.array_distinct(tx.terms(F.col("title")))).alias("term"), (F.col("viewCount") / F.col("median")).alias("score"))
    return group_medians(words, ["term"], "score").select("term", F.col("n").alias("videos"), F.col("median").alias("score"))


def title_word_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return title_word_performance(t.video_statics, t.video_variables)


TITLE_WORD_PERFORMANCE_SQL = r"""
WITH l AS (SELECT video_id, arg_max(viewCount, ExtractionDay) AS n FROM video_variables GROUP BY 1),
v AS (SELECT s.ChannelID, s.title, l.n FROM video_statics s JOIN l USING (video_id)),
m AS (SELECT ChannelID, CAST(median(n) AS DOUBLE) AS usual FROM v GROUP BY 1),
w AS (SELECT unnest(list_distinct(regexp_extract_all(lower(v.title), '[\p{L}\p{N}_]{2,}'))) AS term, v.n / m.usual AS score
      FROM v JOIN m USING (ChannelID) WHERE m.usual <> 0)
SELECT term, count(*) AS videos, median(score) AS score FROM w GROUP BY 1
"""


def title_change_effect(drop_videos: DataFrame, n: int = 7) -> DataFrame:
    """Views gained per day over the ``n`` days before and from each change of a video's title.

    A video's title and count on a day are those of its first drop row.  Days without a readable count are passed over;
    with fewer than two days that have one, ``before`` or ``after`` is NULL."""
    days = drop_videos.groupBy("video_id", "ExtractionDay").agg(
        F.min(F.struct(file_day(F.col("drop_file")).alias("_fd"), "drop_file", "sheet_row", "title", "viewCount")).alias("_f"))
    series = Window.partitionBy("video_id").orderBy("ExtractionDay")
    by_days = Window.partitionBy("video_id").orderBy(F.unix_date("ExtractionDay"))
    count = drop_counter(F.col("_f.viewCount"))
    reading = F.when(count.isNotNull(), F.struct(F.unix_date("ExtractionDay").alias("day"), count.alias("views")))

    def gain(low: int, high: int):
        span = by_days.rangeBetween(low, high)
        first, last = F.first("_reading", ignorenulls=True).over(span), F.last("_reading", ignorenulls=True).over(span)
        between = last["day"] - first["day"]
        return F.when(between > 0, (last["views"] - first["views"]) / between)

    told = days.withColumn("_reading", reading).select(
        "video_id", "ExtractionDay", F.lag("_f.title").over(series).alias("old_title"), F.col("_f.title").alias("new_title"),
        F.lag("ExtractionDay").over(series).isNotNull().alias("_later"), gain(-n, -1).alias("before"), gain(0, n - 1).alias("after"))
    return told.where(F.col("_later") & ~F.col("new_title").eqNullSafe(F.col("old_title"))).drop("_later")


def title_change_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_change_effect(Tables(spark, folder).drop_videos)


TITLE_CHANGE_EFFECT_SQL = f"""
WITH f AS (
  SELECT video_id, ExtractionDay AS d, CASE WHEN regexp_matches(viewCount, '^[0-9]+(\\.0)?$') THEN TRY_CAST(regexp_replace(viewCount, '\\.0$', '') AS BIGINT) END AS n
  FROM drop_videos QUALIFY row_number() OVER (PARTITION BY video_id, ExtractionDay ORDER BY {FILE_DAY_SQL}, drop_file, sheet_row) = 1
), c AS ({TITLE_CHANGES_SQL}),
g AS (
  SELECT c.video_id, c.ExtractionDay, f.d >= c.ExtractionDay AS later, (arg_max(n, d) - arg_min(n, d)) / nullif(datediff('day', min(d), max(d)), 0) AS gain
  FROM c JOIN f ON f.video_id = c.video_id AND f.d BETWEEN c.ExtractionDay - 7 AND c.ExtractionDay + 6
  WHERE f.n IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.*, b.gain AS before, a.gain AS after FROM c
LEFT JOIN g b ON b.video_id = c.video_id AND b.ExtractionDay = c.ExtractionDay AND NOT b.later
LEFT JOIN g a ON a.video_id = c.video_id AND a.ExtractionDay = c.ExtractionDay AND a.later
"""
