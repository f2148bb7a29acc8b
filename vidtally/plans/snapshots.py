"""Snapshot-series jobs: deltas, long tables, calendars, gaps and latest states.

Stored tables:
  channel_evolution (ChannelID, ExtractionDay, views, subscribers, videoNr)
  video_variables   (video_id, ExtractionDay, viewCount, likeCount, commentCount)
  channel_details   (ChannelName, CreatedOn, UploadPlaylist, ChannelID)
  video_statics     (ChannelID, video_id, CreatedOn, title, descr, duration)

Each public function takes DataFrames; the ``*_job`` variants read a folder of
tables.  Window operators are partitioned by entity, so each needs one hash
exchange; per-entity series are bounded by the number of snapshot days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.functions.dates import age_days, age_years
from vidtally.operators.deltas import carried_forward, relative_change, series_window, with_deltas
from vidtally.operators.ordinals import dense_ordinal
from vidtally.operators.reshape import to_long
from vidtally.sources.tables import Tables

CHANNEL_METRICS = ["views", "subscribers", "videoNr"]
VIDEO_METRICS = ["viewCount", "likeCount", "commentCount"]


# ---------------------------------------------------------------- deltas

def channel_deltas(channel_evolution: DataFrame) -> DataFrame:
    """Change of each channel counter since the channel's previous snapshot, with the gap in days."""
    d = with_deltas(channel_evolution, ["ChannelID"], CHANNEL_METRICS)
    return d.select("ChannelID", "ExtractionDay", "views_delta", "subscribers_delta", "videoNr_delta", "DaysDelta")


def channel_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_deltas(Tables(spark, folder).channel_evolution)


CHANNEL_DELTAS_SQL = """
SELECT ChannelID, ExtractionDay,
       views - lag(views) OVER w AS views_delta,
       subscribers - lag(subscribers) OVER w AS subscribers_delta,
       videoNr - lag(videoNr) OVER w AS videoNr_delta,
       CAST(datediff('day', lag(ExtractionDay) OVER w, ExtractionDay) AS INTEGER) AS DaysDelta
FROM channel_evolution
WINDOW w AS (PARTITION BY ChannelID ORDER BY ExtractionDay)
"""


def video_deltas(video_variables: DataFrame) -> DataFrame:
    """Change of each video counter since the video's previous snapshot; first snapshots give no row."""
    d = with_deltas(video_variables, ["video_id"], VIDEO_METRICS, gap_col="days_delta")
    return d.where(F.col("days_delta").isNotNull()).select(
        "video_id", "ExtractionDay", "viewCount_delta", "likeCount_delta", "commentCount_delta", "days_delta"
    )


def video_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    return video_deltas(Tables(spark, folder).video_variables)


VIDEO_DELTAS_SQL = """
SELECT * FROM (
  SELECT video_id, ExtractionDay,
         viewCount - lag(viewCount) OVER w AS viewCount_delta,
         likeCount - lag(likeCount) OVER w AS likeCount_delta,
         commentCount - lag(commentCount) OVER w AS commentCount_delta,
         CAST(datediff('day', lag(ExtractionDay) OVER w, ExtractionDay) AS INTEGER) AS days_delta
  FROM video_variables
  WINDOW w AS (PARTITION BY video_id ORDER BY ExtractionDay)
) WHERE days_delta IS NOT NULL
"""


# ---------------------------------------------------------------- long tables

def channel_over_time(channel_evolution: DataFrame, channel_details: DataFrame) -> DataFrame:
    """Channel long table: Actuals (three counters) and Evolution (their changes, DaysDelta, Age in years).

    One join to the small dimension, one window, one generator.  A channel without
    a dimension row keeps its id, has CreatedOn NULL and no Age rows."""
    dims = channel_details.select("ChannelID", "CreatedOn")
    joined = channel_evolution.join(dims, "ChannelID", "left")
    d = with_deltas(joined, ["ChannelID"], CHANNEL_METRICS).withColumn(
        "Age", age_years(F.col("CreatedOn"), F.col("ExtractionDay"))
    )
    spec = [(m, "Actuals", F.col(m)) for m in CHANNEL_METRICS]
    spec += [(m, "Evolution", F.col(f"{m}_delta")) for m in CHANNEL_METRICS]
    spec += [("DaysDelta", "Evolution", F.col("DaysDelta")), ("Age", "Evolution", F.col("Age"))]
    return to_long(d, ["ExtractionDay", "ChannelID", "CreatedOn"], spec)


def channel_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_over_time(t.channel_evolution, t.channel_details)


CHANNEL_OVER_TIME_SQL = """
WITH b AS (
  SELECT e.ChannelID, e.ExtractionDay, d.CreatedOn, e.views, e.subscribers, e.videoNr,
         e.views - lag(e.views) OVER w AS dv,
         e.subscribers - lag(e.subscribers) OVER w AS ds,
         e.videoNr - lag(e.videoNr) OVER w AS dn,
         datediff('day', lag(e.ExtractionDay) OVER w, e.ExtractionDay) AS dd,
         CAST(datediff('day', d.CreatedOn, e.ExtractionDay) AS DOUBLE) / CAST(365.25 AS DOUBLE) AS age
  FROM channel_evolution e LEFT JOIN channel_details d ON e.ChannelID = d.ChannelID
  WINDOW w AS (PARTITION BY e.ChannelID ORDER BY e.ExtractionDay)
), l AS (
  SELECT ExtractionDay, ChannelID, CreatedOn, 'views' AS Attribute, 'Actuals' AS AnalysisType, views AS v FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'subscribers', 'Actuals', subscribers FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'videoNr', 'Actuals', videoNr FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'views', 'Evolution', dv FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'subscribers', 'Evolution', ds FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'videoNr', 'Evolution', dn FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'DaysDelta', 'Evolution', dd FROM b
  UNION ALL SELECT ExtractionDay, ChannelID, CreatedOn, 'Age', 'Evolution', age FROM b
)
SELECT ExtractionDay, ChannelID, CreatedOn, Attribute, AnalysisType, CAST(v AS DOUBLE) AS "Values"
FROM l WHERE v IS NOT NULL
"""


def video_over_time(video_variables: DataFrame, video_statics: DataFrame) -> DataFrame:
    """Video long table: counters and VideoAge (Actuals) and their changes (Evolution).

    Snapshots pair with every dimension row of their video_id, so an id stored
    under two channels appears under both; unmatched snapshots get ChannelID NULL
    and no VideoAge.  Evolution rows exist only where all four changes exist.
    The series window is partitioned by (ChannelID, video_id); after a sort-merge
    join on video_id the data is already clustered, so no second exchange runs."""
    dims = video_statics.select("video_id", "ChannelID", "CreatedOn")
    joined = video_variables.join(dims, "video_id", "left").withColumn(
        "VideoAge", age_days(F.col("CreatedOn"), F.col("ExtractionDay"))
    )
    metrics = VIDEO_METRICS + ["VideoAge"]
    d = with_deltas(joined, ["ChannelID", "video_id"], metrics, gap_col=None)
    complete = F.lit(True)
    for m in metrics:
        complete = complete & F.col(f"{m}_delta").isNotNull()
    spec = [(m, "Actuals", F.col(m)) for m in metrics]
    spec += [(m, "Evolution", F.when(complete, F.col(f"{m}_delta"))) for m in metrics]
    return to_long(d, ["ChannelID", "ExtractionDay", "video_id"], spec)


def video_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return video_over_time(t.video_variables, t.video_statics)


VIDEO_OVER_TIME_SQL = """
WITH j AS (
  SELECT s.ChannelID, v.video_id, v.ExtractionDay, v.viewCount, v.likeCount, v.commentCount,
         datediff('day', s.CreatedOn, v.ExtractionDay) AS age
  FROM video_variables v LEFT JOIN video_statics s ON v.video_id = s.video_id
), b AS (
  SELECT *, viewCount - lag(viewCount) OVER w AS dv, likeCount - lag(likeCount) OVER w AS dl,
         commentCount - lag(commentCount) OVER w AS dc, age - lag(age) OVER w AS da
  FROM j WINDOW w AS (PARTITION BY ChannelID, video_id ORDER BY ExtractionDay)
), c AS (
  SELECT *, (dv IS NOT NULL AND dl IS NOT NULL AND dc IS NOT NULL AND da IS NOT NULL) AS ok FROM b
), l AS (
  SELECT ChannelID, ExtractionDay, video_id, 'viewCount' AS Attribute, 'Actuals' AS AnalysisType, viewCount AS v FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'likeCount', 'Actuals', likeCount FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'commentCount', 'Actuals', commentCount FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'VideoAge', 'Actuals', age FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'viewCount', 'Evolution', CASE WHEN ok THEN dv END FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'likeCount', 'Evolution', CASE WHEN ok THEN dl END FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'commentCount', 'Evolution', CASE WHEN ok THEN dc END FROM c
  UNION ALL SELECT ChannelID, ExtractionDay, video_id, 'VideoAge', 'Evolution', CASE WHEN ok THEN da END FROM c
)
SELECT ChannelID, ExtractionDay, video_id, Attribute, AnalysisType, CAST(v AS DOUBLE) AS "Values"
FROM l WHERE v IS NOT NULL
"""


def sort_video_snapshots(video_variables: DataFrame, video_statics: DataFrame) -> DataFrame:
    """Every video snapshot with its channel and age, in order of day, creation date, video and channel, ``position`` counting from 1.

    Snapshots pair with every dimension row of their video and stay without one (ChannelID and VideoAge NULL, first of their
    day).  Rows are put in order by range, so the result comes out sorted without a second shuffle and no task holds it whole."""
    dims = video_statics.select("video_id", "ChannelID", "CreatedOn")
    pairs = video_variables.join(dims, "video_id", "left").withColumn("VideoAge", age_days(F.col("CreatedOn"), F.col("ExtractionDay")))
    placed = dense_ordinal(pairs, ["ExtractionDay", "CreatedOn", "video_id", "ChannelID"], "_at")
    return placed.select((F.col("_at") + 1).alias("position"), "ChannelID", "video_id", "ExtractionDay", *VIDEO_METRICS, "VideoAge")


def sort_video_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sort_video_snapshots(t.video_variables, t.video_statics)


SORT_VIDEO_SNAPSHOTS_SQL = """
SELECT row_number() OVER (ORDER BY v.ExtractionDay, s.CreatedOn NULLS FIRST, v.video_id, s.ChannelID NULLS FIRST) AS position,
       s.ChannelID, v.video_id, v.ExtractionDay, v.viewCount, v.likeCount, v.commentCount,
       CAST(datediff('day', s.CreatedOn, v.ExtractionDay) AS INTEGER) AS VideoAge
FROM video_variables v LEFT JOIN video_statics s USING (video_id)
"""


# ---------------------------------------------------------------- calendars

def calendar_days(df: DataFrame, day: str = "ExtractionDay") -> DataFrame:
    """One row holding the sorted array of distinct days (bounded by the calendar, not the data)."""
    return df.agg(F.array_sort(F.collect_set(day)).alias("_days"))


def shared_calendar(channel_evolution: DataFrame) -> DataFrame:
    """Every channel on every day any channel has a snapshot; counters NULL in the holes.

    The calendar is one row (an array of days), attached to each channel and
    exploded, then left-joined back to the snapshots."""
    channels = channel_evolution.select("ChannelID").distinct()
    grid = channels.crossJoin(F.broadcast(calendar_days(channel_evolution))).select(
        "ChannelID", F.explode("_days").alias("ExtractionDay")
    )
    return grid.join(channel_evolution, ["ChannelID", "ExtractionDay"], "left").select(
        "ChannelID", "ExtractionDay", *CHANNEL_METRICS
    )


def shared_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_calendar(Tables(spark, folder).channel_evolution)


SHARED_CALENDAR_SQL = """
SELECT c.ChannelID, d.ExtractionDay, e.views, e.subscribers, e.videoNr
FROM (SELECT DISTINCT ChannelID FROM channel_evolution) c
CROSS JOIN (SELECT DISTINCT ExtractionDay FROM channel_evolution) d
LEFT JOIN channel_evolution e ON e.ChannelID = c.ChannelID AND e.ExtractionDay = d.ExtractionDay
"""


def calendar_change(channel_evolution: DataFrame, feature: str = "views") -> DataFrame:
    """Net and relative change of one counter on the shared calendar.

    NetDiff is NULL in a hole and on the day after it.  PercChange compares the
    values carried forward over holes, so a hole shows 0.0; it is NULL on the
    first day and when the earlier value is 0."""
    if feature not in CHANNEL_METRICS:
        raise ValueError(f"feature must be one of {CHANNEL_METRICS}")
    cal = shared_calendar(channel_evolution).select("ChannelID", "ExtractionDay", F.col(feature).alias("value"))
    w = series_window(["ChannelID"])
    f = carried_forward(F.col("value"), w)
    return (
        cal.withColumn("_f", f)
        .select(
            "ChannelID",
            "ExtractionDay",
            "value",
            (F.col("value") - F.lag("value").over(w)).alias("NetDiff"),
            relative_change(F.col("_f"), F.lag("_f").over(w)).alias("PercChange"),
        )
    )


def calendar_change_job(spark: SparkSession, folder: str, feature: str = "views") -> DataFrame:
    return calendar_change(Tables(spark, folder).channel_evolution, feature)


CALENDAR_CHANGE_SQL = """
WITH cal AS (
  SELECT c.ChannelID, d.ExtractionDay, e.views AS value
  FROM (SELECT DISTINCT ChannelID FROM channel_evolution) c
  CROSS JOIN (SELECT DISTINCT ExtractionDay FROM channel_evolution) d
  LEFT JOIN channel_evolution e ON e.ChannelID = c.ChannelID AND e.ExtractionDay = d.ExtractionDay
), f AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY ChannelID ORDER BY ExtractionDay
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM cal
)
SELECT ChannelID, ExtractionDay, value,
       value - lag(value) OVER w AS NetDiff,
       CASE WHEN lag(cf) OVER w <> 0 THEN CAST(cf AS DOUBLE) / CAST(lag(cf) OVER w AS DOUBLE) - 1 END AS PercChange
FROM f WINDOW w AS (PARTITION BY ChannelID ORDER BY ExtractionDay)
"""


def snapshot_gaps(channel_evolution: DataFrame, video_variables: DataFrame) -> DataFrame:
    """Calendar days strictly inside an entity's span on which it has no snapshot.

    Consecutive snapshots come from one window; the days strictly between them
    are generated with ``sequence`` and kept when they are calendar days (a
    broadcast semi join against the distinct days, one row per day)."""

    def gaps(df: DataFrame, entity: str, key: str) -> DataFrame:
        cal = df.select(F.col("ExtractionDay").alias("_d")).distinct()
        w = series_window([key])
        pairs = df.select(key, "ExtractionDay", F.lag("ExtractionDay").over(w).alias("_prev")).where(
            F.datediff("ExtractionDay", "_prev") > 1
        )
        inner = pairs.select(
            key, F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("ExtractionDay", 1))).alias("_d")
        )
        return inner.join(F.broadcast(cal), "_d", "left_semi").select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), F.col("_d").alias("ExtractionDay")
        )

    return gaps(channel_evolution, "channel", "ChannelID").unionByName(gaps(video_variables, "video", "video_id"))


def snapshot_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return snapshot_gaps(t.channel_evolution, t.video_variables)


SNAPSHOT_GAPS_SQL = """
WITH cc AS (SELECT DISTINCT ExtractionDay AS d FROM channel_evolution),
cs AS (SELECT ChannelID AS id, min(ExtractionDay) AS f, max(ExtractionDay) AS l FROM channel_evolution GROUP BY 1),
vc AS (SELECT DISTINCT ExtractionDay AS d FROM video_variables),
vs AS (SELECT video_id AS id, min(ExtractionDay) AS f, max(ExtractionDay) AS l FROM video_variables GROUP BY 1)
SELECT 'channel' AS entity, cs.id, cc.d AS ExtractionDay FROM cs JOIN cc ON cc.d > cs.f AND cc.d < cs.l
WHERE NOT EXISTS (SELECT 1 FROM channel_evolution e WHERE e.ChannelID = cs.id AND e.ExtractionDay = cc.d)
UNION ALL
SELECT 'video', vs.id, vc.d FROM vs JOIN vc ON vc.d > vs.f AND vc.d < vs.l
WHERE NOT EXISTS (SELECT 1 FROM video_variables v WHERE v.video_id = vs.id AND v.ExtractionDay = vc.d)
"""


def falling_counters(channel_evolution: DataFrame, video_variables: DataFrame) -> DataFrame:
    """Snapshots where a running total is strictly below the entity's previous snapshot."""

    def falls(df: DataFrame, entity: str, key: str, metrics: list[str]) -> DataFrame:
        w = series_window([key])
        prev = df.withColumns({f"_p_{m}": F.lag(m).over(w) for m in metrics})
        rows = F.array(*[
            F.struct(F.lit(m).alias("counter"), F.col(f"_p_{m}").alias("previous"), F.col(m).alias("current"))
            for m in metrics
        ])
        return (
            prev.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "ExtractionDay", F.inline(rows))
            .where(F.col("current") < F.col("previous"))
        )

    return falls(channel_evolution, "channel", "ChannelID", CHANNEL_METRICS).unionByName(
        falls(video_variables, "video", "video_id", VIDEO_METRICS)
    )


def falling_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return falling_counters(t.channel_evolution, t.video_variables)


FALLING_COUNTERS_SQL = """
WITH c AS (
  SELECT ChannelID AS id, ExtractionDay, views, lag(views) OVER w AS pv, subscribers, lag(subscribers) OVER w AS ps,
         videoNr, lag(videoNr) OVER w AS pn
  FROM channel_evolution WINDOW w AS (PARTITION BY ChannelID ORDER BY ExtractionDay)
), v AS (
  SELECT video_id AS id, ExtractionDay, viewCount, lag(viewCount) OVER w AS pv, likeCount, lag(likeCount) OVER w AS pl,
         commentCount, lag(commentCount) OVER w AS pc
  FROM video_variables WINDOW w AS (PARTITION BY video_id ORDER BY ExtractionDay)
)
SELECT 'channel' AS entity, id, ExtractionDay, 'views' AS counter, pv AS previous, views AS current FROM c WHERE views < pv
UNION ALL SELECT 'channel', id, ExtractionDay, 'subscribers', ps, subscribers FROM c WHERE subscribers < ps
UNION ALL SELECT 'channel', id, ExtractionDay, 'videoNr', pn, videoNr FROM c WHERE videoNr < pn
UNION ALL SELECT 'video', id, ExtractionDay, 'viewCount', pv, viewCount FROM v WHERE viewCount < pv
UNION ALL SELECT 'video', id, ExtractionDay, 'likeCount', pl, likeCount FROM v WHERE likeCount < pl
UNION ALL SELECT 'video', id, ExtractionDay, 'commentCount', pc, commentCount FROM v WHERE commentCount < pc
"""


# ---------------------------------------------------------------- latest state and dimension checks

def latest_video_state(video_variables: DataFrame) -> DataFrame:
    """Each video's most recent snapshot, via a max over (day, counters) structs, which
    is combined within each partition before the shuffle."""
    latest = video_variables.groupBy("video_id").agg(
        F.max(F.struct("ExtractionDay", *VIDEO_METRICS)).alias("_s")
    )
    return latest.select("video_id", "_s.ExtractionDay", *[f"_s.{m}" for m in VIDEO_METRICS])


def latest_video_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_video_state(Tables(spark, folder).video_variables)


LATEST_VIDEO_STATE_SQL = """
SELECT video_id, ExtractionDay, viewCount, likeCount, commentCount FROM video_variables
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ExtractionDay DESC) = 1
"""


def engagement_ratios(video_variables: DataFrame) -> DataFrame:
    """Likes and comments per view at each video's latest snapshot; NULL when there are no views."""
    s = latest_video_state(video_variables)
    views = F.col("viewCount")
    return s.select(
        "video_id", "ExtractionDay", "viewCount",
        F.when(views != 0, F.col("likeCount") / views).alias("like_rate"),
        F.when(views != 0, F.col("commentCount") / views).alias("comment_rate"),
    )


def engagement_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_ratios(Tables(spark, folder).video_variables)


ENGAGEMENT_RATIOS_SQL = """
SELECT video_id, ExtractionDay, viewCount,
       CASE WHEN viewCount <> 0 THEN CAST(likeCount AS DOUBLE) / viewCount END AS like_rate,
       CASE WHEN viewCount <> 0 THEN CAST(commentCount AS DOUBLE) / viewCount END AS comment_rate
FROM video_variables
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ExtractionDay DESC) = 1
"""


def orphan_snapshots(channel_evolution: DataFrame, channel_details: DataFrame,
                     video_variables: DataFrame, video_statics: DataFrame) -> DataFrame:
    """Snapshot series with no dimension row.  Series are summarised first (partial
    aggregation), so the anti join sees one row per entity, not per snapshot."""

    def orphans(snap: DataFrame, dims: DataFrame, entity: str, key: str, dim_key: str) -> DataFrame:
        summary = snap.groupBy(key).agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("ExtractionDay").alias("first_day"),
            F.max("ExtractionDay").alias("last_day"),
        )
        return summary.join(dims.select(F.col(dim_key).alias(key)), key, "left_anti").select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), "snapshots", "first_day", "last_day"
        )

    return orphans(channel_evolution, channel_details, "channel", "ChannelID", "ChannelID").unionByName(
        orphans(video_variables, video_statics, "video", "video_id", "video_id")
    )


def orphan_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_snapshots(t.channel_evolution, t.channel_details, t.video_variables, t.video_statics)


ORPHAN_SNAPSHOTS_SQL = """
SELECT 'channel' AS entity, ChannelID AS id, count(*) AS snapshots, min(ExtractionDay) AS first_day,
       max(ExtractionDay) AS last_day
FROM channel_evolution WHERE ChannelID NOT IN (SELECT ChannelID FROM channel_details) GROUP BY ChannelID
UNION ALL
SELECT 'video', video_id, count(*), min(ExtractionDay), max(ExtractionDay)
FROM video_variables WHERE video_id NOT IN (SELECT video_id FROM video_statics) GROUP BY video_id
"""


def video_id_fanout(video_statics: DataFrame, video_variables: DataFrame) -> DataFrame:
    """Video ids stored under two or more channels, with their snapshot counts."""
    multi = (
        video_statics.groupBy("video_id")
        .agg(F.array_sort(F.collect_set("ChannelID")).alias("channels"))
        .where(F.size("channels") >= 2)
    )
    counts = video_variables.groupBy("video_id").agg(F.count(F.lit(1)).alias("snapshots"))
    return multi.join(counts, "video_id", "left").select(
        "video_id", "channels", F.coalesce("snapshots", F.lit(0)).alias("snapshots")
    )


def video_id_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return video_id_fanout(t.video_statics, t.video_variables)


VIDEO_ID_FANOUT_SQL = """
SELECT m.video_id, m.channels, coalesce(c.n, 0) AS snapshots
FROM (SELECT video_id, list_sort(list(DISTINCT ChannelID)) AS channels FROM video_statics
      GROUP BY video_id HAVING count(DISTINCT ChannelID) >= 2) m
LEFT JOIN (SELECT video_id, count(*) AS n FROM video_variables GROUP BY video_id) c ON c.video_id = m.video_id
"""


def channel_video_rollup(channel_evolution: DataFrame, video_variables: DataFrame,
                         video_statics: DataFrame) -> DataFrame:
    """Channel views next to the sum of its tracked videos' views on the same day."""
    per_day = (
        video_variables.select("video_id", "ExtractionDay", "viewCount")
        .join(video_statics.select("video_id", "ChannelID"), "video_id")
        .groupBy("ChannelID", "ExtractionDay")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("viewCount").alias("video_views"))
    )
    return (
        channel_evolution.select("ChannelID", "ExtractionDay", "views")
        .join(per_day, ["ChannelID", "ExtractionDay"], "left")
        .select(
            "ChannelID", "ExtractionDay", "views",
            F.coalesce("videos", F.lit(0)).alias("videos"),
            F.coalesce("video_views", F.lit(0)).cast("long").alias("video_views"),
        )
        .withColumn("coverage", F.when(F.col("views") != 0, F.col("video_views") / F.col("views")))
    )


def channel_video_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_video_rollup(t.channel_evolution, t.video_variables, t.video_statics)


CHANNEL_VIDEO_ROLLUP_SQL = """
SELECT e.ChannelID, e.ExtractionDay, e.views, coalesce(p.videos, 0) AS videos,
       CAST(coalesce(p.video_views, 0) AS BIGINT) AS video_views,
       CASE WHEN e.views <> 0 THEN CAST(coalesce(p.video_views, 0) AS DOUBLE) / e.views END AS coverage
FROM channel_evolution e
LEFT JOIN (SELECT s.ChannelID, v.ExtractionDay, count(*) AS videos, sum(v.viewCount) AS video_views
           FROM video_variables v JOIN video_statics s ON s.video_id = v.video_id
           GROUP BY 1, 2) p
  ON p.ChannelID = e.ChannelID AND p.ExtractionDay = e.ExtractionDay
"""
