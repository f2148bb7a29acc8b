"""Dashboard queries: channel series and profiles, video engagement, word clouds, day lists, leaders.

Each question is one lazy plan over the stored tables.  Parameters that the
dashboard gets from its dropdowns (day, channel selection, metric) are
arguments; a day left as None means the newest snapshot day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.functions import text as tx
from vidtally.functions.dates import age_days
from vidtally.operators.reshape import to_wide
from vidtally.operators.selection import channel_selection
from vidtally.operators.topk import top_k, top_k_per_group
from vidtally.operators.words import cloud_word_counts, default_stop_words, with_weight
from vidtally.plans.snapshots import CHANNEL_METRICS, CHANNEL_OVER_TIME_SQL, VIDEO_METRICS, channel_over_time
from vidtally.sources.tables import Tables


def newest_day(df: DataFrame, day: str = "ExtractionDay") -> dt.date | None:
    """The newest day of a table (one scalar brought to the driver, so later day filters are
    literals that reach the Parquet scan)."""
    return df.agg(F.max(day)).first()[0]


def _names(channel_details: DataFrame) -> DataFrame:
    return channel_details.select("ChannelID", "ChannelName")


# ---------------------------------------------------------------- channel charts

def channel_series(channel_evolution: DataFrame, channel_details: DataFrame, analysis: str = "Evolution",
                   metric: str = "subscribers", channels: Sequence[str] | None = None) -> DataFrame:
    """One metric and analysis type over time for the selected channel names, with age in days."""
    cot = channel_over_time(channel_evolution, channel_details).where(
        (F.col("AnalysisType") == analysis) & (F.col("Attribute") == metric)
    )
    named = cot.join(_names(channel_details), "ChannelID").where(channel_selection(F.col("ChannelName"), channels))
    return named.select(
        "ChannelID", "ChannelName", "ExtractionDay",
        age_days(F.col("CreatedOn"), F.col("ExtractionDay")).alias("AgeDays"), "Values",
    )


def channel_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default view: how many subscribers each channel gained between snapshots."""
    t = Tables(spark, folder)
    return channel_series(t.channel_evolution, t.channel_details)


CHANNEL_SERIES_SQL = f"""
WITH cot AS ({CHANNEL_OVER_TIME_SQL})
SELECT c.ChannelID, d.ChannelName, c.ExtractionDay,
       CAST(datediff('day', c.CreatedOn, c.ExtractionDay) AS INTEGER) AS AgeDays, c."Values"
FROM cot c JOIN channel_details d ON d.ChannelID = c.ChannelID
WHERE c.AnalysisType = 'Evolution' AND c.Attribute = 'subscribers' AND d.ChannelName IS NOT NULL
"""


def channel_daily_profile(channel_evolution: DataFrame, channel_details: DataFrame,
                          channels: Sequence[str] | None = None) -> DataFrame:
    """Mean views, subscribers and video count per selected channel name and day, with axis bounds."""
    named = channel_evolution.join(_names(channel_details), "ChannelID").where(
        channel_selection(F.col("ChannelName"), channels)
    )
    prof = named.groupBy("ExtractionDay", "ChannelName").agg(*[F.avg(m).alias(m) for m in CHANNEL_METRICS])
    bounds = prof.agg(
        (F.max("views") + F.lit(5_000_000.0)).alias("views_axis_max"),
        (F.max("subscribers") + F.lit(50_000.0)).alias("subscribers_axis_max"),
    )
    return prof.crossJoin(F.broadcast(bounds)).select(
        F.date_format("ExtractionDay", "yyyy-MM-dd").alias("status_at"), "ChannelName", *CHANNEL_METRICS,
        "views_axis_max", "subscribers_axis_max",
    )


def channel_daily_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_daily_profile(t.channel_evolution, t.channel_details)


CHANNEL_DAILY_PROFILE_SQL = """
WITH p AS (
  SELECT e.ExtractionDay, d.ChannelName, avg(e.views) AS views, avg(e.subscribers) AS subscribers,
         avg(e.videoNr) AS videoNr
  FROM channel_evolution e JOIN channel_details d ON d.ChannelID = e.ChannelID
  WHERE d.ChannelName IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(ExtractionDay, '%Y-%m-%d') AS status_at, ChannelName, views, subscribers, videoNr,
       (SELECT max(views) FROM p) + 5000000.0 AS views_axis_max,
       (SELECT max(subscribers) FROM p) + 50000.0 AS subscribers_axis_max
FROM p
"""


# ---------------------------------------------------------------- video bubble and word clouds

def shown_videos(video_variables: DataFrame, video_statics: DataFrame, channel_details: DataFrame,
                 day: dt.date, channels: Sequence[str] | None = None) -> DataFrame:
    """One day's snapshots of the selected channels' videos, with names and texts; videos that lack any of them are left out."""
    snaps = video_variables.where(F.col("ExtractionDay") == F.lit(day))
    return (
        snaps.join(video_statics.select("video_id", "ChannelID", "title", "descr", "CreatedOn"), "video_id")
        .join(_names(channel_details), "ChannelID")
        .where(
            F.col("ChannelName").isNotNull() & F.col("title").isNotNull() & F.col("descr").isNotNull()
            & F.col("CreatedOn").isNotNull() & channel_selection(F.col("ChannelName"), channels)
        )
    )


def video_engagement(video_variables: DataFrame, video_statics: DataFrame, channel_details: DataFrame,
                     day: dt.date | None = None, channels: Sequence[str] | None = None) -> DataFrame:
    """Mean views, likes, comments and age per (channel name, title, descr, creation date) on one day.

    Grouping by the texts rather than the id is deliberate: look-alike uploads
    are shown as one bubble.  ``titles_shown`` counts distinct titles in the result."""
    day = day or newest_day(video_variables)
    pairs = shown_videos(video_variables, video_statics, channel_details, day, channels)
    keys = ["ChannelName", "title", "descr", "CreatedOn"]
    grouped = pairs.groupBy(*keys).agg(
        *[F.avg(m).alias(m) for m in VIDEO_METRICS],
        F.avg(age_days(F.col("CreatedOn"), F.lit(day))).alias("VideoAge"),
    )
    shown = grouped.agg(F.count_distinct("title").alias("titles_shown"))
    return grouped.crossJoin(F.broadcast(shown))


def video_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return video_engagement(t.video_variables, t.video_statics, t.channel_details)


VIDEO_ENGAGEMENT_SQL = """
WITH g AS (
  SELECT d.ChannelName, s.title, s.descr, s.CreatedOn, avg(v.viewCount) AS viewCount, avg(v.likeCount) AS likeCount,
         avg(v.commentCount) AS commentCount, avg(datediff('day', s.CreatedOn, v.ExtractionDay)) AS VideoAge
  FROM video_variables v JOIN video_statics s ON s.video_id = v.video_id
  JOIN channel_details d ON d.ChannelID = s.ChannelID
  WHERE v.ExtractionDay = (SELECT max(ExtractionDay) FROM video_variables)
    AND d.ChannelName IS NOT NULL AND s.title IS NOT NULL AND s.descr IS NOT NULL AND s.CreatedOn IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT *, (SELECT count(DISTINCT title) FROM g) AS titles_shown FROM g
"""


def top_words(texts: DataFrame, text_col: str, limit: int = 200, token_stops: Sequence[str] | None = None,
              word_stops: Sequence[str] | None = None) -> DataFrame:
    """Word-cloud counts of the distinct texts, top ``limit`` by count then word, with rank."""
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    counts = with_weight(cloud_word_counts(distinct, text_col, token_stops, word_stops))
    return top_k(counts, [F.desc("count"), F.asc("word")], limit).select("word", "count", "weight", "rank")


def top_title_words(video_variables, video_statics, channel_details, day=None, channels=None,
                    token_stops=None, word_stops=None) -> DataFrame:
    """The 200 most frequent title words of one day's dashboard selection."""
    rows = shown_videos(video_variables, video_statics, channel_details, day or newest_day(video_variables), channels)
    return top_words(rows, "title", 200, token_stops, word_stops)


def top_descr_words(video_variables, video_statics, channel_details, day=None, channels=None,
                    token_stops=None, word_stops=None) -> DataFrame:
    """The 200 most frequent description words of one day's dashboard selection."""
    rows = shown_videos(video_variables, video_statics, channel_details, day or newest_day(video_variables), channels)
    return top_words(rows, "descr", 200, token_stops, word_stops)


def top_title_words_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_title_words(t.video_variables, t.video_statics, t.channel_details)


def top_descr_words_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_descr_words(t.video_variables, t.video_statics, t.channel_details)


def word_frequencies(video_statics: DataFrame, token_stops=None, word_stops=None) -> DataFrame:
    """Word-cloud counts over every distinct stored title, without the top-200 cut."""
    titles = video_statics.select("title").where(F.col("title").isNotNull()).distinct()
    return with_weight(cloud_word_counts(titles, "title", token_stops, word_stops)).select("word", "count", "weight")


def word_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_frequencies(Tables(spark, folder).video_statics)


# Word-cloud counting in DuckDB: {texts} yields column t; {token_stops} and {word_stops}
# are SQL lists of the two stop lists.
CLOUD_WORDS_SQL = r"""
WITH texts AS (SELECT DISTINCT t FROM ({texts}) WHERE t IS NOT NULL),
toks AS (
  SELECT unnest(regexp_split_to_array(replace(lower(t), 'link', 'url'),
         '[\x{{09}}-\x{{0D}}\x{{1C}}-\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+')) AS tok
  FROM texts
),
w0 AS (
  SELECT unnest(regexp_extract_all(tok, '[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}_'']*')) AS w
  FROM toks WHERE tok <> '' AND NOT list_contains({token_stops}, tok)
),
w1 AS (SELECT regexp_replace(w, '''s$', '') AS w FROM w0),
c AS (
  SELECT w, count(*) AS n FROM w1
  WHERE w <> '' AND NOT regexp_matches(w, '^\p{{Nd}}+$') AND NOT list_contains({word_stops}, w)
  GROUP BY w
),
m AS (
  SELECT CASE WHEN w LIKE '%s' AND w NOT LIKE '%ss'
                   AND substr(w, 1, length(w) - 1) IN (SELECT w FROM c)
              THEN substr(w, 1, length(w) - 1) ELSE w END AS word, n
  FROM c
),
f AS (SELECT word, CAST(sum(n) AS BIGINT) AS count FROM m GROUP BY word)
SELECT word, count, CAST(count AS DOUBLE) / (SELECT max(count) FROM f) AS weight FROM f
"""

ENGAGEMENT_TEXTS_SQL = """
SELECT DISTINCT s.{col} AS t
FROM video_variables v JOIN video_statics s ON s.video_id = v.video_id
JOIN channel_details d ON d.ChannelID = s.ChannelID
WHERE v.ExtractionDay = (SELECT max(ExtractionDay) FROM video_variables)
  AND d.ChannelName IS NOT NULL AND s.title IS NOT NULL AND s.descr IS NOT NULL AND s.CreatedOn IS NOT NULL
"""

TOP_WORDS_SQL = """
SELECT word, count, weight, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({cloud}) ORDER BY count DESC, word LIMIT 200
"""


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def cloud_words_sql(texts_sql: str) -> str:
    """The DuckDB word-cloud count over ``texts_sql`` with the default stop lists filled in."""
    return CLOUD_WORDS_SQL.format(
        texts=texts_sql,
        token_stops=_sql_list(default_stop_words("spanish")),
        word_stops=_sql_list(default_stop_words("english")),
    )


def word_frequencies_sql() -> str:
    return cloud_words_sql("SELECT title AS t FROM video_statics")


def top_title_words_sql() -> str:
    return TOP_WORDS_SQL.format(cloud=cloud_words_sql(ENGAGEMENT_TEXTS_SQL.format(col="title")))


def top_descr_words_sql() -> str:
    return TOP_WORDS_SQL.format(cloud=cloud_words_sql(ENGAGEMENT_TEXTS_SQL.format(col="descr")))


def title_term_counts(video_statics: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased term in each stored title.

    Counting happens inside the row (distinct terms, then the size of each
    term's matches), so the job needs no shuffle at all."""
    with_terms = video_statics.select("ChannelID", "video_id", tx.terms(F.col("title")).alias("_t"))
    counted = F.transform(
        F.array_distinct("_t"),
        lambda term: F.struct(term.alias("term"), F.size(F.filter("_t", lambda x: x == term)).cast("long").alias("count")),
    )
    return with_terms.select("ChannelID", "video_id", F.inline(counted))


def title_term_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_term_counts(Tables(spark, folder).video_statics)


TITLE_TERM_COUNTS_SQL = r"""
SELECT ChannelID, video_id, term, count(*) AS count FROM (
  SELECT ChannelID, video_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS term
  FROM video_statics
) GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- day list, leaders, top videos

def extraction_days(channel_evolution: DataFrame, video_variables: DataFrame) -> DataFrame:
    """Distinct snapshot days, newest first, the newest marked as default.  The window runs
    over the distinct days only (one row per calendar day)."""
    days = (
        channel_evolution.select(F.col("ExtractionDay").alias("day"))
        .union(video_variables.select(F.col("ExtractionDay").alias("day")))
        .distinct()
    )
    ranked = days.withColumn("position", F.row_number().over(Window.orderBy(F.desc("day"))))
    return ranked.withColumn("is_default", F.col("position") == 1)


def extraction_days_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extraction_days(t.channel_evolution, t.video_variables)


EXTRACTION_DAYS_SQL = """
SELECT day, CAST(row_number() OVER (ORDER BY day DESC) AS INTEGER) AS position,
       row_number() OVER (ORDER BY day DESC) = 1 AS is_default
FROM (SELECT ExtractionDay AS day FROM channel_evolution UNION SELECT ExtractionDay FROM video_variables)
"""


def top_videos_by_views(video_variables: DataFrame, video_statics: DataFrame, day: dt.date | None = None,
                        k: int = 10) -> DataFrame:
    """Per channel, the k most viewed videos on one day (ties by video_id).  A hot channel is
    cut down in salted buckets before the per-channel ranking."""
    day = day or newest_day(video_variables)
    pairs = video_variables.where(F.col("ExtractionDay") == F.lit(day)).select("video_id", "viewCount").join(
        video_statics.select("video_id", "ChannelID", "title"), "video_id"
    )
    ranked = top_k_per_group(pairs, ["ChannelID"], [F.desc("viewCount"), F.asc("video_id")], k, ["video_id"])
    return ranked.select("ChannelID", F.col("rank").cast("int").alias("rank"), "video_id", "title", "viewCount")


def top_videos_by_views_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_videos_by_views(t.video_variables, t.video_statics)


TOP_VIDEOS_BY_VIEWS_SQL = """
SELECT * FROM (
  SELECT s.ChannelID, CAST(row_number() OVER (PARTITION BY s.ChannelID ORDER BY v.viewCount DESC, v.video_id) AS INTEGER) AS rank,
         v.video_id, s.title, v.viewCount
  FROM video_variables v JOIN video_statics s ON s.video_id = v.video_id
  WHERE v.ExtractionDay = (SELECT max(ExtractionDay) FROM video_variables)
) WHERE rank <= 10
"""


def channel_growth_leaders(channel_evolution: DataFrame, channel_details: DataFrame,
                           day_a: dt.date | None = None, day_b: dt.date | None = None, k: int = 10) -> DataFrame:
    """The k channels with the largest subscriber gain from day A to day B (defaults: the
    first and the last snapshot day), ties by ChannelID."""
    if day_a is None or day_b is None:
        first, last = channel_evolution.agg(F.min("ExtractionDay"), F.max("ExtractionDay")).first()
        day_a, day_b = day_a or first, day_b or last
    a = channel_evolution.where(F.col("ExtractionDay") == F.lit(day_a)).select(
        "ChannelID", F.col("subscribers").alias("s_a"), F.col("views").alias("v_a"))
    b = channel_evolution.where(F.col("ExtractionDay") == F.lit(day_b)).select(
        "ChannelID", F.col("subscribers").alias("s_b"), F.col("views").alias("v_b"))
    gains = a.join(b, "ChannelID").select(
        "ChannelID", (F.col("s_b") - F.col("s_a")).alias("gain"), (F.col("v_b") - F.col("v_a")).alias("views_gain"))
    leaders = top_k(gains, [F.desc("gain"), F.asc("ChannelID")], k)
    return leaders.join(_names(channel_details), "ChannelID", "left").select(
        F.col("rank").cast("int").alias("rank"), "ChannelID", "ChannelName", "gain", "views_gain")


def channel_growth_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_growth_leaders(t.channel_evolution, t.channel_details)


CHANNEL_GROWTH_LEADERS_SQL = """
WITH a AS (SELECT ChannelID, subscribers s, views v FROM channel_evolution
           WHERE ExtractionDay = (SELECT min(ExtractionDay) FROM channel_evolution)),
b AS (SELECT ChannelID, subscribers s, views v FROM channel_evolution
      WHERE ExtractionDay = (SELECT max(ExtractionDay) FROM channel_evolution)),
g AS (SELECT a.ChannelID, b.s - a.s AS gain, b.v - a.v AS views_gain FROM a JOIN b ON a.ChannelID = b.ChannelID),
r AS (SELECT CAST(row_number() OVER (ORDER BY gain DESC, ChannelID) AS INTEGER) AS rank, * FROM g)
SELECT r.rank, r.ChannelID, d.ChannelName, r.gain, r.views_gain
FROM r LEFT JOIN channel_details d ON d.ChannelID = r.ChannelID WHERE r.rank <= 10
"""


# ---------------------------------------------------------------- wide views of the long tables

def channel_metric_pivot(channel_evolution: DataFrame, channel_details: DataFrame) -> DataFrame:
    """The dashboard's wide channel table: mean of each Actuals attribute per day and channel name,
    built from the channel long table (one column per attribute, fixed list, one aggregation)."""
    long_rows = channel_over_time(channel_evolution, channel_details).where(F.col("AnalysisType") == "Actuals")
    named = long_rows.join(_names(channel_details), "ChannelID").where(F.col("ChannelName").isNotNull())
    return to_wide(named, ["ExtractionDay", "ChannelName"], CHANNEL_METRICS)


def channel_metric_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_metric_pivot(t.channel_evolution, t.channel_details)


CHANNEL_METRIC_PIVOT_SQL = """
SELECT e.ExtractionDay, d.ChannelName, avg(e.views) AS views, avg(e.subscribers) AS subscribers,
       avg(e.videoNr) AS videoNr
FROM channel_evolution e JOIN channel_details d ON d.ChannelID = e.ChannelID
WHERE d.ChannelName IS NOT NULL GROUP BY 1, 2
"""


def video_metric_pivot(video_variables: DataFrame, video_statics: DataFrame, channel_details: DataFrame) -> DataFrame:
    """The dashboard's wide video table: mean of each metric per day, channel name, title,
    description and creation date.  Rows with a missing grouping value drop out."""
    attrs = video_statics.select("ChannelID", "video_id", "title", "descr", "CreatedOn")
    keys = ["ExtractionDay", "ChannelName", "title", "descr", "CreatedOn"]
    rows = video_variables.join(attrs, "video_id").join(_names(channel_details), "ChannelID").na.drop(subset=keys)
    return rows.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in VIDEO_METRICS],
                                   F.avg(age_days(F.col("CreatedOn"), F.col("ExtractionDay"))).alias("VideoAge"))


def video_metric_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return video_metric_pivot(t.video_variables, t.video_statics, t.channel_details)


VIDEO_METRIC_PIVOT_SQL = """
SELECT v.ExtractionDay, d.ChannelName, s.title, s.descr, s.CreatedOn, avg(v.viewCount) AS viewCount,
       avg(v.likeCount) AS likeCount, avg(v.commentCount) AS commentCount,
       avg(datediff('day', s.CreatedOn, v.ExtractionDay)) AS VideoAge
FROM video_variables v JOIN video_statics s ON s.video_id = v.video_id
JOIN channel_details d ON d.ChannelID = s.ChannelID
WHERE d.ChannelName IS NOT NULL AND s.title IS NOT NULL AND s.descr IS NOT NULL AND s.CreatedOn IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""


# Column labels the dashboard shows instead of metric names.
DISPLAY_LABELS = {
    "commentCount": "💬",
    "viewCount": "👀",
    "views": "👀",
    "subscribers": "📈",
    "videoNr": "🎥",
    "likeCount": "👍",
    "ChannelName": "📺",
    "VideoAge": "Days⌛",
    "status_at": "Status at",
}


def display_labels(df: DataFrame) -> DataFrame:
    """Rename metric columns to the dashboard's display labels (a projection, no data movement)."""
    return df.withColumnsRenamed({c: DISPLAY_LABELS[c] for c in df.columns if c in DISPLAY_LABELS})
