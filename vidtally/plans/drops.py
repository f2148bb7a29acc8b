"""Checks and derivations over the daily drop sheets (``drop_channels``, ``drop_videos``).

A drop row's position is (date in the file name, file name, sheet row); "first
row" always means the smallest such position.  First rows are found with a
``min`` over a struct that leads with the position, which Spark evaluates as a
sort aggregate with map-side partial aggregation: a hot key (a large channel)
is combined on every mapper before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.functions.dates import file_day, utc_date
from vidtally.functions.numbers import DROP_COUNTER, drop_counter
from vidtally.sources.tables import Tables

FILE_DAY_SQL = "CAST(regexp_extract(drop_file, 'Extraction_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

VIDEO_COUNTERS = ["viewCount", "likeCount", "commentCount"]
CHANNEL_COUNTERS = ["views", "subscribers", "videoNr"]


def first_rows(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The first drop row of each key: ``keys + cols + [first_file]``."""
    pos = F.struct(file_day(F.col("drop_file")).alias("_fd"), "drop_file", "sheet_row", *cols)
    firsts = df.groupBy(*keys).agg(F.min(pos).alias("_f"))
    return firsts.select(*keys, *[F.col(f"_f.{c}").alias(c) for c in cols], F.col("_f.drop_file").alias("first_file"))


def first_video_statics(drop_videos: DataFrame) -> DataFrame:
    """Write-once dimension rows: the first drop row of each (ChannelID, video_id), text uncleaned."""
    return first_rows(drop_videos, ["ChannelID", "video_id"], ["CreatedOn", "title", "descr", "duration"])


def first_video_statics_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_video_statics(Tables(spark, folder).drop_videos)


FIRST_VIDEO_STATICS_SQL = f"""
SELECT ChannelID, video_id, CreatedOn, title, descr, duration, drop_file AS first_file FROM drop_videos
QUALIFY row_number() OVER (PARTITION BY ChannelID, video_id ORDER BY {FILE_DAY_SQL}, drop_file, sheet_row) = 1
"""


def new_videos(drop_videos: DataFrame, video_statics: DataFrame) -> DataFrame:
    """First drop rows of videos whose id is stored under no channel yet."""
    firsts = first_video_statics(drop_videos).drop("first_file")
    return firsts.join(video_statics.select("video_id"), "video_id", "left_anti").select(
        "ChannelID", "video_id", "CreatedOn", "title", "descr", "duration")


def new_videos_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return new_videos(t.drop_videos, t.video_statics)


NEW_VIDEOS_SQL = f"""
SELECT ChannelID, video_id, CreatedOn, title, descr, duration FROM drop_videos
WHERE video_id NOT IN (SELECT video_id FROM video_statics)
QUALIFY row_number() OVER (PARTITION BY ChannelID, video_id ORDER BY {FILE_DAY_SQL}, drop_file, sheet_row) = 1
"""


def new_channels(drop_channels: DataFrame, channel_details: DataFrame) -> DataFrame:
    """Channels of the drops without a stored channel_details row, from their first drop row."""
    firsts = first_rows(drop_channels, ["ChannelID"], ["ChannelName", "CreatedOn", "UploadPlaylist"])
    return firsts.join(channel_details.select("ChannelID"), "ChannelID", "left_anti").select(
        "ChannelName", "CreatedOn", "UploadPlaylist", "ChannelID")


def new_channels_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return new_channels(t.drop_channels, t.channel_details)


NEW_CHANNELS_SQL = f"""
SELECT ChannelName, CreatedOn, UploadPlaylist, ChannelID FROM drop_channels
WHERE ChannelID NOT IN (SELECT ChannelID FROM channel_details)
QUALIFY row_number() OVER (PARTITION BY ChannelID ORDER BY {FILE_DAY_SQL}, drop_file, sheet_row) = 1
"""


def reload_conflicts(drop_channels: DataFrame, drop_videos: DataFrame, channel_evolution: DataFrame,
                     video_variables: DataFrame) -> DataFrame:
    """Drop snapshot keys that are already stored, and whether every such drop row agrees."""

    def conflicts(drop: DataFrame, stored: DataFrame, table: str, key: str, counters: list[str], parse) -> DataFrame:
        s = stored.select(key, "ExtractionDay", *[F.col(c).alias(f"_s_{c}") for c in counters])
        same = F.lit(True)
        for c in counters:
            same = same & F.coalesce(parse(F.col(c)) == F.col(f"_s_{c}"), F.lit(False))
        return (
            drop.select(key, "ExtractionDay", *counters)
            .join(s, [key, "ExtractionDay"])
            .groupBy(key, "ExtractionDay")
            .agg(F.count(F.lit(1)).alias("drop_rows"), F.bool_and(same).alias("same_values"))
            .select(F.lit(table).alias("table"), F.col(key).alias("id"), "ExtractionDay", "drop_rows", "same_values")
        )

    return conflicts(drop_channels, channel_evolution, "channel_evolution", "ChannelID", CHANNEL_COUNTERS,
                     lambda c: c).unionByName(
        conflicts(drop_videos, video_variables, "video_variables", "video_id", VIDEO_COUNTERS, drop_counter))


def reload_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reload_conflicts(t.drop_channels, t.drop_videos, t.channel_evolution, t.video_variables)


def _drop_counter_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]+(\\.0)?$') THEN TRY_CAST(regexp_replace({c}, '\\.0$', '') AS BIGINT) END"


RELOAD_CONFLICTS_SQL = f"""
SELECT 'channel_evolution' AS "table", d.ChannelID AS id, d.ExtractionDay, count(*) AS drop_rows,
       bool_and(coalesce(d.views = s.views AND d.subscribers = s.subscribers AND d.videoNr = s.videoNr, false)) AS same_values
FROM drop_channels d JOIN channel_evolution s ON s.ChannelID = d.ChannelID AND s.ExtractionDay = d.ExtractionDay
GROUP BY 1, 2, 3
UNION ALL
SELECT 'video_variables', d.video_id, d.ExtractionDay, count(*),
       bool_and(coalesce({_drop_counter_sql('d.viewCount')} = s.viewCount
                     AND {_drop_counter_sql('d.likeCount')} = s.likeCount
                     AND {_drop_counter_sql('d.commentCount')} = s.commentCount, false))
FROM drop_videos d JOIN video_variables s ON s.video_id = d.video_id AND s.ExtractionDay = d.ExtractionDay
GROUP BY 1, 2, 3
"""


def _sheets(drop_channels: DataFrame, drop_videos: DataFrame, *cols: str) -> DataFrame:
    return drop_channels.select(F.lit("channels").alias("sheet"), *cols).unionByName(
        drop_videos.select(F.lit("videos").alias("sheet"), *cols))


def midnight_straddle_rows(drop_channels: DataFrame, drop_videos: DataFrame) -> DataFrame:
    """Drop files (per sheet) with rows stamped with a day other than the file's own date."""
    rows = _sheets(drop_channels, drop_videos, "drop_file", "ExtractionDay").withColumn("file_day", file_day(F.col("drop_file")))
    shifted = ~F.col("ExtractionDay").eqNullSafe(F.col("file_day"))
    return (
        rows.groupBy("sheet", "drop_file", "file_day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(shifted.cast("long")).alias("shifted"))
        .where(F.col("shifted") > 0)
        .select("sheet", "drop_file", "file_day", "rows", "shifted")
    )


def midnight_straddle_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return midnight_straddle_rows(t.drop_channels, t.drop_videos)


MIDNIGHT_STRADDLE_ROWS_SQL = f"""
SELECT sheet, drop_file, {FILE_DAY_SQL} AS file_day, count(*) AS rows,
       CAST(sum(CASE WHEN ExtractionDay IS NOT DISTINCT FROM {FILE_DAY_SQL} THEN 0 ELSE 1 END) AS BIGINT) AS shifted
FROM (SELECT 'channels' AS sheet, drop_file, ExtractionDay FROM drop_channels
      UNION ALL SELECT 'videos', drop_file, ExtractionDay FROM drop_videos)
GROUP BY 1, 2 HAVING shifted > 0
"""


def late_drops(drop_channels: DataFrame, drop_videos: DataFrame) -> DataFrame:
    """Arrival delay of each drop file and whether a file for a later day arrived earlier.

    Files are summarised first (one row per file); the "later day arrived
    earlier" test is a window over the distinct file days, a calendar-sized table."""
    files = (
        _sheets(drop_channels, drop_videos, "drop_file", "file_modified")
        .groupBy("drop_file")
        .agg(F.max("file_modified").alias("arrived"))
        .withColumn("file_day", file_day(F.col("drop_file")))
    )
    per_day = files.groupBy("file_day").agg(F.min("arrived").alias("_first_arrival"))
    later = Window.orderBy("file_day").rowsBetween(1, Window.unboundedFollowing)
    per_day = per_day.select("file_day", F.min("_first_arrival").over(later).alias("_later_min"))
    return files.join(per_day, "file_day", "left").select(
        "drop_file", "file_day", "arrived",
        F.datediff(utc_date(F.col("arrived")), F.col("file_day")).alias("lag_days"),
        F.coalesce(F.col("_later_min") < F.col("arrived"), F.lit(False)).alias("out_of_order"),
    )


def late_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return late_drops(t.drop_channels, t.drop_videos)


LATE_DROPS_SQL = f"""
WITH f AS (
  SELECT drop_file, {FILE_DAY_SQL} AS file_day, max(file_modified) AS arrived
  FROM (SELECT drop_file, file_modified FROM drop_channels UNION ALL SELECT drop_file, file_modified FROM drop_videos)
  GROUP BY 1
)
SELECT drop_file, file_day, arrived, CAST(datediff('day', file_day, CAST(timezone('UTC', arrived) AS DATE)) AS INTEGER) AS lag_days,
       EXISTS (SELECT 1 FROM f g WHERE g.file_day > f.file_day AND g.arrived < f.arrived) AS out_of_order
FROM f
"""


def title_changes(drop_videos: DataFrame) -> DataFrame:
    """Days on which a video's title differs from its title on the previous drop day."""
    per_day = drop_videos.groupBy("video_id", "ExtractionDay").agg(
        F.min(F.struct(file_day(F.col("drop_file")).alias("_fd"), "drop_file", "sheet_row", "title")).alias("_f"))
    w = Window.partitionBy("video_id").orderBy("ExtractionDay")
    seq = per_day.select(
        "video_id", "ExtractionDay", F.col("_f.title").alias("new_title"),
        F.lag(F.col("_f.title")).over(w).alias("old_title"), F.lag("ExtractionDay").over(w).alias("_prev_day"),
    )
    return seq.where(F.col("_prev_day").isNotNull() & ~F.col("new_title").eqNullSafe(F.col("old_title"))).select(
        "video_id", "ExtractionDay", "old_title", "new_title")


def title_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_changes(Tables(spark, folder).drop_videos)


TITLE_CHANGES_SQL = f"""
WITH d AS (
  SELECT video_id, ExtractionDay, title FROM drop_videos
  QUALIFY row_number() OVER (PARTITION BY video_id, ExtractionDay ORDER BY {FILE_DAY_SQL}, drop_file, sheet_row) = 1
), s AS (
  SELECT video_id, ExtractionDay, title AS new_title, lag(title) OVER w AS old_title, lag(ExtractionDay) OVER w AS pd
  FROM d WINDOW w AS (PARTITION BY video_id ORDER BY ExtractionDay)
)
SELECT video_id, ExtractionDay, old_title, new_title FROM s
WHERE pd IS NOT NULL AND new_title IS DISTINCT FROM old_title
"""


def new_uploads_per_day(drop_videos: DataFrame) -> DataFrame:
    """Per channel and drop day: distinct videos, and how many appear for the first time."""
    seen = drop_videos.select("ChannelID", "video_id", "ExtractionDay").distinct()
    firsts = seen.withColumn("_first", F.min("ExtractionDay").over(Window.partitionBy("ChannelID", "video_id")))
    return firsts.groupBy("ChannelID", "ExtractionDay").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum((F.col("ExtractionDay") == F.col("_first")).cast("long")).alias("new_videos"),
    )


def new_uploads_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_uploads_per_day(Tables(spark, folder).drop_videos)


NEW_UPLOADS_PER_DAY_SQL = """
WITH s AS (SELECT DISTINCT ChannelID, video_id, ExtractionDay FROM drop_videos),
f AS (SELECT *, min(ExtractionDay) OVER (PARTITION BY ChannelID, video_id) AS first FROM s)
SELECT ChannelID, ExtractionDay, count(*) AS videos,
       CAST(sum(CASE WHEN ExtractionDay = first THEN 1 ELSE 0 END) AS BIGINT) AS new_videos
FROM f GROUP BY 1, 2
"""


def _row_hashes(df: DataFrame, sheet: str, cols: list[str]) -> DataFrame:
    # The hash functions pass over NULLs, so each column brings a flag of its own.
    tagged = [F.lit(sheet)] + [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    return df.select(
        "drop_file", "file_modified",
        F.xxhash64(*tagged).cast("decimal(38,0)").alias("_h1"),
        F.hash(*tagged).cast("decimal(38,0)").alias("_h2"),
    )


def resent_drop_files(drop_channels: DataFrame, drop_videos: DataFrame) -> DataFrame:
    """Pairs of drop files of the same day, the earlier-arrived one as original, and whether
    their contents (row multisets without file name and time) are identical.

    Each file is reduced to a fingerprint (row count and two order-free sums of
    64-bit and 32-bit row hashes) by a partial aggregation; only the per-file
    fingerprints, one row per file, are paired within a day."""
    ch_cols = ["sheet_row", "ChannelName", "CreatedOn", "views", "subscribers", "videoNr", "UploadPlaylist",
               "ChannelID", "ExtractionDay"]
    vd_cols = ["sheet_row", "ChannelID", "video_id", "CreatedOn", "title", "descr", "duration", "ExtractionDay",
               "viewCount", "likeCount", "commentCount"]
    rows = _row_hashes(drop_channels, "channels", ch_cols).unionByName(_row_hashes(drop_videos, "videos", vd_cols))
    files = rows.groupBy("drop_file").agg(
        F.max("file_modified").alias("arrived"), F.count(F.lit(1)).alias("n"),
        F.sum("_h1").alias("h1"), F.sum("_h2").alias("h2"),
    ).withColumn("file_day", file_day(F.col("drop_file")))
    a = files.select(*[F.col(c).alias(f"a_{c}") for c in files.columns])
    b = files.select(*[F.col(c).alias(f"b_{c}") for c in files.columns])
    earlier = (F.col("a_arrived") < F.col("b_arrived")) | (
        (F.col("a_arrived") == F.col("b_arrived")) & (F.col("a_drop_file") < F.col("b_drop_file")))
    pairs = a.join(b, (F.col("a_file_day") == F.col("b_file_day")) & earlier)
    same = (F.col("a_n") == F.col("b_n")) & (F.col("a_h1") == F.col("b_h1")) & (F.col("a_h2") == F.col("b_h2"))
    return pairs.select(
        F.col("b_drop_file").alias("file"), F.col("a_drop_file").alias("original"),
        F.col("a_file_day").alias("file_day"), same.alias("identical"),
    )


def resent_drop_files_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return resent_drop_files(t.drop_channels, t.drop_videos)


RESENT_DROP_FILES_SQL = f"""
WITH r AS (
  SELECT drop_file, file_modified, concat_ws(chr(31), 'channels', coalesce(CAST(sheet_row AS VARCHAR), '~'),
         coalesce(ChannelName, '~'), coalesce(CAST(CreatedOn AS VARCHAR), '~'), coalesce(CAST(views AS VARCHAR), '~'),
         coalesce(CAST(subscribers AS VARCHAR), '~'), coalesce(CAST(videoNr AS VARCHAR), '~'),
         coalesce(UploadPlaylist, '~'), coalesce(ChannelID, '~'), coalesce(CAST(ExtractionDay AS VARCHAR), '~')) AS line
  FROM drop_channels
  UNION ALL
  SELECT drop_file, file_modified, concat_ws(chr(31), 'videos', coalesce(CAST(sheet_row AS VARCHAR), '~'),
         coalesce(ChannelID, '~'), coalesce(video_id, '~'), coalesce(CAST(CreatedOn AS VARCHAR), '~'),
         coalesce(title, '~'), coalesce(descr, '~'), coalesce(CAST(duration AS VARCHAR), '~'),
         coalesce(CAST(ExtractionDay AS VARCHAR), '~'), coalesce(viewCount, '~'), coalesce(likeCount, '~'),
         coalesce(commentCount, '~'))
  FROM drop_videos
), f AS (
  SELECT drop_file, {FILE_DAY_SQL} AS file_day, max(file_modified) AS arrived, list_sort(list(line)) AS content
  FROM r GROUP BY 1
)
SELECT b.drop_file AS file, a.drop_file AS original, a.file_day, a.content = b.content AS identical
FROM f a JOIN f b ON a.file_day = b.file_day
 AND (a.arrived < b.arrived OR (a.arrived = b.arrived AND a.drop_file < b.drop_file))
"""


def drop_constraint_violations(drop_channels: DataFrame, drop_videos: DataFrame) -> DataFrame:
    """One row per drop row and broken rule: null, too_long, bad_number or duplicate_key.

    Row-local rules are one projection; the duplicate-key rule counts keys over
    a projection of just the key and the row position."""

    def local(df: DataFrame, sheet: str, required: list[str], limits: dict[str, int], text_counters: list[str]):
        null = F.lit(False)
        for c in required:
            null = null | F.col(c).isNull()
        too_long = F.lit(False)
        for c, n in limits.items():
            too_long = too_long | F.coalesce(F.char_length(c) > n, F.lit(False))
        bad = F.lit(False)
        for c in text_counters:
            bad = bad | (F.col(c).isNotNull() & ~F.col(c).rlike(DROP_COUNTER))
        rules = F.array(
            F.when(null, F.lit("null")), F.when(too_long, F.lit("too_long")), F.when(bad, F.lit("bad_number")))
        return df.select(F.lit(sheet).alias("sheet"), "drop_file", "sheet_row",
                         F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))

    def dups(df: DataFrame, sheet: str, key: str) -> DataFrame:
        # Keys are counted with a partially aggregated groupBy (a heavily repeated key is
        # combined on the mappers), then the repeated keys pick their rows with a semi join.
        keyed = df.select("drop_file", "sheet_row", key, "ExtractionDay").where(
            F.col(key).isNotNull() & F.col("ExtractionDay").isNotNull())
        repeated = keyed.groupBy(key, "ExtractionDay").count().where(F.col("count") > 1).drop("count")
        return keyed.join(repeated, [key, "ExtractionDay"], "left_semi").select(
            F.lit(sheet).alias("sheet"), "drop_file", "sheet_row", F.lit("duplicate_key").alias("rule"))

    ch = local(drop_channels, "channels", ["ChannelID", "CreatedOn", "ExtractionDay"] + CHANNEL_COUNTERS,
               {"ChannelID": 50, "ChannelName": 50, "UploadPlaylist": 50}, [])
    vd = local(drop_videos, "videos",
               ["ChannelID", "video_id", "CreatedOn", "title", "duration", "ExtractionDay"] + VIDEO_COUNTERS,
               {"ChannelID": 50, "video_id": 50, "title": 100, "descr": 5000}, VIDEO_COUNTERS)
    return ch.unionByName(vd).unionByName(dups(drop_channels, "channels", "ChannelID")).unionByName(
        dups(drop_videos, "videos", "video_id"))


def drop_constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return drop_constraint_violations(t.drop_channels, t.drop_videos)


DROP_CONSTRAINT_VIOLATIONS_SQL = r"""
SELECT 'channels' AS sheet, drop_file, sheet_row, 'null' AS rule FROM drop_channels
WHERE ChannelID IS NULL OR CreatedOn IS NULL OR ExtractionDay IS NULL OR views IS NULL OR subscribers IS NULL
   OR videoNr IS NULL
UNION ALL
SELECT 'channels', drop_file, sheet_row, 'too_long' FROM drop_channels
WHERE length(ChannelID) > 50 OR length(ChannelName) > 50 OR length(UploadPlaylist) > 50
UNION ALL
SELECT 'channels', drop_file, sheet_row, 'duplicate_key' FROM drop_channels d
WHERE (SELECT count(*) FROM drop_channels e WHERE e.ChannelID = d.ChannelID AND e.ExtractionDay = d.ExtractionDay) > 1
UNION ALL
SELECT 'videos', drop_file, sheet_row, 'null' FROM drop_videos
WHERE ChannelID IS NULL OR video_id IS NULL OR CreatedOn IS NULL OR title IS NULL OR duration IS NULL
   OR ExtractionDay IS NULL OR viewCount IS NULL OR likeCount IS NULL OR commentCount IS NULL
UNION ALL
SELECT 'videos', drop_file, sheet_row, 'too_long' FROM drop_videos
WHERE length(ChannelID) > 50 OR length(video_id) > 50 OR length(title) > 100 OR length(descr) > 5000
UNION ALL
SELECT 'videos', drop_file, sheet_row, 'bad_number' FROM drop_videos
WHERE NOT regexp_matches(viewCount, '^[0-9]+(\.0)?$') OR NOT regexp_matches(likeCount, '^[0-9]+(\.0)?$')
   OR NOT regexp_matches(commentCount, '^[0-9]+(\.0)?$')
UNION ALL
SELECT 'videos', drop_file, sheet_row, 'duplicate_key' FROM (
  SELECT drop_file, sheet_row, count(*) OVER (PARTITION BY video_id, ExtractionDay) AS n FROM drop_videos
  WHERE video_id IS NOT NULL AND ExtractionDay IS NOT NULL) WHERE n > 1
"""


# ---------------------------------------------------------------- stored tables against their declared keys

# Per stored table: columns that may hold NULL, text length limits, and the primary key.
STORED_RULES = {
    "channel_details": ({"ChannelName", "UploadPlaylist"}, {"ChannelName": 50, "UploadPlaylist": 50, "ChannelID": 50},
                        ["ChannelID"]),
    "channel_evolution": (set(), {"ChannelID": 50}, ["ChannelID", "ExtractionDay"]),
    "video_statics": (set(), {"ChannelID": 50, "video_id": 50, "title": 100, "descr": 5000}, ["ChannelID", "video_id"]),
    "video_variables": (set(), {"video_id": 50}, ["video_id", "ExtractionDay"]),
}
KEY_COLUMNS = ["ChannelID", "video_id", "ExtractionDay"]


def stored_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows breaking their table's declared constraints: a NULL where none is allowed,
    text over its length limit, or a primary key held by more than one row.  One row per
    (table, key, rule); key columns a table does not have are NULL."""
    out = None
    for name, (nullable, limits, key) in STORED_RULES.items():
        df = tables[name]
        null = F.lit(False)
        for c in df.columns:
            if c not in nullable:
                null = null | F.col(c).isNull()
        too_long = F.lit(False)
        for c, n in limits.items():
            too_long = too_long | F.coalesce(F.char_length(c) > n, F.lit(False))
        ids = [F.col(c) if c in df.columns else F.lit(None).cast("date" if c == "ExtractionDay" else "string").alias(c)
               for c in KEY_COLUMNS]
        rules = F.array(F.when(null, F.lit("null")), F.when(too_long, F.lit("too_long")))
        local = df.select(F.lit(name).alias("table"), *ids, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
        key_present = F.lit(True)
        for k in key:
            key_present = key_present & F.col(k).isNotNull()
        dup = (df.where(key_present)
               .groupBy(*key).count().where(F.col("count") > 1)
               .select(F.lit(name).alias("table"), *[F.col(c) if c in key else F.lit(None).cast(
                   "date" if c == "ExtractionDay" else "string").alias(c) for c in KEY_COLUMNS],
                       F.lit("duplicate_key").alias("rule")))
        part = local.unionByName(dup)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def stored_constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored_constraint_violations({n: getattr(t, n) for n in STORED_RULES})


STORED_CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'channel_details' AS "table", ChannelID, CAST(NULL AS VARCHAR) AS video_id, CAST(NULL AS DATE) AS ExtractionDay,
         'null' AS rule FROM channel_details WHERE ChannelID IS NULL OR CreatedOn IS NULL
  UNION ALL SELECT 'channel_details', ChannelID, NULL, NULL, 'too_long' FROM channel_details
    WHERE length(ChannelName) > 50 OR length(UploadPlaylist) > 50 OR length(ChannelID) > 50
  UNION ALL SELECT 'channel_details', ChannelID, NULL, NULL, 'duplicate_key' FROM channel_details
    WHERE ChannelID IS NOT NULL GROUP BY ChannelID HAVING count(*) > 1
  UNION ALL SELECT 'channel_evolution', ChannelID, NULL, ExtractionDay, 'null' FROM channel_evolution
    WHERE ChannelID IS NULL OR ExtractionDay IS NULL OR views IS NULL OR subscribers IS NULL OR videoNr IS NULL
  UNION ALL SELECT 'channel_evolution', ChannelID, NULL, ExtractionDay, 'too_long' FROM channel_evolution
    WHERE length(ChannelID) > 50
  UNION ALL SELECT 'channel_evolution', ChannelID, NULL, ExtractionDay, 'duplicate_key' FROM channel_evolution
    WHERE ChannelID IS NOT NULL AND ExtractionDay IS NOT NULL GROUP BY ChannelID, ExtractionDay HAVING count(*) > 1
  UNION ALL SELECT 'video_statics', ChannelID, video_id, NULL, 'null' FROM video_statics
    WHERE ChannelID IS NULL OR video_id IS NULL OR CreatedOn IS NULL OR title IS NULL OR descr IS NULL OR duration IS NULL
  UNION ALL SELECT 'video_statics', ChannelID, video_id, NULL, 'too_long' FROM video_statics
    WHERE length(ChannelID) > 50 OR length(video_id) > 50 OR length(title) > 100 OR length(descr) > 5000
  UNION ALL SELECT 'video_statics', ChannelID, video_id, NULL, 'duplicate_key' FROM video_statics
    WHERE ChannelID IS NOT NULL AND video_id IS NOT NULL GROUP BY ChannelID, video_id HAVING count(*) > 1
  UNION ALL SELECT 'video_variables', NULL, video_id, ExtractionDay, 'null' FROM video_variables
    WHERE video_id IS NULL OR ExtractionDay IS NULL OR viewCount IS NULL OR likeCount IS NULL OR commentCount IS NULL
  UNION ALL SELECT 'video_variables', NULL, video_id, ExtractionDay, 'too_long' FROM video_variables
    WHERE length(video_id) > 50
  UNION ALL SELECT 'video_variables', NULL, video_id, ExtractionDay, 'duplicate_key' FROM video_variables
    WHERE video_id IS NOT NULL AND ExtractionDay IS NOT NULL GROUP BY video_id, ExtractionDay HAVING count(*) > 1
)
"""
