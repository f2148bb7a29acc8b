"""Ingest of the platform's raw API responses and of the watch list.

Raw bodies are parsed once with declared schemas (``from_json`` with a
corrupt-record column, so a truncated body is recognised rather than half
read), validated with SQL expressions, and reduced to one winning response per
key by a ``max`` over ``(pulled_at, pull_id, ...)`` structs -- a sort aggregate
with map-side combine, so repeated pulls of a hot key never meet in one task.
Rejected responses are kept with a reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidtally import schemas
from vidtally.functions import text as tx
from vidtally.functions.dates import duration_seconds, parse_utc_date
from vidtally.functions.numbers import decimal_int, is_decimal_int
from vidtally.operators.ordinals import dense_ordinal
from vidtally.session import cut_lineage
from vidtally.sources.tables import Tables

BATCH_SIZE = 50


# ---------------------------------------------------------------- watch list

def watchlist_entries(watch_list: DataFrame) -> DataFrame:
    """One row per distinct trimmed channel id with every label naming it (sorted)."""
    return (
        watch_list.select(tx.trim_space(F.col("channel_id")).alias("channel_id"), "label")
        .groupBy("channel_id")
        .agg(F.array_sort(F.collect_list("label")).alias("labels"))
    )


def watchlist_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return watchlist_entries(Tables(spark, folder).watch_list)


def _trim_sql(c: str) -> str:
    ws = tx.WHITESPACE
    return f"regexp_replace({c}, '^[{ws}]+|[{ws}]+$', '', 'g')"


WATCHLIST_ENTRIES_SQL = f"""
SELECT {_trim_sql('channel_id')} AS channel_id, list_sort(list(label)) AS labels FROM watch_list GROUP BY 1
"""


def watched_ids(watch_list: DataFrame) -> DataFrame:
    return watch_list.select(tx.trim_space(F.col("channel_id")).alias("channel_id")).distinct()


def channel_id_batches(watch_list: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Watched ids in ascending order, cut into comma-joined request batches of ``size``."""
    numbered = dense_ordinal(watched_ids(watch_list), ["channel_id"], "_ord")
    return (
        numbered.withColumn("batch", F.floor(F.col("_ord") / size).cast("int"))
        .groupBy("batch")
        .agg(F.array_join(F.array_sort(F.collect_list("channel_id")), ",").alias("ids"),
             F.count(F.lit(1)).cast("int").alias("n_ids"))
    )


def channel_id_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_id_batches(Tables(spark, folder).watch_list)


CHANNEL_ID_BATCHES_SQL = f"""
WITH ids AS (SELECT DISTINCT {_trim_sql('channel_id')} AS id FROM watch_list),
n AS (SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) // 50 AS INTEGER) AS batch FROM ids)
SELECT batch, string_agg(id, ',' ORDER BY id) AS ids, CAST(count(*) AS INTEGER) AS n_ids FROM n GROUP BY batch
"""


# ---------------------------------------------------------------- channel responses

def _parse(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the parsed body as ``j``, and ``json_ok`` where it is one JSON value; rows that already carry ``j`` are passed through, so a
    caller can parse (and materialise) once and derive several results from it.

    Followed by an empty object in an array, a body shows text after its end, which parsing it alone would overlook.  The result
    passes a generator, across which Spark does not copy expressions, so each body is parsed once however often ``j`` is used."""
    if "j" in df.columns:
        return df
    alone = F.concat(F.lit("["), F.col("body"), F.lit(",{}]"))
    known = F.from_json(alone, T.ArrayType(schema), schemas.JSON_OPTIONS)
    # JSON of another shape than the schema is still JSON.
    other = F.size(F.from_json(alone, "array<string>", schemas.JSON_OPTIONS)) == 2
    return (df.select("*", F.explode(F.array(known)).alias("_known"))
            .withColumn("j", F.when(F.size("_known") == 2, F.get("_known", F.lit(0))))
            .withColumn("json_ok", F.when(F.size("_known") == 2, True).otherwise(F.coalesce(other, F.lit(False)))).drop("_known"))


def parse_channel_pulls(channel_pulls: DataFrame) -> DataFrame:
    return _parse(channel_pulls, schemas.CHANNEL_RESPONSE)


def parse_video_pulls(video_pulls: DataFrame) -> DataFrame:
    return _parse(video_pulls, schemas.VIDEO_RESPONSE)


def _parsed_ok() -> F.Column:
    return F.col("json_ok")


CHANNEL_REQUIRED = ["id", "snippet.title", "snippet.publishedAt", "statistics.viewCount",
                    "statistics.videoCount", "contentDetails.relatedPlaylists.uploads"]
CHANNEL_COUNTERS = {"views": "statistics.viewCount", "subscribers": "statistics.subscriberCount",
                    "videoNr": "statistics.videoCount"}


def channel_elements(channel_pulls: DataFrame) -> DataFrame:
    """Every items element of every usable pull (HTTP 200, parsable body), with validity checks."""
    usable = _parse(channel_pulls, schemas.CHANNEL_RESPONSE).where((F.col("http_status") == 200) & _parsed_ok())
    el = usable.select("pull_id", "extraction_day", "pulled_at", "http_status", F.explode("j.items").alias("it"))
    missing = F.lit(False)
    for f in CHANNEL_REQUIRED:
        missing = missing | F.col(f"it.{f}").isNull()
    bad = F.lit(False)
    for f in CHANNEL_COUNTERS.values():
        bad = bad | (F.col(f"it.{f}").isNotNull() & ~is_decimal_int(F.col(f"it.{f}")))
    return el.withColumn("reason", F.when(missing, "missing_field").when(bad, "bad_number"))


def flatten_channel_pulls(channel_pulls: DataFrame, with_version: bool = False) -> DataFrame:
    """One typed channel row per (ChannelID, ExtractionDay), the latest valid response winning.

    A channel that hides its subscribers has no such count in the response and gets 0, as in the stored tables.
    ``with_version`` keeps the winner's ``pulled_at`` and ``pull_id`` (for merges)."""
    valid = channel_elements(channel_pulls).where(F.col("reason").isNull())
    rows = valid.select(
        F.col("it.id").alias("ChannelID"), F.col("extraction_day").alias("ExtractionDay"),
        F.struct(
            "pulled_at", "pull_id",
            F.col("it.snippet.title").alias("ChannelName"),
            parse_utc_date(F.col("it.snippet.publishedAt")).alias("CreatedOn"),
            *[F.coalesce(decimal_int(F.col(f"it.{p}")), F.lit(0).cast("long")).alias(n) for n, p in CHANNEL_COUNTERS.items()],
            F.col("it.contentDetails.relatedPlaylists.uploads").alias("UploadPlaylist"),
        ).alias("s"),
    )
    best = rows.groupBy("ChannelID", "ExtractionDay").agg(F.max("s").alias("s"))
    version = ["s.pulled_at", "s.pull_id"] if with_version else []
    return best.select("s.ChannelName", "s.CreatedOn", "s.views", "s.subscribers", "s.videoNr", "s.UploadPlaylist",
                       "ChannelID", "ExtractionDay", *version)


def channel_pull_rejects(channel_pulls: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pulls and items that cannot be flattened, with the reason (plus any ``extra`` pull columns)."""
    parsed = _parse(channel_pulls, schemas.CHANNEL_RESPONSE)
    pull_reason = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(~_parsed_ok(), "bad_json")
        .when(F.coalesce(F.size("j.items"), F.lit(-1)) <= 0, "no_items")
    )
    pulls = parsed.select("pull_id", F.lit(None).cast("string").alias("ChannelID"), pull_reason.alias("reason"),
                          *extra).where(F.col("reason").isNotNull())
    items = channel_elements(channel_pulls).where(F.col("reason").isNotNull()).select(
        "pull_id", F.col("it.id").alias("ChannelID"), "reason", *extra)
    return pulls.unionByName(items)


def flatten_channel_pulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_channel_pulls(Tables(spark, folder).channel_pulls)


def channel_pull_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_pull_rejects(Tables(spark, folder).channel_pulls)


def _dec_sql(c: str) -> str:
    return f"(regexp_matches({c}, '^[0-9]+$') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)"


_CHANNEL_ELEMENTS_SQL = f"""
WITH u AS (
  SELECT pull_id, extraction_day, pulled_at, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS it
  FROM channel_pulls WHERE http_status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.items')) = 'ARRAY'
), e AS (
  SELECT pull_id, extraction_day, pulled_at,
         json_extract_string(it, '$.id') AS id,
         json_extract_string(it, '$.snippet.title') AS title,
         json_extract_string(it, '$.snippet.publishedAt') AS published,
         json_extract_string(it, '$.statistics.viewCount') AS vc,
         json_extract_string(it, '$.statistics.subscriberCount') AS sc,
         json_extract_string(it, '$.statistics.videoCount') AS nc,
         json_extract_string(it, '$.contentDetails.relatedPlaylists.uploads') AS up
  FROM u
), r AS (
  SELECT *, CASE WHEN id IS NULL OR title IS NULL OR published IS NULL OR vc IS NULL OR nc IS NULL
                      OR up IS NULL THEN 'missing_field'
                 WHEN NOT ({_dec_sql('vc')} AND (sc IS NULL OR {_dec_sql('sc')}) AND {_dec_sql('nc')}) THEN 'bad_number' END AS reason
  FROM e
)
"""

FLATTEN_CHANNEL_PULLS_SQL = _CHANNEL_ELEMENTS_SQL + """
SELECT title AS ChannelName, CAST(timezone('UTC', CAST(published AS TIMESTAMPTZ)) AS DATE) AS CreatedOn, CAST(vc AS BIGINT) AS views,
       coalesce(CAST(sc AS BIGINT), 0) AS subscribers, CAST(nc AS BIGINT) AS videoNr, up AS UploadPlaylist, id AS ChannelID,
       extraction_day AS ExtractionDay
FROM r WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id, extraction_day ORDER BY pulled_at DESC, pull_id DESC) = 1
"""

CHANNEL_PULL_REJECTS_SQL = _CHANNEL_ELEMENTS_SQL + """
SELECT pull_id, CAST(NULL AS VARCHAR) AS ChannelID,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'bad_json'
            ELSE 'no_items' END AS reason
FROM channel_pulls
WHERE http_status <> 200 OR NOT json_valid(body)
   OR coalesce(json_array_length(json_extract(body, '$.items')), 0) = 0
UNION ALL
SELECT pull_id, id, reason FROM r WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- video responses

VIDEO_REQUIRED = ["snippet.channelId", "snippet.publishedAt", "snippet.title", "snippet.description",
                  "statistics.viewCount", "contentDetails.duration"]


def video_pull_checks(video_pulls: DataFrame) -> DataFrame:
    """Every video pull with its first item ``it`` and the reason it is rejected (NULL when valid)."""
    parsed = _parse(video_pulls, schemas.VIDEO_RESPONSE).withColumn("it", F.get(F.col("j.items"), 0))
    missing = F.lit(False)
    for f in VIDEO_REQUIRED:
        missing = missing | F.col(f"it.{f}").isNull()
    def opt_bad(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~is_decimal_int(F.col(c))

    bad = ~is_decimal_int(F.col("it.statistics.viewCount")) | opt_bad("it.statistics.likeCount") | opt_bad(
        "it.statistics.commentCount")
    reason = (
        F.when(~_parsed_ok(), "bad_json")
        .when(F.coalesce(F.size("j.items"), F.lit(-1)) <= 0, "no_items")
        .when(missing, "missing_field")
        .when(bad, "bad_number")
    )
    return parsed.withColumn("reason", reason)


def flatten_video_pulls(video_pulls: DataFrame, with_version: bool = False) -> DataFrame:
    """One typed snapshot row per (video_id, ExtractionDay), the latest valid pull winning.

    ``with_version`` keeps the winner's ``pulled_at`` and ``pull_id`` (for merges)."""
    valid = video_pull_checks(video_pulls).where(F.col("reason").isNull())
    rows = valid.select(
        "video_id", F.col("extraction_day").alias("ExtractionDay"),
        F.struct(
            "pulled_at", "pull_id",
            F.col("it.snippet.channelId").alias("ChannelID"),
            parse_utc_date(F.col("it.snippet.publishedAt")).alias("CreatedOn"),
            F.col("it.snippet.title").alias("title"),
            F.col("it.snippet.description").alias("descr"),
            duration_seconds(F.col("it.contentDetails.duration")).alias("duration"),
            decimal_int(F.col("it.statistics.viewCount")).alias("viewCount"),
            F.coalesce(decimal_int(F.col("it.statistics.likeCount")), F.lit(0).cast("long")).alias("likeCount"),
            F.coalesce(decimal_int(F.col("it.statistics.commentCount")), F.lit(0).cast("long")).alias("commentCount"),
        ).alias("s"),
    )
    best = rows.groupBy("video_id", "ExtractionDay").agg(F.max("s").alias("s"))
    version = ["s.pulled_at", "s.pull_id"] if with_version else []
    return best.select("s.ChannelID", "video_id", "s.CreatedOn", "s.title", "s.descr", "s.duration", "ExtractionDay",
                       "s.viewCount", "s.likeCount", "s.commentCount", *version)


def video_pull_rejects(video_pulls: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Video pulls that cannot be flattened, with the first reason that applies."""
    return video_pull_checks(video_pulls).where(F.col("reason").isNotNull()).select(
        "pull_id", "video_id", "reason", *extra)


def pull_durations(video_pulls: DataFrame) -> DataFrame:
    """ISO 8601 duration text of each parsable video pull, in seconds (0 when unparseable)."""
    parsed = _parse(video_pulls, schemas.VIDEO_RESPONSE).where(_parsed_ok())
    text = F.get(F.col("j.items"), 0).getField("contentDetails").getField("duration")
    return parsed.select("pull_id", "video_id", text.alias("duration_text")).where(
        F.col("duration_text").isNotNull()).withColumn("seconds", duration_seconds(F.col("duration_text")))


def flatten_video_pulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_video_pulls(Tables(spark, folder).video_pulls)


def video_pull_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return video_pull_rejects(Tables(spark, folder).video_pulls)


def pull_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return pull_durations(Tables(spark, folder).video_pulls)


_DURATION_SQL = """
CASE WHEN regexp_matches({t}, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$')
THEN coalesce(TRY_CAST(nullif(regexp_extract({t}, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 1), '') AS BIGINT), 0) * 86400
   + coalesce(TRY_CAST(nullif(regexp_extract({t}, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 2), '') AS BIGINT), 0) * 3600
   + coalesce(TRY_CAST(nullif(regexp_extract({t}, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 3), '') AS BIGINT), 0) * 60
   + coalesce(TRY_CAST(nullif(regexp_extract({t}, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 4), '') AS BIGINT), 0)
ELSE 0 END
"""

_VIDEO_CHECKS_SQL = f"""
WITH p AS (
  SELECT pull_id, video_id, extraction_day, pulled_at, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_array_length(json_extract(body, '$.items')) END AS n,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.items[0]') END AS it
  FROM video_pulls
), e AS (
  SELECT *, json_extract_string(it, '$.snippet.channelId') AS ch, json_extract_string(it, '$.snippet.publishedAt') AS pub,
         json_extract_string(it, '$.snippet.title') AS title, json_extract_string(it, '$.snippet.description') AS descr,
         json_extract_string(it, '$.statistics.viewCount') AS vc, json_extract_string(it, '$.statistics.likeCount') AS lc,
         json_extract_string(it, '$.statistics.commentCount') AS cc,
         json_extract_string(it, '$.contentDetails.duration') AS dur
  FROM p
), r AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_json' WHEN coalesce(n, 0) = 0 THEN 'no_items'
                 WHEN ch IS NULL OR pub IS NULL OR title IS NULL OR descr IS NULL OR vc IS NULL OR dur IS NULL
                      THEN 'missing_field'
                 WHEN NOT {_dec_sql('vc')} OR (lc IS NOT NULL AND NOT {_dec_sql('lc')})
                      OR (cc IS NOT NULL AND NOT {_dec_sql('cc')}) THEN 'bad_number' END AS reason
  FROM e
)
"""

FLATTEN_VIDEO_PULLS_SQL = _VIDEO_CHECKS_SQL + f"""
SELECT ch AS ChannelID, video_id, CAST(timezone('UTC', CAST(pub AS TIMESTAMPTZ)) AS DATE) AS CreatedOn, title, descr,
       CAST({_DURATION_SQL.format(t='dur')} AS BIGINT) AS duration, extraction_day AS ExtractionDay,
       CAST(vc AS BIGINT) AS viewCount, coalesce(CAST(lc AS BIGINT), 0) AS likeCount,
       coalesce(CAST(cc AS BIGINT), 0) AS commentCount
FROM r WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY video_id, extraction_day ORDER BY pulled_at DESC, pull_id DESC) = 1
"""

VIDEO_PULL_REJECTS_SQL = _VIDEO_CHECKS_SQL + """
SELECT pull_id, video_id, reason FROM r WHERE reason IS NOT NULL
"""

PULL_DURATIONS_SQL = f"""
SELECT pull_id, video_id, dur AS duration_text, CAST({_DURATION_SQL.format(t='dur')} AS BIGINT) AS seconds FROM (
  SELECT pull_id, video_id, json_extract_string(body, '$.items[0].contentDetails.duration') AS dur
  FROM video_pulls WHERE json_valid(body)
) WHERE dur IS NOT NULL
"""


# ---------------------------------------------------------------- playlists

def playlist_pages_parsed(playlist_pages: DataFrame) -> DataFrame:
    """Pages with ``ok`` (body parses), ``next_token``, ``total_results`` and distinct ``video_ids``."""
    p = _parse(playlist_pages, schemas.PLAYLIST_RESPONSE)
    ok = _parsed_ok()
    ids = F.array_distinct(F.filter(F.col("j.items.snippet.resourceId.videoId"), lambda v: v.isNotNull()))
    return p.select(
        "page_id", "playlist_id", "extraction_day", "page_token", "pulled_at", ok.alias("ok"),
        F.when(ok, F.col("j.nextPageToken")).alias("next_token"),
        F.when(ok, F.col("j.pageInfo.totalResults")).alias("total_results"),
        F.when(ok, F.coalesce(ids, F.array().cast("array<string>"))).alias("video_ids"),
    )


def playlist_video_ids(playlist_pages: DataFrame) -> DataFrame:
    """Video ids listed per playlist and day, with the number of page rows listing each."""
    pages = playlist_pages_parsed(playlist_pages).where(F.col("ok"))
    return (
        pages.select("playlist_id", F.col("extraction_day").alias("ExtractionDay"), F.explode("video_ids").alias("video_id"))
        .groupBy("playlist_id", "ExtractionDay", "video_id")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def playlist_video_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return playlist_video_ids(Tables(spark, folder).playlist_pages)


PLAYLIST_VIDEO_IDS_SQL = """
SELECT playlist_id, extraction_day AS ExtractionDay, video_id, count(DISTINCT page_id) AS pages FROM (
  SELECT page_id, playlist_id, extraction_day,
         unnest(json_extract_string(body, '$.items[*].snippet.resourceId.videoId')) AS video_id
  FROM playlist_pages WHERE json_valid(body)
) WHERE video_id IS NOT NULL GROUP BY 1, 2, 3
"""


def playlist_vs_pulls(playlist_pages: DataFrame, video_pulls: DataFrame) -> DataFrame:
    """(day, video) pairs listed on playlist pages but never pulled, or pulled but never listed."""
    listed = playlist_video_ids(playlist_pages).select("ExtractionDay", "video_id").distinct().withColumn(
        "listed", F.lit(True))
    pulled = video_pulls.select(F.col("extraction_day").alias("ExtractionDay"), "video_id").distinct().withColumn(
        "pulled", F.lit(True))
    both = listed.join(pulled, ["ExtractionDay", "video_id"], "full")
    return both.where(F.col("listed").isNull() | F.col("pulled").isNull()).select(
        "ExtractionDay", "video_id", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("pulled", F.lit(False)).alias("pulled"))


def playlist_vs_pulls_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return playlist_vs_pulls(t.playlist_pages, t.video_pulls)


PLAYLIST_VS_PULLS_SQL = """
WITH l AS (SELECT DISTINCT extraction_day AS d, video_id FROM (
  SELECT extraction_day, unnest(json_extract_string(body, '$.items[*].snippet.resourceId.videoId')) AS video_id
  FROM playlist_pages WHERE json_valid(body)) WHERE video_id IS NOT NULL),
p AS (SELECT DISTINCT extraction_day AS d, video_id FROM video_pulls)
SELECT coalesce(l.d, p.d) AS ExtractionDay, coalesce(l.video_id, p.video_id) AS video_id,
       l.video_id IS NOT NULL AS listed, p.video_id IS NOT NULL AS pulled
FROM l FULL JOIN p ON l.d = p.d AND l.video_id = p.video_id
WHERE l.video_id IS NULL OR p.video_id IS NULL
"""


def _page_nodes(playlist_pages: DataFrame) -> DataFrame:
    """One node per (playlist, day, token), the latest pull winning: the page graph's vertices."""
    pages = playlist_pages_parsed(playlist_pages)
    latest = pages.groupBy("playlist_id", "extraction_day", "page_token").agg(
        F.max(F.struct("pulled_at", "page_id", "ok", "next_token")).alias("s"))
    return latest.select("playlist_id", "extraction_day", "page_token", "s.page_id", "s.ok", "s.next_token")


def walk_playlists(playlist_pages: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Pages reached by following each chain from its first page: (playlist_id, ExtractionDay,
    page_id, ok, is_start, page_token, next_token, complete).

    A chain is a linked list (page -> page whose token is this page's
    nextPageToken), and one playlist may hold most pages, so the walk is done by
    pointer doubling with joins rather than page by page in one task: after
    round k the reached set holds the first 2^k pages of every chain, and the
    jump table maps each page to the page 2^k steps ahead.  It stops when no
    chain grows, after about log2(longest chain) rounds.  A repeated token
    (a cycle) simply stops the growth, as in a sequential walk; an unparsable
    page is reached but has no successor."""
    nodes = cut_lineage(_page_nodes(playlist_pages), "walk-nodes")
    g = ["playlist_id", "extraction_day"]
    targets = nodes.select(*g, F.col("page_token").alias("next_token"), F.col("page_id").alias("dst"))
    jump = nodes.where(F.col("ok") & F.col("next_token").isNotNull()).join(targets, [*g, "next_token"]).select(
        F.col("page_id").alias("src"), "dst")
    jump = cut_lineage(jump, "walk-jump")
    reached = cut_lineage(nodes.where(F.col("page_token").isNull()).select("page_id"), "walk-reached")
    size = reached.count()
    for _ in range(max_rounds):
        ahead = reached.join(jump, reached["page_id"] == jump["src"]).select(F.col("dst").alias("page_id"))
        grown = cut_lineage(reached.union(ahead).distinct(), "walk-reached")
        new_size = grown.count()
        reached = grown
        if new_size == size:
            break
        size = new_size
        a, b = jump.alias("a"), jump.alias("b")
        jump = cut_lineage(a.join(b, F.col("a.dst") == F.col("b.src")).select(F.col("a.src"), F.col("b.dst")),
                           "walk-jump")
    else:
        raise RuntimeError("page chains longer than 2^max_rounds pages")
    walked = nodes.join(reached, "page_id", "left_semi")
    ends = walked.groupBy(*g).agg(F.max(F.col("ok") & F.col("next_token").isNull()).alias("complete"))
    return walked.join(ends, g).select(
        "playlist_id", F.col("extraction_day").alias("ExtractionDay"), "page_id", "ok",
        F.col("page_token").isNull().alias("is_start"), "page_token", "next_token", "complete")


def playlist_chain_walk(playlist_pages: DataFrame) -> DataFrame:
    """Per playlist and day: pages walked, distinct videos reached, completion and the first
    page's totalResults."""
    walked = walk_playlists(playlist_pages)
    pages = playlist_pages_parsed(playlist_pages).select("page_id", "video_ids", "total_results")
    with_pages = walked.join(pages, "page_id")
    keys = ["playlist_id", "ExtractionDay"]
    summary = with_pages.groupBy(*keys).agg(
        F.sum(F.col("ok").cast("long")).alias("pages"),
        F.max("complete").alias("complete"),
        F.max(F.when(F.col("is_start"), F.col("total_results"))).alias("total_results"),
    )
    videos = (
        with_pages.where(F.col("ok")).select(*keys, F.explode("video_ids").alias("v"))
        .groupBy(*keys).agg(F.count_distinct("v").alias("videos"))
    )
    return summary.join(videos, keys, "left").select(
        "playlist_id", "ExtractionDay", "pages", F.coalesce("videos", F.lit(0)).alias("videos"), "complete",
        "total_results")


def playlist_chain_walk_job(spark: SparkSession, folder: str) -> DataFrame:
    return playlist_chain_walk(Tables(spark, folder).playlist_pages)


PLAYLIST_CHAIN_WALK_SQL = """
WITH RECURSIVE p AS (
  SELECT page_id, playlist_id, extraction_day, page_token, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.nextPageToken') END AS nxt,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.pageInfo.totalResults') AS BIGINT) END AS tr,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.items[*].snippet.resourceId.videoId') END AS ids
  FROM playlist_pages
  QUALIFY row_number() OVER (PARTITION BY playlist_id, extraction_day, page_token ORDER BY pulled_at DESC, page_id DESC) = 1
), walk AS (
  SELECT playlist_id, extraction_day, page_id, ok, nxt, 0 AS step, CAST([] AS VARCHAR[]) AS seen
  FROM p WHERE page_token IS NULL
  UNION ALL
  SELECT q.playlist_id, q.extraction_day, q.page_id, q.ok, q.nxt, w.step + 1, list_append(w.seen, w.nxt)
  FROM walk w JOIN p q ON q.playlist_id = w.playlist_id AND q.extraction_day = w.extraction_day AND q.page_token = w.nxt
  WHERE w.ok AND w.nxt IS NOT NULL AND NOT list_contains(w.seen, w.nxt)
), last AS (
  SELECT playlist_id, extraction_day, arg_max(ok AND nxt IS NULL, step) AS complete FROM walk GROUP BY 1, 2
), firsts AS (
  SELECT w.playlist_id, w.extraction_day, p.tr FROM walk w JOIN p ON p.page_id = w.page_id WHERE w.step = 0
), vids AS (
  SELECT w.playlist_id, w.extraction_day, count(DISTINCT v) AS videos
  FROM walk w JOIN p ON p.page_id = w.page_id, unnest(p.ids) AS t(v)
  WHERE w.ok AND v IS NOT NULL GROUP BY 1, 2
), pg AS (
  SELECT playlist_id, extraction_day, count(*) FILTER (WHERE ok) AS pages FROM walk GROUP BY 1, 2
)
SELECT pg.playlist_id, pg.extraction_day AS ExtractionDay, pg.pages, coalesce(vids.videos, 0) AS videos,
       last.complete, firsts.tr AS total_results
FROM pg JOIN last USING (playlist_id, extraction_day) JOIN firsts USING (playlist_id, extraction_day)
LEFT JOIN vids USING (playlist_id, extraction_day)
"""


# ---------------------------------------------------------------- coverage

def watchlist_coverage(watch_list: DataFrame, channel_pulls: DataFrame) -> DataFrame:
    """Per watched id and extraction day: requested, returned by the API, flattened."""
    ids = watched_ids(watch_list)
    days = channel_pulls.agg(F.array_sort(F.collect_set("extraction_day")).alias("_days"))
    grid = ids.crossJoin(F.broadcast(days)).select("channel_id", F.explode("_days").alias("ExtractionDay"))
    requested = channel_pulls.select(
        F.col("extraction_day").alias("ExtractionDay"),
        F.explode(F.split("request_ids", ",")).alias("_id"),
    ).select("ExtractionDay", tx.trim_space(F.col("_id")).alias("channel_id")).distinct().withColumn("requested", F.lit(True))
    usable = _parse(channel_pulls, schemas.CHANNEL_RESPONSE).where((F.col("http_status") == 200) & _parsed_ok())
    returned = usable.select(F.col("extraction_day").alias("ExtractionDay"), F.explode("j.items.id").alias("channel_id")).where(
        F.col("channel_id").isNotNull()).distinct().withColumn("returned", F.lit(True))
    flattened = flatten_channel_pulls(channel_pulls).select(
        F.col("ChannelID").alias("channel_id"), "ExtractionDay").withColumn("flattened", F.lit(True))
    out = grid
    for part in (requested, returned, flattened):
        out = out.join(part, ["channel_id", "ExtractionDay"], "left")
    return out.select("channel_id", "ExtractionDay", *[F.coalesce(c, F.lit(False)).alias(c)
                                                      for c in ("requested", "returned", "flattened")])


def watchlist_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return watchlist_coverage(t.watch_list, t.channel_pulls)


WATCHLIST_COVERAGE_SQL = _CHANNEL_ELEMENTS_SQL + f""",
ids AS (SELECT DISTINCT {_trim_sql('channel_id')} AS id FROM watch_list),
days AS (SELECT DISTINCT extraction_day AS d FROM channel_pulls),
req AS (SELECT DISTINCT extraction_day AS d, {_trim_sql('x')} AS id
        FROM (SELECT extraction_day, unnest(string_split(request_ids, ',')) AS x FROM channel_pulls)),
ret AS (SELECT DISTINCT extraction_day AS d, id FROM e WHERE id IS NOT NULL),
fl AS (SELECT DISTINCT extraction_day AS d, id FROM r WHERE reason IS NULL)
SELECT ids.id AS channel_id, days.d AS ExtractionDay,
       EXISTS (SELECT 1 FROM req WHERE req.d = days.d AND req.id = ids.id) AS requested,
       EXISTS (SELECT 1 FROM ret WHERE ret.d = days.d AND ret.id = ids.id) AS returned,
       EXISTS (SELECT 1 FROM fl WHERE fl.d = days.d AND fl.id = ids.id) AS flattened
FROM ids CROSS JOIN days
"""
