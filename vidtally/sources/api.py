"""Calling the video platform's API from Spark tasks and storing raw responses.

A ``fetch`` function takes a request dict and returns ``(http_status, body)``.
It is created on the executors by a picklable factory, so each task opens its
own client.  Requests fan out over partitions:

- channel lookups: one request per batch of up to 50 ids;
- uploads playlists: one task walks a playlist's pages by ``nextPageToken``
  (the chain is sequential), different playlists in parallel;
- videos: one request per batch of up to 50 ids, split into one stored
  response per video.

Raw responses are written before anything reads them, so a retried or later
stage never calls the API again for the same day.
"""

from __future__ import annotations

import sys
import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidtally import schemas
from vidtally.plans import ingest
from vidtally.session import cut_lineage

Fetch = Callable[[dict], tuple[int, str]]
FetchFactory = Callable[[], Fetch]
PAGE_SIZE = 50


# Functions of this module run inside Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _now() -> pd.Timestamp:
    """The current instant, time-zone aware, so Spark stores it independently of session settings."""
    return pd.Timestamp.now(tz="UTC")


def _pull_id(*cols: str) -> F.Column:
    return F.xxhash64(*cols)


def _answer(fetch: Fetch, request: dict, attempts: int = 3) -> tuple[int, str]:
    """The API's answer to ``request``, asked again after a failure; the last failure is returned as it came."""
    for wait in range(attempts):
        status, body = fetch(request)
        if status == 200:
            break
        if wait + 1 < attempts:
            time.sleep(0.2 * 2 ** wait)
    return int(status), body


def _object(body: str) -> dict:
    try:
        found = json.loads(body)
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}


def fetch_channels(batches: DataFrame, factory: FetchFactory, day: dt.date) -> DataFrame:
    """One response per id batch: (pull_id, extraction_day, pulled_at, request_ids, http_status, body)."""
    out = T.StructType([T.StructField("request_ids", T.StringType()), T.StructField("pulled_at", T.TimestampType()),
                        T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())])

    def call(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = factory()
        for pdf in it:
            rows = []
            for ids in pdf["ids"]:
                status, body = _answer(fetch, {"resource": "channels", "id": ids, "part": "snippet,statistics,contentDetails"})
                rows.append((ids, _now(), status, body))
            yield pd.DataFrame(rows, columns=out.fieldNames())

    got = batches.select("ids").repartition(max(1, batches.sparkSession.sparkContext.defaultParallelism)).mapInPandas(
        call, out)
    return got.select(_pull_id("request_ids", "pulled_at").alias("pull_id"), F.lit(day).alias("extraction_day"),
                      "pulled_at", "request_ids", "http_status", "body")


def fetch_playlist_pages(playlists: DataFrame, factory: FetchFactory, day: dt.date) -> DataFrame:
    """Every page of each uploads playlist, following ``nextPageToken`` until it is absent or repeats."""
    out = T.StructType([T.StructField("playlist_id", T.StringType()), T.StructField("page_token", T.StringType()),
                        T.StructField("pulled_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
                        T.StructField("body", T.StringType())])

    def walk(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = factory()
        for pdf in it:
            for pid in pdf["playlist_id"]:
                token, seen = None, set()
                while True:
                    req = {"resource": "playlistItems", "playlistId": pid, "maxResults": PAGE_SIZE,
                           "part": "snippet"}
                    if token is not None:
                        req["pageToken"] = token
                    status, body = _answer(fetch, req)
                    yield pd.DataFrame([(pid, token, _now(), status, body)], columns=out.fieldNames())
                    token = _object(body).get("nextPageToken") if status == 200 else None
                    if not token or token in seen:
                        break
                    seen.add(token)

    got = playlists.select("playlist_id").distinct().repartition(
        max(1, playlists.sparkSession.sparkContext.defaultParallelism), "playlist_id").mapInPandas(walk, out)
    return got.select(
        _pull_id("playlist_id", "page_token", "pulled_at").alias("page_id"), "playlist_id",
        F.lit(day).alias("extraction_day"), "page_token", "pulled_at", "http_status", "body")


def fetch_videos(video_ids: DataFrame, factory: FetchFactory, day: dt.date, batch: int = PAGE_SIZE) -> DataFrame:
    """One response per requested video id, fetched in batches of ``batch`` ids.

    A batch that cannot be had, or read, gives each of its ids the status and body that came."""
    out = T.StructType([T.StructField("video_id", T.StringType()), T.StructField("pulled_at", T.TimestampType()),
                        T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())])

    def call(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = factory()
        for pdf in it:
            ids = list(pdf["video_id"])
            for i in range(0, len(ids), batch):
                chunk = ids[i:i + batch]
                status, body = _answer(fetch, {"resource": "videos", "id": ",".join(chunk),
                                               "part": "snippet,contentDetails,statistics"})
                at, found = _now(), _object(body).get("items")
                if status == 200 and isinstance(found, list):
                    items = {item.get("id"): item for item in found}
                    rows = [(v, at, status, json.dumps({"kind": "videoListResponse", "items": [items[v]] if v in items else []}))
                            for v in chunk]
                else:
                    rows = [(v, at, status, body) for v in chunk]
                yield pd.DataFrame(rows, columns=out.fieldNames())

    n = max(1, video_ids.sparkSession.sparkContext.defaultParallelism)
    got = video_ids.select("video_id").distinct().repartition(n, "video_id").mapInPandas(call, out)
    return got.select(_pull_id("video_id", "pulled_at").alias("pull_id"), "video_id",
                      F.lit(day).alias("extraction_day"), "pulled_at", "http_status", "body")


def _store(got: DataFrame, root: str, table: str, request: list[str]) -> None:
    """Write what was answered to ``table``, and failed requests with their status and body to ``failed_requests``."""
    got = cut_lineage(got, "fetch")
    _write_day(got.where(F.col("http_status") == 200).drop("http_status"), f"{root}/{table}")
    failed = got.where(F.col("http_status") != 200).select(
        F.concat_ws(" ", *request).alias("request"), "pulled_at", "http_status", "body", "extraction_day")
    _write_day(failed, f"{root}/failed_requests/{table}")


def _write_day(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extraction_day")
     .parquet(path))


def fetch_api_responses(spark: SparkSession, watch_list: DataFrame, factory: FetchFactory, out_root: str,
                        day: dt.date) -> DataFrame:
    """Fetch one day's raw responses for the watched channels, their uploads and their videos.

    Writes ``channel_pulls``, ``playlist_pages`` and ``video_pulls`` under
    ``out_root`` (partitioned by extraction_day; a rerun replaces the day) and
    returns (table, responses) for the day."""
    root = out_root.rstrip("/")
    _write_day(fetch_channels(ingest.channel_id_batches(watch_list), factory, day), f"{root}/channel_pulls")
    day_filter = F.col("extraction_day") == F.lit(day)
    cp = spark.read.schema(schemas.CHANNEL_PULLS).parquet(f"{root}/channel_pulls").where(day_filter)
    playlists = ingest.flatten_channel_pulls(cp).select(F.col("UploadPlaylist").alias("playlist_id")).where(
        F.col("playlist_id").isNotNull())
    _store(fetch_playlist_pages(playlists, factory, day), root, "playlist_pages", ["playlist_id", "page_token"])
    pp = spark.read.schema(schemas.PLAYLIST_PAGES).parquet(f"{root}/playlist_pages").where(day_filter)
    ids = ingest.playlist_video_ids(pp).select("video_id").distinct()
    _store(fetch_videos(ids, factory, day), root, "video_pulls", ["video_id"])
    counts = []
    for name, schema in (("channel_pulls", schemas.CHANNEL_PULLS), ("playlist_pages", schemas.PLAYLIST_PAGES),
                         ("video_pulls", schemas.VIDEO_PULLS)):
        counts.append((name, spark.read.schema(schema).parquet(f"{root}/{name}").where(day_filter).count()))
    return spark.createDataFrame(counts, "table string, responses long")
