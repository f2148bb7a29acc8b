"""Stops, repeated loads, failed requests and odd bodies, with answers worked out by hand.

All rows and responses here are made up for the tests."""

import datetime as dt
import gc
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from vidtally import schemas
from vidtally.functions.dates import duration_seconds
from vidtally.functions.numbers import decimal_int, drop_counter
from vidtally.plans import approx, drops, ingest
from vidtally.session import checkpoint_dir, cut_lineage
from vidtally.sources.api import fetch_api_responses
from vidtally.streaming.drop_loader import DROP_FILE_ROWS

DAY = dt.date(2025, 3, 1)


def sheet_rows(spark, name, channels):
    """Rows of one drop file: a channel each, without views where the value is None."""
    rows = [{"sheet": "channels", "drop_file": name, "sheet_row": 2 + k, "file_modified": dt.datetime(2025, 3, 1, 9), "ChannelName": c,
             "CreatedOn": DAY, "views": v, "subscribers": 1, "videoNr": 1, "UploadPlaylist": "U", "ChannelID": c, "ExtractionDay": DAY}
            for k, (c, v) in enumerate(channels)]
    return spark.createDataFrame([tuple(r.get(f) for f in DROP_FILE_ROWS.fieldNames()) for r in rows], DROP_FILE_ROWS)


BODIES = {"{\"items\":[]}": "no_items", "[]": "no_items", "{\"items\":{}}": "no_items", "{\"items\":[]} and more": "bad_json",
          "{\"items\":[": "bad_json", "": "bad_json", "{}": "no_items"}


def test_reject_reasons_of_odd_bodies(spark):
    at = dt.datetime(2025, 3, 1)
    pulls = spark.createDataFrame([(k, b, DAY, at, b) for k, b in enumerate(BODIES)], schemas.VIDEO_PULLS)
    assert {r.pull_id: r.reason for r in ingest.video_pull_rejects(pulls).collect()} == dict(enumerate(BODIES.values()))


def test_numbers_and_durations_end_where_they_end(spark):
    row = spark.range(1).select(decimal_int(F.lit("12\n")), drop_counter(F.lit("12.0\n")), duration_seconds(F.lit("PT15M\n")),
                                decimal_int(F.lit("12")), drop_counter(F.lit("12.0")), duration_seconds(F.lit("PT15M"))).first()
    assert tuple(row) == (None, None, 0, 12, 12, 900)


class FailingApi:
    """A made-up API with 60 channels that fails for one page and one batch of videos."""

    def __call__(self):
        def fetch(req):
            if req["resource"] == "channels":
                return 200, json.dumps({"items": [
                    {"id": c, "snippet": {"title": c, "publishedAt": "2020-01-01T00:00:00Z"}, "contentDetails": {"relatedPlaylists": {"uploads": "U" + c}},
                     "statistics": {"viewCount": "1", "subscriberCount": "1", "videoCount": "1"}} for c in req["id"].split(",")]})
            if req["resource"] == "playlistItems":
                if req.get("pageToken"):
                    return 503, "page failed"
                more = {"nextPageToken": "2"} if req["playlistId"] == "UUC00" else {}
                return 200, json.dumps({"items": [{"snippet": {"resourceId": {"videoId": "v" + req["playlistId"]}}}], **more})
            return 503, "videos failed"
        return fetch


def test_failed_requests_are_kept_apart(spark, tmp_path):
    watch = spark.createDataFrame([(f"c{k}", f"UC{k:02d}") for k in range(60)], "label string, channel_id string")
    got = {r.table: r.responses for r in fetch_api_responses(spark, watch, FailingApi(), str(tmp_path), DAY).collect()}
    assert got == {"channel_pulls": 2, "playlist_pages": 60, "video_pulls": 0}
    pages, videos = (spark.read.parquet(f"{tmp_path}/failed_requests/{t}") for t in ("playlist_pages", "video_pulls"))
    failed = pages.unionByName(videos)
    assert {(r.body, r.http_status): r["count"] for r in failed.groupBy("body", "http_status").count().collect()} == {
        ("page failed", 503): 1, ("videos failed", 503): 60}


def test_intermediate_results_are_deleted(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    gc.collect()
    before = set(os.listdir(folder))
    kept = cut_lineage(spark.range(10))
    (own,) = set(os.listdir(folder)) - before
    del kept
    for _ in range(50):
        gc.collect()
        spark._jvm.System.gc()
        if own not in os.listdir(folder):
            return
        time.sleep(0.2)
    raise AssertionError("still there")


def test_null_place_counts_in_file_contents(spark):
    one, two = (sheet_rows(spark, n, [("a", 1)]) for n in ("Extraction_2025-03-01.xlsx", "Extraction_2025-03-01 (1).xlsx"))
    one, two = one.withColumn("subscribers", F.lit(None).cast("long")), two.withColumn("views", F.lit(None).cast("long"))
    sheets = one.union(two).select(*schemas.DROP_CHANNELS.fieldNames())
    assert [r.identical for r in drops.resent_drop_files(sheets, spark.createDataFrame([], schemas.DROP_VIDEOS)).collect()] == [False]


def test_title_estimate_does_not_depend_on_layout(spark):
    rows = spark.range(20000).select(F.lit("c").alias("ChannelID"), F.lit(DAY).alias("ExtractionDay"), F.concat(F.lit("t"), F.col("id")).alias("title"))
    found = {approx.approx_distinct_titles(r).first().titles for r in (rows.repartition(1), rows.repartition(7), rows.orderBy(F.desc("title")))}
    assert len(found) == 1
