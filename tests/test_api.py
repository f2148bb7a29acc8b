import datetime as dt
import json

from vidtally.plans import ingest
from vidtally.sources.api import fetch_api_responses


class FakeApi:
    """A made-up API for the test: 2 channels, one with 120 uploads over 3 pages, one empty."""

    def __call__(self):
        uploads = {"UUaaaaaaaaaaaaaaaaaaaaaa": [f"vid{i:08d}" for i in range(120)], "UUbbbbbbbbbbbbbbbbbbbbbb": []}

        def fetch(req):
            if req["resource"] == "channels":
                items = [{"id": "UC" + p[2:], "snippet": {"title": "Chan " + p[2], "publishedAt": "2020-01-01T00:00:00Z"},
                          "statistics": {"viewCount": "10", "subscriberCount": "5", "videoCount": str(len(v))},
                          "contentDetails": {"relatedPlaylists": {"uploads": p}}} for p, v in uploads.items()]
                return 200, json.dumps({"items": items})
            if req["resource"] == "playlistItems":
                vids = uploads[req["playlistId"]]
                start = int(req.get("pageToken") or 0)
                page = vids[start:start + 50]
                body = {"items": [{"snippet": {"resourceId": {"videoId": v}}} for v in page]}
                if start + 50 < len(vids):
                    body["nextPageToken"] = str(start + 50)
                return 200, json.dumps(body)
            items = [{"id": v, "snippet": {"channelId": "UCaaaaaaaaaaaaaaaaaaaaaa", "publishedAt": "2021-01-01T00:00:00Z",
                                           "title": v, "description": ""},
                      "contentDetails": {"duration": "PT1M"}, "statistics": {"viewCount": "7"}}
                     for v in req["id"].split(",")]
            return 200, json.dumps({"items": items})

        return fetch


def test_fetch_walks_pages_and_batches_videos(spark, tmp_path):
    watch = spark.createDataFrame([("a", "UCaaaaaaaaaaaaaaaaaaaaaa"), ("b", "UCbbbbbbbbbbbbbbbbbbbbbb ")],
                                  "label string, channel_id string")
    day = dt.date(2025, 3, 1)
    out = str(tmp_path / "raw")
    got = {r.table: r.responses for r in fetch_api_responses(spark, watch, FakeApi(), out, day).collect()}
    assert got == {"channel_pulls": 1, "playlist_pages": 4, "video_pulls": 120}
    vp = spark.read.parquet(out + "/video_pulls")
    flat = ingest.flatten_video_pulls(vp)
    assert flat.count() == 120
    assert {r.duration for r in flat.select("duration").distinct().collect()} == {60}
