import pytest

from tests.compare import assert_same
from vidtally.plans import ingest as g

CASES = [
    (g.watchlist_entries_job, g.WATCHLIST_ENTRIES_SQL),
    (g.channel_id_batches_job, g.CHANNEL_ID_BATCHES_SQL),
    (g.flatten_channel_pulls_job, g.FLATTEN_CHANNEL_PULLS_SQL),
    (g.channel_pull_rejects_job, g.CHANNEL_PULL_REJECTS_SQL),
    (g.flatten_video_pulls_job, g.FLATTEN_VIDEO_PULLS_SQL),
    (g.video_pull_rejects_job, g.VIDEO_PULL_REJECTS_SQL),
    (g.pull_durations_job, g.PULL_DURATIONS_SQL),
    (g.playlist_video_ids_job, g.PLAYLIST_VIDEO_IDS_SQL),
    (g.playlist_vs_pulls_job, g.PLAYLIST_VS_PULLS_SQL),
    (g.playlist_chain_walk_job, g.PLAYLIST_CHAIN_WALK_SQL),
    (g.watchlist_coverage_job, g.WATCHLIST_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_chain_walk_odd_chains(spark, tmp_path):
    """Made-up page chains: a loop, a missing page, an unparsable page, a retried page, an orphan page."""
    import datetime as dt
    import json

    from vidtally import schemas
    from vidtally.plans import ingest as g

    day = dt.date(2025, 3, 1)
    t0 = dt.datetime(2025, 3, 1, 8)

    def page(pid, playlist, token, nxt, vids, minutes=0, raw=None):
        body = raw if raw is not None else json.dumps(
            {"items": [{"snippet": {"resourceId": {"videoId": v}}} for v in vids], "pageInfo": {"totalResults": 9},
             **({"nextPageToken": nxt} if nxt else {})})
        return (pid, playlist, day, token, t0 + dt.timedelta(minutes=minutes), body)

    rows = [
        page(1, "UUloop", None, "a", ["v1"]), page(2, "UUloop", "a", "b", ["v2"]), page(3, "UUloop", "b", "a", ["v3"]),
        page(4, "UUgap", None, "x", ["v1", "v1"]), page(5, "UUgap", "y", None, ["v9"]),
        page(6, "UUbad", None, "p", ["w1"]), page(7, "UUbad", "p", None, [], raw='{"items": [ {"snip'),
        page(8, "UUretry", None, "t", ["r1"]), page(9, "UUretry", "t", None, ["r2"]),
        page(10, "UUretry", "t", None, ["r3", "r2"], minutes=5),
        page(11, "UUnostart", "q", None, ["z"]),
        page(12, "UUempty", None, None, []),
    ]
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.compare import assert_same

    folder = tmp_path / "pages"
    folder.mkdir()
    path = str(folder / "playlist_pages.parquet")
    cols = list(zip(*rows))
    pq.write_table(pa.table({
        "page_id": pa.array(cols[0], pa.int64()), "playlist_id": pa.array(cols[1]),
        "extraction_day": pa.array(cols[2], pa.date32()), "page_token": pa.array(cols[3], pa.string()),
        "pulled_at": pa.array(cols[4], pa.timestamp("us", tz="UTC")), "body": pa.array(cols[5]),
    }), path)
    pages = spark.read.schema(schemas.PLAYLIST_PAGES).parquet(path)
    got = {r.playlist_id: (r.pages, r.videos, r.complete) for r in g.playlist_chain_walk(pages).collect()}
    assert got == {"UUloop": (3, 3, False), "UUgap": (1, 1, False), "UUbad": (1, 1, False),
                   "UUretry": (2, 3, True), "UUempty": (1, 0, True)}
    assert_same(g.playlist_chain_walk(pages), str(folder), g.PLAYLIST_CHAIN_WALK_SQL)


@pytest.mark.parametrize("body,reason", [
    ('{"items": []}', "no_items"), ('{"items": []}, "a": 1', "bad_json"), ('{"items": []}]', "bad_json"), ('{"items": [ {"snip', "bad_json"), ("", "bad_json"),
    (' {"items": []} \n', "no_items"), ('{"items": []}{}', "bad_json"), ("[]", "no_items"), ("5", "no_items"), ("{'items': []}", "bad_json"), (None, "bad_json"),
    ('{"items": 5}', "no_items"), ('{"items": [{}]}', "missing_field")])
def test_which_bodies_are_json(spark, body, reason):
    pulls = spark.createDataFrame([(1, "v", None, None, body)], g.schemas.VIDEO_PULLS)
    assert [r.reason for r in g.video_pull_rejects(pulls).collect()] == [reason]


def test_channels_that_hide_their_subscribers(spark):
    """Made-up answers: a hidden count, an unreadable one, and a missing view count."""
    import datetime as dt
    import json

    def channel(name, **counts):
        return {"id": name, "snippet": {"title": name, "publishedAt": "2020-01-01T00:00:00Z"}, "statistics": {"viewCount": "7", "videoCount": "2"} | counts,
                "contentDetails": {"relatedPlaylists": {"uploads": "UU"}}}

    items = [channel("hidden"), channel("shown", subscriberCount="5"), channel("odd", subscriberCount="5k"), channel("bad", viewCount=None)]
    pulls = spark.createDataFrame([(1, dt.date(2025, 3, 1), dt.datetime(2025, 3, 1), "", 200, json.dumps({"items": items}))], g.schemas.CHANNEL_PULLS)
    assert {r.ChannelID: (r.views, r.subscribers, r.videoNr) for r in g.flatten_channel_pulls(pulls).collect()} == {"hidden": (7, 0, 2), "shown": (7, 5, 2)}
    assert {(r.ChannelID, r.reason) for r in g.channel_pull_rejects(pulls).collect()} == {("odd", "bad_number"), ("bad", "missing_field")}


def test_each_body_is_parsed_once(spark, sf0001):
    from tests.test_plans import plan_of

    plan = plan_of(g.video_pull_rejects_job(spark, sf0001))
    assert plan.split("(1)")[-1].count("from_json") <= 6  # known and other shape, each named in the plan's input and output
