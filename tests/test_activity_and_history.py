"""Gains by age, unusual days, versions and promoted sites: against SQL, and worked cases with made-up rows."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same
from vidtally import schemas
from vidtally.plans import activity, history

CASES = [(activity.catalogue_views_job, activity.CATALOGUE_VIEWS_SQL), (activity.unusual_view_days_job, activity.UNUSUAL_VIEW_DAYS_SQL),
         (history.video_history_job, history.VIDEO_HISTORY_SQL), (history.promoted_sites_job, history.PROMOTED_SITES_SQL)]
AT = dt.datetime(2025, 3, 31, 8)


def day(n):
    return dt.date(2025, 3, 1) + dt.timedelta(days=n)


def drop(video, d, title, descr, sheet_row=2):
    return (f"Extraction_{day(d)}.xlsx", sheet_row, AT, "C", video, day(0), title, descr, 5, day(d), "1", "0", "0")


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_catalogue_views(spark):
    statics = spark.createDataFrame([("C", v, day(d), "t", "", 1) for v, d in [("new", 9), ("old", -400), ("late", 5), ("first", 0)]], schemas.VIDEO_STATICS)
    counts = spark.createDataFrame([("first", day(0), 50, 0, 0), ("first", day(8), 80, 0, 0), ("old", day(8), 999, 0, 0), ("old", day(10), 989, 0, 0),
                                    ("new", day(10), 40, 0, 0), ("late", day(10), 7, 0, 0), ("first", day(10), 80, 0, 0)], schemas.VIDEO_VARIABLES)
    got = {tuple(r)[1:] for r in activity.catalogue_views(counts, statics).collect()}
    assert got == {(day(8), "month", 1, 30, 1.0), (day(10), "week", 1, 40, 40 / 30), (day(10), "month", 1, 0, 0.0), (day(10), "older", 1, -10, -10 / 30)}


def test_unusual_days(spark):
    views = [0, 10, 20, 31, 41, 50, 60, 200, 210, 230]  # the last gain is over two days
    rows = [("v", day(k + (k == 9)), n, 0, 0) for k, n in enumerate(views)]
    got = activity.unusual_view_days(spark.createDataFrame(rows, schemas.VIDEO_VARIABLES)).collect()
    assert [tuple(r) for r in got] == [("v", day(7), 140.0, 10.0, 0.0)]


def test_versions(spark):
    def pull(k, video, d, title):
        item = {"snippet": {"channelId": "C", "publishedAt": "2020-01-01T00:00:00Z", "title": title, "description": ""}, "statistics": {"viewCount": "1"},
                "contentDetails": {"duration": "PT5S"}}
        return (k, video, day(d), AT, json.dumps({"items": [item]}))

    drops = [drop("v", 0, "a", None), drop("v", 0, "x", "later row", 3), drop("v", 1, "a", ""), drop("v", 4, "b", None), drop("v", 5, "a", None)]
    got = history.video_history(spark.createDataFrame(drops, schemas.DROP_VIDEOS), spark.createDataFrame(
        [pull(1, "v", 5, "ignored"), pull(2, "v", 7, "a"), pull(3, "w", 7, "w")], schemas.VIDEO_PULLS)).orderBy("video_id", "version").collect()
    assert [tuple(r) for r in got] == [("v", 1, day(0), day(3), "a", "", 5, 2), ("v", 2, day(4), day(4), "b", "", 5, 1), ("v", 3, day(5), None, "a", "", 5, 2),
                                       ("w", 1, day(7), None, "w", "", 5, 1)]


def test_sites(spark):
    texts = ["HTTPS://www.Shop.example/x?y=http://no.example www.blog.example. (http://a-b.example:80) xhttp://no.example", "see www.shop.example", None,
             "http:// www. nothing", "http://www.www.example…"]
    drops = spark.createDataFrame([drop(f"v{k % 4}", k, "t", t) for k, t in enumerate(texts)] * 2, schemas.DROP_VIDEOS)
    got = {r.site: (r.videos, r.first_day, r.last_day) for r in history.promoted_sites(drops).collect()}
    assert got == {"shop.example": (2, day(0), day(1)), "blog.example": (1, day(0), day(0)), "a-b.example": (1, day(0), day(0)), "no.example": (1, day(0), day(0)),
                   "www.example": (1, day(4), day(4))}


def test_texts_are_shuffled_once(spark, sf0001):
    plan = history.video_history_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Union")[0].count("Exchange") == 1
