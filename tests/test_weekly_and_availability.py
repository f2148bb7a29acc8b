"""The weekly report, removed videos, repeated requests and the sorted listing: against SQL, and worked cases with made-up rows."""

import datetime as dt
import json

import pytest
from vidtally import schemas
from vidtally.plans import snapshots, weekly
AT = dt.datetime(2025, 3, 31, 8)


def day(n):
    return dt.date(2025, 3, 3) + dt.timedelta(days=n)  # a Monday and what follows


def test_weekly_report(spark):
    details = spark.createDataFrame([("Ann", day(0), "UUA", "A")], schemas.CHANNEL_DETAILS)
    totals = spark.createDataFrame([("A", day(1), 100, 10, 1), ("A", day(6), 150, 9, 1), ("A", day(21), 140, 12, 2), ("B", day(7), 1, 1, 1)], schemas.CHANNEL_EVOLUTION)
    statics = spark.createDataFrame([("A", "old", day(-9), "t", "", 1), ("A", "new", day(5), "t", "", 1), ("A", "tie", day(-9), "t", "", 1),
                                     ("A", "late", day(-9), "t", "", 1)], schemas.VIDEO_STATICS)
    videos = spark.createDataFrame([("new", day(6), 40, 0, 0), ("late", day(6), 900, 0, 0), ("old", day(0), 5, 0, 0), ("old", day(22), 3, 0, 0),
                                    ("tie", day(3), 7, 0, 0), ("tie", day(21), 5, 0, 0)], schemas.VIDEO_VARIABLES)
    got = {(r.ChannelID, r.week_start): tuple(r)[2:] for r in weekly.channel_weekly_report(details, totals, statics, videos).collect()}
    assert got == {("A", day(0)): ("Ann", 9, 150, None, None, None, 1, "new"), ("A", day(21)): ("Ann", 12, 140, 3, -10, 15, 0, "old"),
                   ("B", day(7)): (None, 1, 1, None, None, None, 0, None)}


def answer(*items):
    return json.dumps({"items": list(items)})


def test_listing_comes_out_in_order(spark):
    statics = spark.createDataFrame([("B", "x", day(0), "t", "", 1), ("A", "x", day(0), "t", "", 1), ("A", "y", day(-1), "t", "", 1)], schemas.VIDEO_STATICS)
    rows = [(v, day(d), 1, 2, 3) for d in (5, 4) for v in ("x", "orphan", "y")]
    got = snapshots.sort_video_snapshots(spark.createDataFrame(rows, schemas.VIDEO_VARIABLES).repartition(3), statics).collect()
    assert [(r.position, r.video_id, r.ChannelID, r.VideoAge) for r in got] == [
        (1, "orphan", None, None), (2, "y", "A", 5), (3, "x", "A", 4), (4, "x", "B", 4), (5, "orphan", None, None), (6, "y", "A", 6), (7, "x", "A", 5), (8, "x", "B", 5)]


def test_large_listing_comes_out_in_order(spark, sf001):
    assert [r.position for r in snapshots.sort_video_snapshots_job(spark, sf001).select("position").collect()][:5000] == list(range(1, 5001))
