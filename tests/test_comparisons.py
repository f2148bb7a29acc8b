"""Comparisons with what is usual, against SQL over the whole tables and worked cases with made-up rows."""

import datetime as dt
import random
import statistics

import pytest

from tests.compare import assert_same
from vidtally import schemas
from vidtally.operators.medians import group_medians
from vidtally.plans import comparisons as c

CASES = [(c.video_age_benchmark_job, c.VIDEO_AGE_BENCHMARK_SQL), (c.title_word_performance_job, c.TITLE_WORD_PERFORMANCE_SQL),
         (c.title_change_effect_job, c.TITLE_CHANGE_EFFECT_SQL)]


def day(n):
    return dt.date(2025, 3, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_medians_of_uneven_groups(spark):
    """One group with most rows, many equal values, a NULL, and a group of one."""
    rng = random.Random(1)
    rows = [("big", rng.choice([0, 0, 7, rng.randint(0, 10 ** 12)])) for _ in range(3001)] + [("two", 1), ("two", 4), ("one", -3), ("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(9)
    got = {r.g: (r.n, r["median"]) for r in group_medians(df, ["g"], "v").collect()}
    big = [v for g, v in rows if g == "big"]
    assert got == {"big": (3001, statistics.median(big)), "two": (2, 2.5), "one": (1, -3.0)}
    assert group_medians(df.limit(0), ["g"], "v").count() == 0


def test_age_benchmark(spark):
    videos = [("A", "v1", day(0)), ("A", "v2", day(1)), ("A", "v3", day(2)), ("A", "v4", day(2)), ("B", "v1", day(3)), ("B", "w", day(1))]
    vs = spark.createDataFrame([(ch, v, d, "t", "", 1) for ch, v, d in videos], schemas.VIDEO_STATICS)
    views = [("v1", 3, 10), ("v2", 4, 30), ("v3", 5, 10), ("v4", 5, 50), ("w", 9, 5), ("unknown", 3, 1)]
    vv = spark.createDataFrame([(v, day(d), n, 0, 0) for v, d, n in views], schemas.VIDEO_VARIABLES)
    got = {(r.ChannelID, r.video_id): (r.VideoAge, r.peers, r.peer_median, r.rank) for r in c.video_age_benchmark(vv, vs).collect()}
    assert got == {("A", "v1"): (3, 3, 30.0, 3), ("A", "v2"): (3, 3, 10.0, 2), ("A", "v3"): (3, 3, 30.0, 3), ("A", "v4"): (3, 3, 10.0, 1),
                   ("B", "v1"): (0, 0, None, 1), ("B", "w"): (8, 0, None, 1)}


def test_title_words(spark):
    vs = spark.createDataFrame([("A", "1", day(0), "Gato gato café", "", 1), ("A", "2", day(0), "gato a", "", 1), ("A", "3", day(0), None, "", 1),
                                ("Z", "4", day(0), "gato", "", 1), ("A", "5", day(0), "unseen", "", 1)], schemas.VIDEO_STATICS)
    vv = spark.createDataFrame([("1", day(1), 99, 0, 0), ("1", day(2), 10, 0, 0), ("2", day(1), 40, 0, 0), ("3", day(1), 20, 0, 0),
                                ("4", day(1), 0, 0, 0)], schemas.VIDEO_VARIABLES)
    assert {r.term: (r.videos, r.score) for r in c.title_word_performance(vs, vv).collect()} == {"gato": (2, 1.25), "café": (1, 0.5)}


def test_title_change_effect(spark):
    def row(d, title, views, sheet_row=2):
        return (f"Extraction_{day(d)}.xlsx", sheet_row, dt.datetime(2025, 3, 1), "C", "v", day(0), title, None, 1, day(d), views, "0", "0")

    rows = [row(0, "a", "0"), row(3, "a", "100"), row(5, "a", None), row(6, "a", "160.0"), row(6, "a", "999", 3), row(8, "b", "x"), row(9, "b", "200"),
            row(14, "b", "150"), row(15, "b", "7"), row(30, "a", "9")]
    got = c.title_change_effect(spark.createDataFrame(rows, schemas.DROP_VIDEOS)).orderBy("ExtractionDay").collect()
    assert [tuple(r) for r in got] == [("v", day(8), "a", "b", 20.0, -10.0), ("v", day(30), "b", "a", None, None)]
