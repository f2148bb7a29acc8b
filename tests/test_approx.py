from tests.compare import duck
from vidtally.plans import approx as a


def test_distinct_titles_within_5_percent(spark, sf001):
    got = {(r.ChannelID, r.ExtractionDay): r.titles for r in a.approx_distinct_titles_job(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT ChannelID, ExtractionDay, count(DISTINCT title) FROM drop_videos GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for ch, day, n in exact:
        est = got[(ch, day)]
        assert abs(est - n) <= 0.05 * n, (ch, day, est, n)


def test_daily_videos_within_2_percent(spark, sf001):
    got = {r.ExtractionDay: r.videos for r in a.approx_daily_active_videos_job(spark, sf001).collect()}
    exact = duck(sf001).execute("SELECT extraction_day, count(DISTINCT video_id) FROM video_pulls GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.02 * n


def test_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    rows = a.approx_view_gain_quantiles_job(spark, sf001).collect()
    gains = con.execute("""
        SELECT ExtractionDay, viewCount - lag(viewCount) OVER (PARTITION BY video_id ORDER BY ExtractionDay) AS g
        FROM video_variables""").fetchall()
    per_day = {}
    for d, g in gains:
        if g is not None:
            per_day.setdefault(d, []).append(g)
    assert {r.ExtractionDay for r in rows} == set(per_day)
    for r in rows:
        vals = per_day[r.ExtractionDay]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_heavy_hitters(spark, sf001):
    got = {r.word: r.est_count for r in a.approx_top_title_words_job(spark, sf001).collect()}
    counts = dict(duck(sf001).execute(r"""
        SELECT t, count(*) FROM (SELECT unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS t
        FROM drop_videos) GROUP BY 1""").fetchall())
    total = sum(counts.values())
    assert len(got) <= 100
    for w, c in counts.items():
        if c > 0.01 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.005 * total
        assert abs(est - counts[w]) <= 0.001 * total
