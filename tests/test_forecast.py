import statistics

from tests.compare import duck
from vidtally.plans import forecast as fc


def _truth(con, table, key, value, days):
    return dict(con.execute(f"SELECT {key}, {value} FROM {table} WHERE ExtractionDay = ?", [days]).fetchall())


def test_subscriber_forecast_beats_carry_forward(spark, sf001):
    con = duck(sf001)
    last = con.execute("SELECT max(ExtractionDay) FROM channel_evolution").fetchall()[0][0]
    import datetime as dt

    anchor = last - dt.timedelta(days=7)
    pred = {r.ChannelID: r.predicted for r in fc.subscriber_forecast_job(spark, sf001).collect()}
    at_t, at_a = _truth(con, "channel_evolution", "ChannelID", "subscribers", last), _truth(
        con, "channel_evolution", "ChannelID", "subscribers", anchor)
    both = set(at_t) & set(at_a)
    assert set(pred) == both
    mae = sum(abs(pred[c] - at_t[c]) for c in both) / len(both)
    base = sum(abs(at_a[c] - at_t[c]) for c in both) / len(both)
    assert mae <= base
    assert all(p >= 0 for p in pred.values())


def test_views_forecast_beats_two_point_trend(spark, sf001):
    import datetime as dt

    con = duck(sf001)
    last = con.execute("SELECT max(ExtractionDay) FROM video_variables").fetchall()[0][0]
    anchor = last - dt.timedelta(days=7)
    pred = {r.video_id: r.predicted for r in fc.views_forecast_job(spark, sf001).collect()}
    rows = con.execute("""
        SELECT video_id, ExtractionDay, viewCount FROM video_variables WHERE ExtractionDay <= ?
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ExtractionDay DESC) <= 2""", [anchor]).fetchall()
    hist = {}
    for v, d, c in rows:
        hist.setdefault(v, []).append((d, c))
    at_t = _truth(con, "video_variables", "video_id", "viewCount", last)
    at_a = _truth(con, "video_variables", "video_id", "viewCount", anchor)
    both = set(at_t) & set(at_a)
    assert set(pred) == both
    base = {}
    for v in both:
        pts = sorted(hist[v])
        if len(pts) == 2:
            (d0, c0), (d1, c1) = pts
            base[v] = c1 + 7 * (c1 - c0) / (d1 - d0).days
        else:
            base[v] = at_a[v]
    med = statistics.median(abs(pred[v] - at_t[v]) for v in both)
    med_base = statistics.median(abs(base[v] - at_t[v]) for v in both)
    assert med <= med_base + 1e-9
    assert all(p >= 0 for p in pred.values())
