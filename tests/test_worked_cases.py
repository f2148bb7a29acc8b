"""Hand-worked cases with small made-up tables, including odd rows."""

import datetime as dt

from vidtally import schemas
from vidtally.plans import drops, reports, snapshots
from vidtally.operators.words import cloud_word_counts

D = dt.date


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_channel_long_table(spark):
    ce = df(spark, [("A", D(2023, 1, 1), 100, 10, 1), ("A", D(2023, 1, 2), 150, 9, 1), ("A", D(2023, 1, 5), 210, 12, 2),
                    ("B", D(2023, 1, 1), 5, 5, 5), ("B", D(2023, 1, 3), 4, 5, 5)], schemas.CHANNEL_EVOLUTION)
    cd = df(spark, [("Chan A", D(2022, 1, 1), "UUA", "A")], schemas.CHANNEL_DETAILS)
    rows = {(r.ChannelID, r.ExtractionDay, r.Attribute, r.AnalysisType): r.Values
            for r in snapshots.channel_over_time(ce, cd).collect()}
    a = {k: v for k, v in rows.items() if k[0] == "A"}
    b = {k: v for k, v in rows.items() if k[0] == "B"}
    assert len(a) == 8 * 3 - 4 and len(b) == 7 * 2 - 4
    assert a[("A", D(2023, 1, 2), "subscribers", "Evolution")] == -1
    assert a[("A", D(2023, 1, 5), "DaysDelta", "Evolution")] == 3
    assert a[("A", D(2023, 1, 1), "Age", "Evolution")] == 365 / 365.25
    assert ("A", D(2023, 1, 1), "views", "Evolution") not in a
    assert sum(v for k, v in a.items() if k[2] == "views" and k[3] == "Evolution") == 110
    assert not any(k[2] == "Age" for k in b)


def test_video_long_table_with_orphan(spark):
    vv = df(spark, [("v1", D(2023, 1, 1), 10, 1, 0), ("v1", D(2023, 1, 4), 25, 1, 2),
                    ("v9", D(2023, 1, 1), 5, 0, 0), ("v9", D(2023, 1, 2), 7, 0, 0)], schemas.VIDEO_VARIABLES)
    vs = df(spark, [("C", "v1", D(2022, 12, 30), "t", "d", 60)], schemas.VIDEO_STATICS)
    rows = snapshots.video_over_time(vv, vs).collect()
    v1 = {(r.ExtractionDay, r.Attribute, r.AnalysisType): r.Values for r in rows if r.video_id == "v1"}
    v9 = [r for r in rows if r.video_id == "v9"]
    assert len(v1) == 12 and len(v9) == 6
    assert v1[(D(2023, 1, 4), "VideoAge", "Evolution")] == 3
    assert v1[(D(2023, 1, 4), "viewCount", "Evolution")] == 15
    assert all(r.ChannelID is None and r.AnalysisType == "Actuals" for r in v9)


def test_calendar_change_example(spark):
    ce = df(spark, [("A", D(2023, 1, 1), 100, 0, 0), ("A", D(2023, 1, 2), 150, 0, 0), ("A", D(2023, 1, 5), 210, 0, 0),
                    ("B", D(2023, 1, 1), 0, 0, 0), ("B", D(2023, 1, 2), 0, 0, 0), ("B", D(2023, 1, 3), 40, 0, 0),
                    ("B", D(2023, 1, 5), 50, 0, 0)], schemas.CHANNEL_EVOLUTION)
    got = {(r.ChannelID, r.ExtractionDay): (r.value, r.NetDiff, r.PercChange)
           for r in snapshots.calendar_change(ce, "views").collect()}
    assert got[("A", D(2023, 1, 3))] == (None, None, 0.0)
    assert got[("A", D(2023, 1, 5))][1] is None
    assert abs(got[("A", D(2023, 1, 5))][2] - 0.4) < 1e-12
    assert got[("B", D(2023, 1, 2))] == (0, 0, None)
    assert got[("B", D(2023, 1, 3))] == (40, 40, None)
    assert got[("B", D(2023, 1, 5))] == (50, 10, 0.25)


def test_first_row_and_new_videos(spark):
    dv = df(spark, [
        ("Extraction_2023-01-02.xlsx", 2, dt.datetime(2023, 1, 2), "C", "v1", D(2022, 1, 1), "new", None, 5,
         D(2023, 1, 2), "1", "0", "0"),
        ("Extraction_2023-01-01.xlsx", 9, dt.datetime(2023, 1, 1), "C", "v1", D(2022, 1, 1), "old", None, 5,
         D(2023, 1, 1), "1", "0", "0"),
        ("Extraction_2023-01-01.xlsx", 3, dt.datetime(2023, 1, 1), "C", "v2", D(2022, 1, 1), "x", "d", 5,
         D(2023, 1, 1), "1.0", "0", "0"),
    ], schemas.DROP_VIDEOS)
    first = {r.video_id: r.title for r in drops.first_video_statics(dv).collect()}
    assert first == {"v1": "old", "v2": "x"}
    stored = df(spark, [("OTHER", "v1", D(2022, 1, 1), "t", "d", 1)], schemas.VIDEO_STATICS)
    assert [r.video_id for r in drops.new_videos(dv, stored).collect()] == ["v2"]


def test_engagement_groups_look_alikes_and_drops_null_descr(spark):
    vv = df(spark, [("v1", D(2023, 1, 1), 10, 1, 1), ("v2", D(2023, 1, 1), 20, 3, 1), ("v3", D(2023, 1, 1), 5, 0, 0)],
            schemas.VIDEO_VARIABLES)
    vs = df(spark, [("C", "v1", D(2022, 1, 1), "t", "d", 1), ("C", "v2", D(2022, 1, 1), "t", "d", 1),
                    ("C", "v3", D(2022, 1, 1), "t3", None, 1)], schemas.VIDEO_STATICS)
    cd = df(spark, [("Chan", D(2020, 1, 1), "UU", "C")], schemas.CHANNEL_DETAILS)
    rows = reports.video_engagement(vv, vs, cd, D(2023, 1, 1), ["All"]).collect()
    assert len(rows) == 1 and rows[0].viewCount == 15.0 and rows[0].titles_shown == 1
    assert reports.video_engagement(vv, vs, cd, D(2023, 1, 1), []).count() == 0
    assert reports.video_engagement(vv, vs, cd, D(2023, 1, 1), ["chan"]).count() == 0


def test_word_cloud_rules(spark):
    texts = spark.createDataFrame([("gato gatos gatos class 2023 the",)], "t string")
    got = {r["word"]: r["count"] for r in cloud_word_counts(texts, "t").collect()}
    assert got == {"gato": 3, "class": 1}
    texts = spark.createDataFrame([("Hola de LINK",), ("hola, de, linkedin",)], "t string")
    got = {r["word"]: r["count"] for r in cloud_word_counts(texts, "t").collect()}
    assert got == {"hola": 2, "url": 1, "de": 1, "urledin": 1}


def test_top_videos_ties_by_id_with_hot_channel(spark):
    vv = df(spark, [(f"v{i:03d}", D(2023, 1, 1), 100 if i % 2 else 50, 0, 0) for i in range(300)],
            schemas.VIDEO_VARIABLES)
    vs = df(spark, [("HOT", f"v{i:03d}", D(2022, 1, 1), f"t{i}", "", 1) for i in range(300)], schemas.VIDEO_STATICS)
    got = [r.video_id for r in reports.top_videos_by_views(vv, vs, D(2023, 1, 1), 5).orderBy("rank").collect()]
    assert got == ["v001", "v003", "v005", "v007", "v009"]


def test_drop_rule_checks(spark):
    f, t = "Extraction_2023-01-01.xlsx", dt.datetime(2023, 1, 1)
    rows = [
        (f, 2, t, "C", "v1", D(2022, 1, 1), "ok", None, 5, D(2023, 1, 1), "12.0", "0", "1"),
        (f, 3, t, None, "v2", D(2022, 1, 1), "x" * 101, "d", 5, D(2023, 1, 1), "12a", "0", "1"),
        (f, 4, t, "C", "v3", D(2022, 1, 1), "t", "d", 5, D(2023, 1, 1), "12.5", None, "1"),
        (f, 5, t, "C", "v3", D(2022, 1, 1), "t", "d", 5, D(2023, 1, 1), "1", "2", "3"),
    ]
    dv = df(spark, rows, schemas.DROP_VIDEOS)
    dc = df(spark, [(f, 2, t, "N" * 51, D(2020, 1, 1), 1, None, 1, "UU", "C", D(2023, 1, 1))], schemas.DROP_CHANNELS)
    got = {(r.sheet, r.sheet_row, r.rule) for r in drops.drop_constraint_violations(dc, dv).collect()}
    assert got == {
        ("channels", 2, "null"), ("channels", 2, "too_long"),
        ("videos", 3, "null"), ("videos", 3, "too_long"), ("videos", 3, "bad_number"),
        ("videos", 4, "null"), ("videos", 4, "bad_number"), ("videos", 4, "duplicate_key"),
        ("videos", 5, "duplicate_key"),
    }


def test_late_and_straddling_files(spark):
    rows = [
        ("Extraction_2023-01-02.xlsx", 2, dt.datetime(2023, 1, 2, 8), "C", "v1", D(2022, 1, 1), "t", "d", 1,
         D(2023, 1, 2), "1", "1", "1"),
        ("Extraction_2023-01-02.xlsx", 3, dt.datetime(2023, 1, 2, 8), "C", "v2", D(2022, 1, 1), "t", "d", 1,
         D(2023, 1, 3), "1", "1", "1"),
        ("Extraction_2023-01-01.xlsx", 2, dt.datetime(2023, 1, 4, 9), "C", "v1", D(2022, 1, 1), "t", "d", 1,
         D(2023, 1, 1), "1", "1", "1"),
    ]
    dv = df(spark, rows, schemas.DROP_VIDEOS)
    dc = df(spark, [], schemas.DROP_CHANNELS)
    late = {r.drop_file: (r.lag_days, r.out_of_order) for r in drops.late_drops(dc, dv).collect()}
    assert late == {"Extraction_2023-01-02.xlsx": (0, False), "Extraction_2023-01-01.xlsx": (3, True)}
    shifted = [(r.drop_file, r.rows, r.shifted) for r in drops.midnight_straddle_rows(dc, dv).collect()]
    assert shifted == [("Extraction_2023-01-02.xlsx", 2, 1)]
