import datetime as dt
import os

from tests.compare import spark_rows
from vidtally import schemas
from vidtally.plans.incremental import read_long_table, refresh_video_over_time, write_long_table
from vidtally.plans.snapshots import video_over_time

D = dt.date


def test_late_and_new_snapshots(spark, tmp_path):
    all_rows = [("v1", D(2023, 1, d), 10 * d, d, 0) for d in (1, 2, 3, 5, 6)] + \
               [("v2", D(2023, 1, d), 5 * d, 0, d) for d in (1, 2, 3, 4, 5, 6)] + [("v3", D(2023, 1, 1), 1, 1, 1)]
    late = [("v1", D(2023, 1, 3), 30, 3, 0)]
    new = [r for r in all_rows if r[1] == D(2023, 1, 6)]
    early = [r for r in all_rows if r not in late and r not in new]
    vs = spark.createDataFrame([("C", "v1", D(2022, 12, 1), "t", "d", 1), ("C", "v2", D(2022, 12, 1), "t", "d", 1)],
                               schemas.VIDEO_STATICS)
    vv_all = spark.createDataFrame(all_rows, schemas.VIDEO_VARIABLES)
    path = str(tmp_path / "long")
    write_long_table(video_over_time(spark.createDataFrame(early, schemas.VIDEO_VARIABLES), vs), path)
    untouched_day = os.path.join(path, "ExtractionDay=2023-01-02")
    before = sorted(os.listdir(untouched_day))
    arrived = spark.createDataFrame(late + new, schemas.VIDEO_VARIABLES)
    got = refresh_video_over_time(spark, path, vv_all, vs, arrived)
    assert spark_rows(got) == spark_rows(video_over_time(vv_all, vs).select(*got.columns))
    assert sorted(os.listdir(untouched_day)) == before
    assert read_long_table(spark, path).count() == got.count()


def test_previous_snapshot_beyond_the_lookback(spark, tmp_path):
    rows = [("v1", D(2022, 1, 1), 5, 0, 0), ("v1", D(2023, 1, 1), 50, 1, 1), ("v2", D(2022, 12, 25), 7, 0, 0),
            ("v2", D(2023, 1, 1), 8, 0, 0)]
    vv = spark.createDataFrame(rows, schemas.VIDEO_VARIABLES)
    vs = spark.createDataFrame([("C", "v1", D(2021, 1, 1), "t", "d", 1), ("C", "v2", D(2021, 1, 1), "t", "d", 1)],
                               schemas.VIDEO_STATICS)
    path = str(tmp_path / "long")
    early = spark.createDataFrame(rows[:1] + rows[2:3], schemas.VIDEO_VARIABLES)
    write_long_table(video_over_time(early, vs), path)
    arrived = spark.createDataFrame([rows[1], rows[3]], schemas.VIDEO_VARIABLES)
    got = refresh_video_over_time(spark, path, vv, vs, arrived, lookback_days=10)
    assert spark_rows(got) == spark_rows(video_over_time(vv, vs).select(*got.columns))
