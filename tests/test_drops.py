import pytest

from tests.compare import assert_same
from vidtally.plans import drops as d

CASES = [
    (d.first_video_statics_job, d.FIRST_VIDEO_STATICS_SQL),
    (d.new_videos_job, d.NEW_VIDEOS_SQL),
    (d.new_channels_job, d.NEW_CHANNELS_SQL),
    (d.reload_conflicts_job, d.RELOAD_CONFLICTS_SQL),
    (d.midnight_straddle_rows_job, d.MIDNIGHT_STRADDLE_ROWS_SQL),
    (d.late_drops_job, d.LATE_DROPS_SQL),
    (d.title_changes_job, d.TITLE_CHANGES_SQL),
    (d.new_uploads_per_day_job, d.NEW_UPLOADS_PER_DAY_SQL),
    (d.resent_drop_files_job, d.RESENT_DROP_FILES_SQL),
    (d.drop_constraint_violations_job, d.DROP_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_constraints_match_sql(spark, data_root, folder):
    import os

    path = os.path.join(data_root, folder)
    assert_same(d.stored_constraint_violations_job(spark, path), path, d.STORED_CONSTRAINT_VIOLATIONS_SQL)


def test_stored_constraints_on_made_up_rows(spark):
    import datetime as dt

    from vidtally import schemas

    day = dt.date(2024, 1, 1)
    tables = {
        "channel_details": spark.createDataFrame([(None, day, None, "C1"), ("x" * 51, day, "UU", "C2"),
                                                  ("a", day, "UU", "C3"), ("b", day, "UU", "C3")],
                                                 schemas.CHANNEL_DETAILS),
        "channel_evolution": spark.createDataFrame([("C1", day, 1, None, 1)], schemas.CHANNEL_EVOLUTION),
        "video_statics": spark.createDataFrame([("C1", "v1", day, "t", None, 1)], schemas.VIDEO_STATICS),
        "video_variables": spark.createDataFrame([("v1", day, 1, 1, 1), ("v1", day, 2, 2, 2)], schemas.VIDEO_VARIABLES),
    }
    got = {(r.table, r.ChannelID, r.video_id, r.rule) for r in d.stored_constraint_violations(tables).collect()}
    assert got == {("channel_details", "C2", None, "too_long"), ("channel_details", "C3", None, "duplicate_key"),
                   ("channel_evolution", "C1", None, "null"), ("video_statics", "C1", "v1", "null"),
                   ("video_variables", None, "v1", "duplicate_key")}
