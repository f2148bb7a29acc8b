import pytest

from tests.compare import assert_same
from vidtally.plans import snapshots as s

CASES = [
    (s.channel_deltas_job, s.CHANNEL_DELTAS_SQL),
    (s.video_deltas_job, s.VIDEO_DELTAS_SQL),
    (s.channel_over_time_job, s.CHANNEL_OVER_TIME_SQL),
    (s.video_over_time_job, s.VIDEO_OVER_TIME_SQL),
    (s.shared_calendar_job, s.SHARED_CALENDAR_SQL),
    (s.calendar_change_job, s.CALENDAR_CHANGE_SQL),
    (s.snapshot_gaps_job, s.SNAPSHOT_GAPS_SQL),
    (s.falling_counters_job, s.FALLING_COUNTERS_SQL),
    (s.latest_video_state_job, s.LATEST_VIDEO_STATE_SQL),
    (s.engagement_ratios_job, s.ENGAGEMENT_RATIOS_SQL),
    (s.orphan_snapshots_job, s.ORPHAN_SNAPSHOTS_SQL),
    (s.video_id_fanout_job, s.VIDEO_ID_FANOUT_SQL),
    (s.channel_video_rollup_job, s.CHANNEL_VIDEO_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
