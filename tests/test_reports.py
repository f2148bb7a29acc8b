import pytest

from tests.compare import assert_same
from vidtally.plans import reports as r

CASES = [
    (r.channel_series_job, r.CHANNEL_SERIES_SQL),
    (r.channel_daily_profile_job, r.CHANNEL_DAILY_PROFILE_SQL),
    (r.video_engagement_job, r.VIDEO_ENGAGEMENT_SQL),
    (r.extraction_days_job, r.EXTRACTION_DAYS_SQL),
    (r.top_videos_by_views_job, r.TOP_VIDEOS_BY_VIEWS_SQL),
    (r.channel_growth_leaders_job, r.CHANNEL_GROWTH_LEADERS_SQL),
    (r.title_term_counts_job, r.TITLE_TERM_COUNTS_SQL),
    (r.word_frequencies_job, r.word_frequencies_sql()),
    (r.top_title_words_job, r.top_title_words_sql()),
    (r.top_descr_words_job, r.top_descr_words_sql()),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [(r.channel_metric_pivot_job, r.CHANNEL_METRIC_PIVOT_SQL),
                                     (r.video_metric_pivot_job, r.VIDEO_METRIC_PIVOT_SQL)])
def test_pivots_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
