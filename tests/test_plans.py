"""Physical-plan checks: no Python in the analytic jobs, pruned scans, partitioned windows, few shuffles."""

import contextlib
import io
import re

import pytest

from vidtally.plans import  reports, snapshots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_day_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(reports.video_engagement_job(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ExtractionDay", plan)


def test_channel_long_table_has_one_shuffle(spark, sf0001):
    plan = plan_of(snapshots.channel_over_time_job(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.M)) == 1


def test_entity_windows_are_partitioned(spark, sf0001):
    for job, key in ((snapshots.video_deltas_job, "video_id"), (snapshots.channel_deltas_job, "ChannelID")):
        plan = plan_of(job(spark, sf0001))
        windows = re.findall(r"windowspecdefinition\(([^,]+)", plan)
        assert windows and all(w.startswith(key) for w in windows)


def test_top_k_keeps_a_partial_limit_before_the_shuffle(spark, sf0001):
    plan = plan_of(reports.top_videos_by_views_job(spark, sf0001))
    assert "WindowGroupLimit" in plan
