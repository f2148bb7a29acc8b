"""Named jobs that read a folder of tables, for the command line and for schedulers.

Each entry takes ``(spark, folder)`` and returns the answer DataFrame with the
job's default parameters.  Jobs that write (extraction, export) put their
files under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vidtally.plans import (activity, approx, availability, comparisons, drops, export, extraction, forecast, history, ingest,
                            modelling, reports, similarity, snapshots, weekly)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "channel_deltas": snapshots.channel_deltas_job,
    "video_deltas": snapshots.video_deltas_job,
    "channel_over_time": snapshots.channel_over_time_job,
    "video_over_time": snapshots.video_over_time_job,
    "shared_calendar": snapshots.shared_calendar_job,
    "calendar_change": snapshots.calendar_change_job,
    "snapshot_gaps": snapshots.snapshot_gaps_job,
    "falling_counters": snapshots.falling_counters_job,
    "latest_video_state": snapshots.latest_video_state_job,
    "engagement_ratios": snapshots.engagement_ratios_job,
    "orphan_snapshots": snapshots.orphan_snapshots_job,
    "video_id_fanout": snapshots.video_id_fanout_job,
    "channel_video_rollup": snapshots.channel_video_rollup_job,
    "channel_series": reports.channel_series_job,
    "channel_daily_profile": reports.channel_daily_profile_job,
    "video_engagement": reports.video_engagement_job,
    "extraction_days": reports.extraction_days_job,
    "top_videos_by_views": reports.top_videos_by_views_job,
    "channel_growth_leaders": reports.channel_growth_leaders_job,
    "title_term_counts": reports.title_term_counts_job,
    "word_frequencies": reports.word_frequencies_job,
    "top_title_words": reports.top_title_words_job,
    "top_descr_words": reports.top_descr_words_job,
    "channel_metric_pivot": reports.channel_metric_pivot_job,
    "video_metric_pivot": reports.video_metric_pivot_job,
    "clean_video_text": modelling.clean_video_text_job,
    "pseudonym_map": modelling.pseudonym_map_job,
    "channel_lookup": modelling.channel_lookup_job,
    "video_lookup": modelling.video_lookup_job,
    "first_video_statics": drops.first_video_statics_job,
    "new_videos": drops.new_videos_job,
    "new_channels": drops.new_channels_job,
    "reload_conflicts": drops.reload_conflicts_job,
    "midnight_straddle_rows": drops.midnight_straddle_rows_job,
    "late_drops": drops.late_drops_job,
    "title_changes": drops.title_changes_job,
    "new_uploads_per_day": drops.new_uploads_per_day_job,
    "resent_drop_files": drops.resent_drop_files_job,
    "drop_constraint_violations": drops.drop_constraint_violations_job,
    "stored_constraint_violations": drops.stored_constraint_violations_job,
    "watchlist_entries": ingest.watchlist_entries_job,
    "channel_id_batches": ingest.channel_id_batches_job,
    "flatten_channel_pulls": ingest.flatten_channel_pulls_job,
    "channel_pull_rejects": ingest.channel_pull_rejects_job,
    "flatten_video_pulls": ingest.flatten_video_pulls_job,
    "video_pull_rejects": ingest.video_pull_rejects_job,
    "pull_durations": ingest.pull_durations_job,
    "playlist_video_ids": ingest.playlist_video_ids_job,
    "playlist_vs_pulls": ingest.playlist_vs_pulls_job,
    "playlist_chain_walk": ingest.playlist_chain_walk_job,
    "watchlist_coverage": ingest.watchlist_coverage_job,
    "approx_distinct_titles": approx.approx_distinct_titles_job,
    "approx_daily_active_videos": approx.approx_daily_active_videos_job,
    "approx_view_gain_quantiles": approx.approx_view_gain_quantiles_job,
    "approx_top_title_words": approx.approx_top_title_words_job,
    "subscriber_forecast": forecast.subscriber_forecast_job,
    "views_forecast": forecast.views_forecast_job,
    "model_export": export.model_export_job,
    "read_model_files": export.read_model_files_job,
    "daily_extraction": extraction.daily_extraction_job,
    "video_age_benchmark": comparisons.video_age_benchmark_job,
    "title_word_performance": comparisons.title_word_performance_job,
    "title_change_effect": comparisons.title_change_effect_job,
    "channel_weekly_report": weekly.channel_weekly_report_job,
    "removed_videos": availability.removed_videos_job,
    "retry_requests": availability.retry_requests_job,
    "sort_video_snapshots": snapshots.sort_video_snapshots_job,
    "catalogue_views": activity.catalogue_views_job,
    "unusual_view_days": activity.unusual_view_days_job,
    "video_history": history.video_history_job,
    "promoted_sites": history.promoted_sites_job,
    "similar_channels": similarity.similar_channels_job,
}
