"""Public query API. Each query takes a SparkSession and data directory and returns a DataFrame."""

from playtrail.incremental.editions import refresh_top_songs
from playtrail.incremental.history import merge_feed_into_history
from playtrail.incremental.profiles import (
    plays_by_country_at_play_time,
    profile_country_history,
    upsert_profiles,
)
from playtrail.incremental.sessions import incremental_sessions
from playtrail.jobs.chart_run import (
    compute_top_sessions_job,
    prepare_profiles_job,
    publish_results_job,
    top_songs_end_to_end,
    top_songs_from_files,
    validate_inputs_job,
)
from playtrail.jobs.cleaning import (
    deduplicate_listens,
    export_and_reload_listens,
    normalize_listens,
    top_songs_after_cleaning,
)
from playtrail.models.churn import predict_listener_churn
from playtrail.models.country import infer_missing_country
from playtrail.models.embeddings import learn_track_embeddings
from playtrail.models.forecast import forecast_daily_sessions
from playtrail.models.gap_mixture import fit_session_gap_mixture
from playtrail.models.next_track import predict_next_track
from playtrail.models.recommendations import recommend_artists
from playtrail.models.scenes import artist_communities
from playtrail.models.segments import listener_segments
from playtrail.plans.audience import (
    implausible_listening_rates,
    rolling_active_users,
    user_listening_summary,
    weekly_cohort_retention,
)
from playtrail.plans.catalog import (
    recover_missing_track_ids,
    track_identity_groups,
    track_name_conflicts,
)
from playtrail.plans.charts import (
    listens_with_country,
    song_totals,
    top_artists_in_longest_sessions,
    top_songs_by_length_measure,
    top_songs_by_name,
    top_songs_per_country,
    top_songs_per_month,
    weekly_track_chart,
)
from playtrail.plans.estimates import (
    approx_heavy_tracks,
    approx_period_reach,
    approx_session_percentiles,
    approx_similar_listeners,
    approx_track_listeners,
)
from playtrail.plans.flow import (
    frequent_artist_sets,
    track_pagerank,
    track_session_roles,
    track_transitions,
    tracks_heard_together,
)
from playtrail.plans.robustness import (
    session_gap_sweep,
    top_song_concentration,
    top_songs_by_session_cutoff,
    top_songs_without_flagged_accounts,
)
from playtrail.plans.sessions import (
    country_month_session_totals,
    longest_sessions,
    longest_sessions_per_user,
    peak_concurrent_sessions,
    rank_all_sessions,
    sample_whole_sessions,
    session_length_distribution,
    session_summaries,
    sessionize_app_events,
    sessionize_listens,
)
from playtrail.quality.input_reports import (
    delivery_delay_profile,
    listen_column_profile,
    malformed_line_report,
    profile_join_audit,
    unexpected_value_summary,
)
from playtrail.quality.quarantine import quarantine_listens
from playtrail.quality.run_reports import (
    chart_input_quality_report,
    chart_play_accounting,
    results_quality_report,
    top_session_quality_report,
)
from playtrail.sources.line_archive import read_listen_files, read_profile_files
from playtrail.streaming.ingest import stream_ingest_listens, stream_quality_monitor
from playtrail.streaming.sessions import stream_sessions, stream_top_songs
from playtrail.streaming.windows import (
    stream_hourly_country_plays,
    stream_trending_tracks,
)

__all__ = sorted(name for name, value in globals().items() if callable(value))
