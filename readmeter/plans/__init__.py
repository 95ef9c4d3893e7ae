"""Predefined queries over a directory of tables. Each is a function that takes ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant with the DuckDB equivalent.
The tests run it as an independent reference implementation.
"""

from readmeter.plans.audits import (
    arrival_delay_profile,
    conflicting_creates,
    extra_member_census,
    invalid_field_counts,
    line_fates,
    orphan_sessions,
    redelivery_profile,
    reject_rates_by_hour,
    update_anomalies,
)
from readmeter.plans.core import (
    decode_messages,
    document_hourly,
    document_report,
    first_create,
    latest_update,
    rebuild_visits,
    rejected_lines,
    summarise_log,
    summarise_queue_payloads,
    visit_sessions,
)
from readmeter.plans.engagement import (
    clock_corrected_summaries,
    engaged_time_percentiles,
    engagement_by_activity_hour,
    exact_anchor_summaries,
    lateness_tolerance_sweep,
    lost_engagement,
    peak_concurrent_visits,
    read_depth_funnel,
    session_gap_sweep,
)
from readmeter.plans.estimates import (
    approx_engaged_quantiles,
    approx_frequent_keys,
    approx_similar_audiences,
    approx_uniques_rollup,
)
from readmeter.plans.maintenance import (
    daily_incremental_summaries,
    merge_late_lines,
    upsert_visit_table,
)
from readmeter.plans.predictions import (
    automated_reader_scores,
    completion_model,
    document_recommendations,
    next_hour_forecast,
    reader_segments,
)
from readmeter.plans.readers import (
    linked_user_ids,
    reader_profiles,
    reader_retention,
    reader_sittings,
    summaries_without_automated_readers,
)
from readmeter.plans.relations import (
    audience_overlap,
    document_communities,
    document_rank,
    next_document_flows,
)
from readmeter.plans.trends import (
    cumulative_reach,
    dense_hourly_series,
    document_lifecycle,
    readership_rollup,
    rolling_day_uniques,
    top_documents_by_hour,
    traffic_spikes,
)
from readmeter.plans.upkeep import (
    compact_visit_log,
    erase_readers,
    recover_rejected_messages,
)

__all__ = [
    "approx_engaged_quantiles",
    "approx_frequent_keys",
    "approx_similar_audiences",
    "approx_uniques_rollup",
    "arrival_delay_profile",
    "audience_overlap",
    "automated_reader_scores",
    "clock_corrected_summaries",
    "compact_visit_log",
    "completion_model",
    "conflicting_creates",
    "cumulative_reach",
    "daily_incremental_summaries",
    "decode_messages",
    "dense_hourly_series",
    "document_communities",
    "document_hourly",
    "document_lifecycle",
    "document_rank",
    "document_recommendations",
    "document_report",
    "engaged_time_percentiles",
    "engagement_by_activity_hour",
    "erase_readers",
    "exact_anchor_summaries",
    "extra_member_census",
    "first_create",
    "invalid_field_counts",
    "lateness_tolerance_sweep",
    "latest_update",
    "line_fates",
    "linked_user_ids",
    "lost_engagement",
    "merge_late_lines",
    "next_document_flows",
    "next_hour_forecast",
    "orphan_sessions",
    "peak_concurrent_visits",
    "read_depth_funnel",
    "reader_profiles",
    "reader_retention",
    "reader_segments",
    "reader_sittings",
    "readership_rollup",
    "rebuild_visits",
    "recover_rejected_messages",
    "redelivery_profile",
    "reject_rates_by_hour",
    "rejected_lines",
    "rolling_day_uniques",
    "session_gap_sweep",
    "summaries_without_automated_readers",
    "summarise_log",
    "summarise_queue_payloads",
    "top_documents_by_hour",
    "traffic_spikes",
    "update_anomalies",
    "upsert_visit_table",
    "visit_sessions",
]
