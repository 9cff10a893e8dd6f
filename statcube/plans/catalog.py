"""Every job by name, for the command line and for checks over all jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statcube.plans import activity, analysis, approvals, codes, facts, observations, publishing, small_area, supply, workbooks
from statcube.streaming import upserts

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # monthly approvals
    "approvals_monthly": approvals.approvals_monthly,
    "approvals_csv_export": approvals.approvals_csv_export,
    "approvals_range_year_end": approvals.approvals_range_year_end,
    "small_area_growth": approvals.small_area_growth,
    "approvals_release_changes": approvals.approvals_release_changes,
    "approvals_year_end_by_vintage": approvals.approvals_year_end_by_vintage,
    "approvals_measure_table": approvals.approvals_measure_table,
    "densified_approvals": approvals.densified_approvals,
    "approvals_wide_periods": approvals.approvals_wide_periods,
    "approvals_decoded_long": approvals.approvals_decoded_long,
    "small_area_year_end": approvals.small_area_year_end,
    # checks and estimates on approvals
    "approval_totals_check": analysis.approval_totals_check,
    "approval_outliers_report": analysis.approval_outliers_report,
    "regional_approvals_rollup": analysis.regional_approvals_rollup,
    "seasonally_adjusted_approvals": analysis.seasonally_adjusted_approvals,
    "small_area_forecast": analysis.small_area_forecast,
    # several sources
    "indicator_fact_table": facts.indicator_fact_table,
    "approval_lead_times": supply.approval_lead_times,
    "publish_results": publishing.publish_results,
    "dwelling_supply_quarterly": supply.dwelling_supply_quarterly,
    # quarterly activity
    "activity_quarterly": activity.activity_quarterly,
    "activity_csv_export": activity.activity_csv_export,
    "activity_all_estimates_year_end": activity.activity_all_estimates_year_end,
    "activity_measure_table": activity.activity_measure_table,
    "activity_adjustment_comparison": activity.activity_adjustment_comparison,
    "activity_wide_quarters": activity.activity_wide_quarters,
    "activity_decoded_long": activity.activity_decoded_long,
    "activity_range_year_end": activity.activity_range_year_end,
    "activity_price_changes": activity.activity_price_changes,
    # observations: current tables, reports, ingest
    "current_approval_observations": observations.current_approval_observations,
    "current_activity_observations": observations.current_activity_observations,
    "approvals_as_known_at": observations.approvals_as_known_at,
    "observation_duplicates_report": observations.observation_duplicates_report,
    "observation_revisions": observations.observation_revisions,
    "revision_summary_by_release": observations.revision_summary_by_release,
    "vintage_overlap_check": observations.vintage_overlap_check,
    "series_gaps_report": observations.series_gaps_report,
    "approval_series_catalogue": observations.approval_series_catalogue,
    "approx_distinct_series": observations.approx_distinct_series,
    "slice_observations_by_key": observations.slice_observations_by_key,
    "period_index": observations.period_index,
    "month_end_calendar": observations.month_end_calendar,
    "unknown_codes_report": observations.unknown_codes_report,
    "incremental_approvals_refresh": upserts.incremental_approvals_refresh,
    "ingest_approval_messages": observations.ingest_approval_messages,
    "ingest_activity_messages": observations.ingest_activity_messages,
    "ingest_quarantine_summary": observations.ingest_quarantine_summary,
    # code lists
    "resolved_code_lists": codes.resolved_code_lists,
    "code_list_conflicts": codes.code_list_conflicts,
    "code_list_label_history": codes.code_list_label_history,
    "shared_code_labels": codes.shared_code_labels,
    "building_type_members": codes.building_type_members,
    # small areas, shards and request logs
    "shard_status_report": small_area.shard_status_report,
    "small_area_approvals_wide": small_area.small_area_approvals_wide,
    "small_area_preview": small_area.small_area_preview,
    "small_area_state_consistency": small_area.small_area_state_consistency,
    "shard_region_coverage": small_area.shard_region_coverage,
    "shard_request_manifest": small_area.shard_request_manifest,
    "series_request_keys": small_area.series_request_keys,
    "message_request_parts": small_area.message_request_parts,
    "shard_refetch_manifest": small_area.shard_refetch_manifest,
    "late_landed_messages": small_area.late_landed_messages,
    # workbooks
    "latest_workbook_download": workbooks.latest_workbook_download,
    "demolitions_quarterly": workbooks.demolitions_quarterly,
    "dwellings_not_commenced_quarterly": workbooks.dwellings_not_commenced_quarterly,
    "value_not_commenced_quarterly": workbooks.value_not_commenced_quarterly,
    "demolitions_all_releases": workbooks.demolitions_all_releases,
    "dwellings_not_commenced_all_releases": workbooks.dwellings_not_commenced_all_releases,
    "value_not_commenced_all_releases": workbooks.value_not_commenced_all_releases,
    "quarterly_workbook_csv_exports": workbooks.quarterly_workbook_csv_exports,
    "workbook_long_series": workbooks.workbook_long_series,
    "workbook_header_fields": workbooks.workbook_header_fields,
    "workbook_period_index": workbooks.workbook_period_index,
    "workbook_series_metadata": workbooks.workbook_series_metadata,
    "non_numeric_cells_quarantine": workbooks.non_numeric_cells_quarantine,
    "workbook_value_history": workbooks.workbook_value_history,
    "release_tags": workbooks.release_tags,
    "download_release_coverage": workbooks.download_release_coverage,
    "stale_workbook_check": workbooks.stale_workbook_check,
    "duplicate_workbook_downloads": workbooks.duplicate_workbook_downloads,
    # streams
    "stream_approval_upsert": upserts.stream_approval_upsert,
    "stream_activity_upsert": upserts.stream_activity_upsert,
    "stream_year_end_approvals": upserts.stream_year_end_approvals,
    "stream_shard_status": upserts.stream_shard_status,
    "stream_workbook_series": upserts.stream_workbook_series,
}
