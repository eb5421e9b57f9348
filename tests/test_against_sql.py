"""Every job with expected-result SQL matches it on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from flowlens.plans import analysis, discovery, logs, monitoring, whatif
from tests.compare import assert_same

CASES = {
    "longest_cases": (discovery.longest_cases, discovery.LONGEST_CASES_SQL),
    "log_quality_report": (monitoring.log_quality_report, monitoring.LOG_QUALITY_REPORT_SQL),
    "live_case_status": (monitoring.live_case_status, monitoring.LIVE_CASE_STATUS_SQL),
    "team_workload": (analysis.team_workload, analysis.TEAM_WORKLOAD_SQL),
    "prepare_log": (logs.prepare_log, logs.PREPARE_LOG_SQL),
    "parse_timestamps": (logs.parse_timestamps, logs.PARSE_TIMESTAMPS_SQL),
    "default_end_time": (logs.default_end_time, logs.DEFAULT_END_TIME_SQL),
    "normalize_case_id": (logs.normalize_case_id, logs.NORMALIZE_CASE_ID_SQL),
    "resolve_columns": (logs.resolve_columns, logs.RESOLVE_COLUMNS_SQL),
    "event_durations": (logs.event_durations, logs.EVENT_DURATIONS_SQL),
    "abstract_activity": (logs.abstract_activity, logs.ABSTRACT_ACTIVITY_TASK_SQL),
    "load_log": (logs.load_log, logs.LOAD_LOG_SQL),
    "transitions": (discovery.transitions, discovery.TRANSITIONS_SQL),
    "dfg": (discovery.dfg, discovery.DFG_SQL),
    "path_performance": (discovery.path_performance, discovery.PATH_PERFORMANCE_SQL),
    "path_bottlenecks": (discovery.path_bottlenecks, discovery.PATH_BOTTLENECKS_SQL),
    "bottleneck_report": (discovery.bottleneck_report, discovery.BOTTLENECK_REPORT_SQL),
    "waiting_times": (discovery.waiting_times, discovery.WAITING_TIMES_SQL),
    "performance_dfg": (discovery.performance_dfg, discovery.PERFORMANCE_DFG_SQL),
    "weighted_bottlenecks": (discovery.weighted_bottlenecks, discovery.WEIGHTED_BOTTLENECKS_SQL),
    "edges_min_frequency": (discovery.edges_min_frequency, discovery.EDGES_MIN_FREQUENCY_SQL),
    "edges_allow_list": (discovery.edges_allow_list, discovery.EDGES_ALLOW_LIST_SQL),
    "dfg_nodes": (discovery.dfg_nodes, discovery.DFG_NODES_SQL),
    "process_map": (discovery.process_map, discovery.PROCESS_MAP_SQL),
    "process_map_nodes": (discovery.process_map_nodes, discovery.PROCESS_MAP_NODES_SQL),
    "case_variants": (discovery.case_variants, discovery.CASE_VARIANTS_SQL),
    "top_variants": (discovery.top_variants, discovery.TOP_VARIANTS_SQL),
    "top_variant_cases": (discovery.top_variant_cases, discovery.TOP_VARIANT_CASES_SQL),
    "start_activity": (discovery.start_activity, discovery.START_ACTIVITY_SQL),
    "transition_probabilities": (discovery.transition_probabilities, discovery.TRANSITION_PROBABILITIES_SQL),
    "markov_top_next": (discovery.markov_top_next, discovery.MARKOV_TOP_NEXT_SQL),
    "case_trace": (discovery.case_trace, discovery.CASE_TRACE_SQL),
    "case_trace_one": (discovery.case_trace_one, discovery.CASE_TRACE_ONE_SQL),
    "filtered_case_timeline": (discovery.filtered_case_timeline, discovery.FILTERED_CASE_TIMELINE_SQL),
    "conformance_check": (discovery.conformance_check, discovery.CONFORMANCE_CHECK_SQL),
    "process_map_elements": (discovery.process_map_elements, discovery.PROCESS_MAP_ELEMENTS_SQL),
    "case_timeline": (discovery.case_timeline, discovery.CASE_TIMELINE_SQL),
    "truncate_cases": (discovery.truncate_cases, discovery.TRUNCATE_CASES_SQL),
    "cases_by_duration": (analysis.cases_by_duration, analysis.CASES_BY_DURATION_SQL),
    "cases_by_event_count": (analysis.cases_by_event_count, analysis.CASES_BY_EVENT_COUNT_SQL),
    "cases_by_system": (analysis.cases_by_system, analysis.CASES_BY_SYSTEM_SQL),
    "cases_by_user": (analysis.cases_by_user, analysis.CASES_BY_USER_SQL),
    "cases_by_date": (analysis.cases_by_date, analysis.CASES_BY_DATE_SQL),
    "filter_cases": (analysis.filter_cases, analysis.FILTER_CASES_SQL),
    "case_spans": (analysis.case_spans, analysis.CASE_SPANS_SQL),
    "case_work_time": (analysis.case_work_time, analysis.CASE_WORK_TIME_SQL),
    "case_event_counts": (analysis.case_event_counts, analysis.CASE_EVENT_COUNTS_SQL),
    "case_summary": (analysis.case_summary, analysis.CASE_SUMMARY_SQL),
    "list_cases": (analysis.list_cases, analysis.LIST_CASES_SQL),
    "filter_event_types": (analysis.filter_event_types, analysis.FILTER_EVENT_TYPES_SQL),
    "filter_teams": (analysis.filter_teams, analysis.FILTER_TEAMS_SQL),
    "filter_case": (analysis.filter_case, analysis.FILTER_CASE_SQL),
    "filter_start_range": (analysis.filter_start_range, analysis.FILTER_START_RANGE_SQL),
    "drop_incomplete_events": (analysis.drop_incomplete_events, analysis.DROP_INCOMPLETE_EVENTS_SQL),
    "trim_durations": (analysis.trim_durations, analysis.TRIM_DURATIONS_SQL),
    "trim_timestamps": (analysis.trim_timestamps, analysis.TRIM_TIMESTAMPS_SQL),
    "filtered_analysis": (analysis.filtered_analysis, analysis.FILTERED_ANALYSIS_SQL),
    "log_summary": (analysis.log_summary, analysis.LOG_SUMMARY_SQL),
    "log_kpis": (analysis.log_kpis, analysis.LOG_KPIS_SQL),
    "activity_frequency": (analysis.activity_frequency, analysis.ACTIVITY_FREQUENCY_SQL),
    "activity_mean_duration": (analysis.activity_mean_duration, analysis.ACTIVITY_MEAN_DURATION_SQL),
    "activity_duration_range": (analysis.activity_duration_range, analysis.ACTIVITY_DURATION_RANGE_SQL),
    "activity_performance": (analysis.activity_performance, analysis.ACTIVITY_PERFORMANCE_SQL),
    "activity_duration_stats": (analysis.activity_duration_stats, analysis.ACTIVITY_DURATION_STATS_SQL),
    "activity_contribution": (analysis.activity_contribution, analysis.ACTIVITY_CONTRIBUTION_SQL),
    "activity_bottlenecks": (analysis.activity_bottlenecks, analysis.ACTIVITY_BOTTLENECKS_SQL),
    "system_frequency": (analysis.system_frequency, analysis.SYSTEM_FREQUENCY_SQL),
    "system_mean_duration": (analysis.system_mean_duration, analysis.SYSTEM_MEAN_DURATION_SQL),
    "filter_domains": (analysis.filter_domains, analysis.FILTER_DOMAINS_SQL),
    "duration_histogram": (analysis.duration_histogram, analysis.DURATION_HISTOGRAM_SQL),
    "duration_box_stats": (analysis.duration_box_stats, analysis.DURATION_BOX_STATS_SQL),
    "daily_event_volume": (analysis.daily_event_volume, analysis.DAILY_EVENT_VOLUME_SQL),
    "duration_distributions": (whatif.duration_distributions, whatif.DURATION_DISTRIBUTIONS_SQL),
    "apply_interventions": (whatif.apply_interventions, whatif.APPLY_INTERVENTIONS_SQL),
    "scenario_case_totals": (whatif.scenario_case_totals, whatif.SCENARIO_CASE_TOTALS_SQL),
    "scenario_comparison": (whatif.scenario_comparison, whatif.SCENARIO_COMPARISON_SQL),
    "scenario_histogram": (whatif.scenario_histogram, whatif.SCENARIO_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
