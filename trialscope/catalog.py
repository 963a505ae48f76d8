"""Every registry query by name, for the command line and for discovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trialscope.plans import categories, cohorts, conditions, current_trials, durations, overlap, participation, prepare, progress, quality, refresh, storage, versions
from trialscope.streaming import conditions as current, frequent, ingest, latest, trend

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "registry_prepare": prepare.registry_prepare,
    "export_row_count": prepare.export_row_count,
    "export_preview": prepare.export_preview,
    "partial_date_parse": prepare.partial_date_parse,
    "null_profile": prepare.null_profile_query,
    "null_share_profile": prepare.null_share_profile,
    "date_format_conformance": prepare.date_format_conformance,
    "date_conformance_all_columns": prepare.date_conformance_all_columns,
    "enrollment_parse_failures": prepare.enrollment_parse_failures,
    "date_parse_failures": prepare.date_parse_failures,
    "study_type_frequency": categories.study_type_frequency,
    "study_type_share": categories.study_type_share,
    "study_status_frequency": categories.study_status_frequency,
    "sponsor_frequency": categories.sponsor_frequency,
    "funder_type_frequency": categories.funder_type_frequency,
    "phase_item_frequency": categories.phase_item_frequency,
    "intervention_type_frequency": categories.intervention_type_frequency,
    "top_interventions": categories.top_interventions,
    "top_location_countries": categories.top_location_countries,
    "sites_per_trial_distribution": categories.sites_per_trial_distribution,
    "enrollment_by_study_type": categories.enrollment_by_study_type,
    "enrollment_distribution": categories.enrollment_distribution,
    "completion_year_by_status": categories.completion_year_by_status,
    "start_year_trend": categories.start_year_trend,
    "first_posted_year_trend": categories.first_posted_year_trend,
    "export_capture_lag": categories.export_capture_lag,
    "late_capture_rows": categories.late_capture_rows,
    "condition_items": conditions.condition_items,
    "top_conditions": conditions.top_conditions,
    "top_conditions_normalized": conditions.top_conditions_normalized,
    "top_conditions_by_study_type": conditions.top_conditions_by_study_type,
    "top_conditions_by_trials": conditions.top_conditions_by_trials,
    "condition_pair_frequency": conditions.condition_pair_frequency,
    "conditions_per_trial_distribution": conditions.conditions_per_trial_distribution,
    "condition_case_variants": conditions.condition_case_variants,
    "canonical_condition_top": conditions.canonical_condition_top,
    "condition_category_frequency": conditions.condition_category_frequency,
    "canonical_conditions_by_start_year": conditions.canonical_conditions_by_start_year,
    "condition_rollup_by_last_words": conditions.condition_rollup_by_last_words,
    "condition_rollup_trend": conditions.condition_rollup_trend,
    "sponsor_top_conditions": conditions.sponsor_top_conditions,
    "distinct_condition_count_approx": conditions.distinct_condition_count_approx,
    "trial_durations": durations.trial_durations,
    "mean_trial_duration": durations.mean_trial_duration,
    "trial_duration_distribution": durations.trial_duration_distribution,
    "median_trial_duration": durations.median_trial_duration,
    "mean_duration_forward_only": durations.mean_duration_forward_only,
    "mean_duration_by_study_type": durations.mean_duration_by_study_type,
    "mean_duration_by_phase": durations.mean_duration_by_phase,
    "mean_duration_by_completion_year": durations.mean_duration_by_completion_year,
    "duration_quantiles_approx": durations.duration_quantiles_approx,
    "reversed_date_trials": durations.reversed_date_trials,
    "sponsor_duration_profile": durations.sponsor_duration_profile,
    "keyword_cohort": cohorts.keyword_cohort,
    "diabetes_completions_by_year": cohorts.diabetes_completions_by_year,
    "cancer_completions_by_year": cohorts.cancer_completions_by_year,
    "diabetes_share_by_year": cohorts.diabetes_share_by_year,
    "cohort_mean_duration": cohorts.cohort_mean_duration,
    "keyword_cohorts_by_year": cohorts.keyword_cohorts_by_year,
    "sponsor_completions_by_year": cohorts.sponsor_completions_by_year,
    "sql_views_diabetes_trend": cohorts.sql_views_diabetes_trend,
    "diabetes_completions_latest": cohorts.diabetes_completions_latest,
    "latest_trial_versions": versions.latest_trial_versions,
    "duplicate_export_rows": versions.duplicate_export_rows,
    "status_transitions": versions.status_transitions,
    "distinct_trial_type_frequency": versions.distinct_trial_type_frequency,
    "export_file_row_counts": versions.export_file_row_counts,
    "domain_violations": quality.domain_violations,
    "shifted_row_quarantine": quality.shifted_row_quarantine,
    "persist_clean_trials": storage.persist_clean_trials,
    "condition_word_rollup": conditions.condition_word_rollup,
    "diabetes_completion_progress": cohorts.diabetes_completion_progress,
    "export_file_checks": prepare.export_file_checks,
    "organisation_activity": participation.organisation_activity,
    "recruiting_trials_by_country": participation.recruiting_trials_by_country,
    "registry_relational_tables": storage.registry_relational_tables,
    "trial_change_log": versions.trial_change_log,
    "condition_overlap_estimates": overlap.condition_overlap_estimates,
    "condition_misspellings": conditions.condition_misspellings,
    "search_keyword_reach": conditions.search_keyword_reach,
    "time_to_completion": progress.time_to_completion,
    "active_trials_by_month": progress.active_trials_by_month,
    "diabetes_completions_expected": progress.diabetes_completions_expected,
    "duration_intervals": progress.duration_intervals,
    "export_file_drift": progress.export_file_drift,
    "trial_record_audit": current_trials.trial_record_audit,
    "treatment_progress": current_trials.treatment_progress,
    "status_counts_by_month": current_trials.status_counts_by_month,
    "registry_file_refresh": refresh.registry_file_refresh,
    "streaming_frequent_conditions": frequent.streaming_frequent_conditions,
    "streaming_registry_ingest": ingest.streaming_registry_ingest,
    "streaming_diabetes_trend": trend.streaming_diabetes_trend,
    "streaming_latest_versions": latest.streaming_latest_versions,
    "streaming_current_conditions": current.streaming_current_conditions,
}


def describe(name: str) -> str:
    """First line of the query's docstring, or its name when it has none."""
    doc = QUERIES[name].__doc__
    return doc.strip().splitlines()[0] if doc else name
