"""Each registry query agrees with its DuckDB statement on the sample tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from trialscope.plans import categories, cohorts, conditions, durations, participation, prepare, progress, quality, storage, versions

CASES = [
    (prepare.export_row_count, prepare.EXPORT_ROW_COUNT_SQL),
    (prepare.export_preview, prepare.EXPORT_PREVIEW_SQL),
    (prepare.partial_date_parse, prepare.PARTIAL_DATE_PARSE_SQL),
    (prepare.null_profile_query, prepare.NULL_PROFILE_SQL),
    (prepare.null_share_profile, prepare.NULL_SHARE_PROFILE_SQL),
    (prepare.date_format_conformance, prepare.DATE_FORMAT_CONFORMANCE_SQL),
    (prepare.date_conformance_all_columns, prepare.DATE_CONFORMANCE_ALL_COLUMNS_SQL),
    (prepare.enrollment_parse_failures, prepare.ENROLLMENT_PARSE_FAILURES_SQL),
    (prepare.date_parse_failures, prepare.DATE_PARSE_FAILURES_SQL),
    (categories.study_type_frequency, categories.STUDY_TYPE_FREQUENCY_SQL),
    (categories.study_type_share, categories.STUDY_TYPE_SHARE_SQL),
    (categories.study_status_frequency, categories.STUDY_STATUS_FREQUENCY_SQL),
    (categories.sponsor_frequency, categories.SPONSOR_FREQUENCY_SQL),
    (categories.phase_item_frequency, categories.PHASE_ITEM_FREQUENCY_SQL),
    (categories.intervention_type_frequency, categories.INTERVENTION_TYPE_FREQUENCY_SQL),
    (categories.top_interventions, categories.TOP_INTERVENTIONS_SQL),
    (categories.top_location_countries, categories.TOP_LOCATION_COUNTRIES_SQL),
    (categories.sites_per_trial_distribution, categories.SITES_PER_TRIAL_DISTRIBUTION_SQL),
    (categories.enrollment_by_study_type, categories.ENROLLMENT_BY_STUDY_TYPE_SQL),
    (categories.completion_year_by_status, categories.COMPLETION_YEAR_BY_STATUS_SQL),
    (categories.start_year_trend, categories.START_YEAR_TREND_SQL),
    (categories.first_posted_year_trend, categories.FIRST_POSTED_YEAR_TREND_SQL),
    (categories.export_capture_lag, categories.EXPORT_CAPTURE_LAG_SQL),
    (categories.late_capture_rows, categories.LATE_CAPTURE_ROWS_SQL),
    (conditions.condition_items, conditions.CONDITION_ITEMS_SQL),
    (conditions.top_conditions, conditions.TOP_CONDITIONS_SQL),
    (conditions.top_conditions_normalized, conditions.TOP_CONDITIONS_NORMALIZED_SQL),
    (conditions.top_conditions_by_study_type, conditions.TOP_CONDITIONS_BY_STUDY_TYPE_SQL),
    (conditions.top_conditions_by_trials, conditions.TOP_CONDITIONS_BY_TRIALS_SQL),
    (conditions.condition_pair_frequency, conditions.CONDITION_PAIR_FREQUENCY_SQL),
    (conditions.conditions_per_trial_distribution, conditions.CONDITIONS_PER_TRIAL_DISTRIBUTION_SQL),
    (conditions.condition_case_variants, conditions.CONDITION_CASE_VARIANTS_SQL),
    (conditions.canonical_condition_top, conditions.CANONICAL_CONDITION_TOP_SQL),
    (conditions.condition_category_frequency, conditions.CONDITION_CATEGORY_FREQUENCY_SQL),
    (conditions.canonical_conditions_by_start_year, conditions.CANONICAL_CONDITIONS_BY_START_YEAR_SQL),
    (conditions.sponsor_top_conditions, conditions.SPONSOR_TOP_CONDITIONS_SQL),
    (conditions.condition_rollup_by_last_words, conditions.CONDITION_ROLLUP_BY_LAST_WORDS_SQL),
    (conditions.condition_rollup_trend, conditions.CONDITION_ROLLUP_TREND_SQL),
    (categories.funder_type_frequency, categories.FUNDER_TYPE_FREQUENCY_SQL),
    (categories.enrollment_distribution, categories.ENROLLMENT_DISTRIBUTION_SQL),
    (durations.trial_durations, durations.TRIAL_DURATIONS_SQL),
    (durations.mean_trial_duration, durations.MEAN_TRIAL_DURATION_SQL),
    (durations.trial_duration_distribution, durations.TRIAL_DURATION_DISTRIBUTION_SQL),
    (durations.median_trial_duration, durations.MEDIAN_TRIAL_DURATION_SQL),
    (durations.mean_duration_forward_only, durations.MEAN_DURATION_FORWARD_ONLY_SQL),
    (durations.mean_duration_by_study_type, durations.MEAN_DURATION_BY_STUDY_TYPE_SQL),
    (durations.mean_duration_by_phase, durations.MEAN_DURATION_BY_PHASE_SQL),
    (durations.mean_duration_by_completion_year, durations.MEAN_DURATION_BY_COMPLETION_YEAR_SQL),
    (durations.reversed_date_trials, durations.REVERSED_DATE_TRIALS_SQL),
    (durations.sponsor_duration_profile, durations.SPONSOR_DURATION_PROFILE_SQL),
    (cohorts.keyword_cohort, cohorts.KEYWORD_COHORT_SQL),
    (cohorts.diabetes_completions_by_year, cohorts.DIABETES_COMPLETIONS_BY_YEAR_SQL),
    (cohorts.cancer_completions_by_year, cohorts.CANCER_COMPLETIONS_BY_YEAR_SQL),
    (cohorts.diabetes_share_by_year, cohorts.DIABETES_SHARE_BY_YEAR_SQL),
    (cohorts.cohort_mean_duration, cohorts.COHORT_MEAN_DURATION_SQL),
    (cohorts.keyword_cohorts_by_year, cohorts.KEYWORD_COHORTS_BY_YEAR_SQL),
    (cohorts.sponsor_completions_by_year, cohorts.SPONSOR_COMPLETIONS_BY_YEAR_SQL),
    (cohorts.sql_views_diabetes_trend, cohorts.SQL_VIEWS_DIABETES_TREND_SQL),
    (cohorts.diabetes_completions_latest, cohorts.DIABETES_COMPLETIONS_LATEST_SQL),
    (versions.latest_trial_versions, versions.LATEST_TRIAL_VERSIONS_SQL),
    (versions.duplicate_export_rows, versions.DUPLICATE_EXPORT_ROWS_SQL),
    (versions.status_transitions, versions.STATUS_TRANSITIONS_SQL),
    (versions.distinct_trial_type_frequency, versions.DISTINCT_TRIAL_TYPE_FREQUENCY_SQL),
    (versions.export_file_row_counts, versions.EXPORT_FILE_ROW_COUNTS_SQL),
    (conditions.condition_word_rollup, conditions.CONDITION_WORD_ROLLUP_SQL),
    (cohorts.diabetes_completion_progress, cohorts.DIABETES_COMPLETION_PROGRESS_SQL),
    (prepare.export_file_checks, prepare.EXPORT_FILE_CHECKS_SQL),
    (participation.organisation_activity, participation.ORGANISATION_ACTIVITY_SQL),
    (participation.recruiting_trials_by_country, participation.RECRUITING_TRIALS_BY_COUNTRY_SQL),
    (storage.registry_relational_tables, storage.REGISTRY_RELATIONAL_TABLES_SQL),
    (versions.trial_change_log, versions.TRIAL_CHANGE_LOG_SQL),
    (conditions.search_keyword_reach, conditions.SEARCH_KEYWORD_REACH_SQL),
    (progress.time_to_completion, progress.TIME_TO_COMPLETION_SQL),
    (progress.active_trials_by_month, progress.ACTIVE_TRIALS_BY_MONTH_SQL),
    (progress.diabetes_completions_expected, progress.DIABETES_COMPLETIONS_EXPECTED_SQL),
    (progress.export_file_drift, progress.EXPORT_FILE_DRIFT_SQL),
    (quality.domain_violations, quality.DOMAIN_VIOLATIONS_SQL),
    (quality.shifted_row_quarantine, quality.SHIFTED_ROW_QUARANTINE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


# Queries whose result order is fixed (ties broken by key), checked in order.
ORDERED = {
    "study_type_frequency",
    "study_type_share",
    "study_status_frequency",
    "sponsor_frequency",
    "funder_type_frequency",
    "phase_item_frequency",
    "intervention_type_frequency",
    "top_interventions",
    "top_location_countries",
    "sites_per_trial_distribution",
    "enrollment_distribution",
    "start_year_trend",
    "first_posted_year_trend",
    "export_capture_lag",
    "late_capture_rows",
    "top_conditions",
    "top_conditions_normalized",
    "top_conditions_by_trials",
    "condition_pair_frequency",
    "conditions_per_trial_distribution",
    "canonical_condition_top",
    "condition_category_frequency",
    "trial_duration_distribution",
    "mean_duration_by_completion_year",
    "diabetes_completions_by_year",
    "cancer_completions_by_year",
    "diabetes_share_by_year",
    "sql_views_diabetes_trend",
    "diabetes_completions_latest",
    "distinct_trial_type_frequency",
    "enrollment_parse_failures",
}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_statement(spark, folder, query, sql):
    assert_same_rows(query(spark, folder), duck(folder), sql, ordered=query.__name__ in ORDERED)


LOOKUP_CASES = [
    (q, sql)
    for q, sql in CASES
    if q.__name__
    in {
        "canonical_condition_top",
        "condition_category_frequency",
        "canonical_conditions_by_start_year",
        "condition_rollup_trend",
        "keyword_cohorts_by_year",
        "recruiting_trials_by_country",
        "domain_violations",
        "shifted_row_quarantine",
        "funder_type_frequency",
    }
]


@pytest.mark.parametrize("query,sql", LOOKUP_CASES, ids=[q.__name__ for q, _ in LOOKUP_CASES])
def test_same_result_without_broadcast(spark, data_root, monkeypatch, query, sql):
    from trialscope.operators import lookup

    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = f"{data_root}/odd"
        df = query(spark, folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastNestedLoopJoin" not in plan
        assert_same_rows(df, duck(folder), sql)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
