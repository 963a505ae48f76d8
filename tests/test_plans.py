"""Physical plans: pruned scans, pushed filters, top-k without a full sort, no Python."""

import pytest

from trialscope.plans import categories, cohorts, conditions, durations, prepare, versions


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_top_conditions_is_top_k_over_one_column(spark, folder):
    plan = plan_of(conditions.top_conditions(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<conditions:string>" in plan
    assert "partial_count" in plan


def test_cohort_filter_reaches_the_scan(spark, folder):
    plan = plan_of(cohorts.diabetes_completions_by_year(spark, folder))
    assert "EqualTo(study_status,COMPLETED)" in plan
    assert "ReadSchema: struct<study_status:string,conditions:string,completion_date:string>" in plan


def test_profiles_scan_once(spark, folder):
    for query in (prepare.null_profile_query, prepare.date_conformance_all_columns, prepare.null_share_profile):
        plan = plan_of(query(spark, folder))
        assert plan.count("FileScan parquet") == 1, query.__name__


def test_group_top_k_limits_before_the_shuffle(spark, folder):
    plan = plan_of(conditions.top_conditions_by_study_type(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_versions_reduces_rows_before_the_shuffle(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(versions.latest_trial_versions(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    full_scan = [line for line in plan.splitlines() if "brief_summary" in line and "FileScan" in line]
    assert len(full_scan) == 1
    assert "partial_max_by" in plan


QUERIES = [
    categories.study_type_frequency,
    categories.top_location_countries,
    conditions.canonical_condition_top,
    conditions.condition_pair_frequency,
    conditions.condition_category_frequency,
    durations.mean_duration_by_phase,
    versions.status_transitions,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
