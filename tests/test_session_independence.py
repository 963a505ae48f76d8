"""Results do not depend on the session's ANSI mode or time zone."""

import pytest

from tests.helpers import assert_same_rows, duck
from trialscope.plans import categories, cohorts, durations, prepare

CASES = [
    (prepare.partial_date_parse, prepare.PARTIAL_DATE_PARSE_SQL),
    (prepare.null_profile_query, prepare.NULL_PROFILE_SQL),
    (prepare.enrollment_parse_failures, prepare.ENROLLMENT_PARSE_FAILURES_SQL),
    (durations.trial_durations, durations.TRIAL_DURATIONS_SQL),
    (durations.mean_trial_duration, durations.MEAN_TRIAL_DURATION_SQL),
    (cohorts.diabetes_completions_by_year, cohorts.DIABETES_COMPLETIONS_BY_YEAR_SQL),
    (categories.export_capture_lag, categories.EXPORT_CAPTURE_LAG_SQL),
    (categories.sites_per_trial_distribution, categories.SITES_PER_TRIAL_DISTRIBUTION_SQL),
    (categories.study_type_share, categories.STUDY_TYPE_SHARE_SQL),
]

SETTINGS = [
    {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "America/Sao_Paulo"},
    {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "Asia/Kolkata"},
]


@pytest.mark.parametrize("settings", SETTINGS, ids=["lenient-saopaulo", "ansi-kolkata"])
def test_same_results_under_other_sessions(spark, data_root, settings):
    folder = f"{data_root}/odd"
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for query, sql in CASES:
            assert_same_rows(query(spark, folder), duck(folder), sql)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
