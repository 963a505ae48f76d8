"""Invariants that hold between the registry queries on the sample tables."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trialscope.plans import categories, cohorts, conditions, durations, prepare, quality, storage, versions
from trialscope.plans.common import load_typed
from trialscope.sources.tables import field_domains, trial_export


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_frequencies_sum_to_row_count(spark, folder):
    n = trial_export(spark, folder).count()
    for query, col in [
        (categories.study_type_frequency, "frequency"),
        (categories.study_status_frequency, "frequency"),
        (categories.sponsor_frequency, "frequency"),
        (categories.sites_per_trial_distribution, "n_rows"),
    ]:
        assert total(query(spark, folder), col) == n, query.__name__


def test_item_counts_agree(spark, folder):
    export = trial_export(spark, folder)
    separators = export.where(F.col("conditions").isNotNull()).agg(
        F.sum(F.size(F.split("conditions", "[|]", -1)))
    ).first()[0]
    assert conditions.condition_items(spark, folder).count() == separators
    per_trial = conditions.conditions_per_trial_distribution(spark, folder)
    assert total(per_trial, "n_rows") == export.where(F.col("conditions").isNotNull()).count()
    phases = export.where(F.col("phases").isNotNull()).agg(F.sum(F.size(F.split("phases", "[|]", -1)))).first()[0]
    assert total(categories.phase_item_frequency(spark, folder), "frequency") == phases


def test_duration_laws(spark, folder):
    typed = load_typed(spark, folder)
    dated = typed.where(F.col("start_date").isNotNull() & F.col("completion_date").isNotNull()).count()
    assert total(durations.trial_duration_distribution(spark, folder), "frequency") == dated
    forward = durations.mean_duration_forward_only(spark, folder).first()
    assert forward.n_trials + forward.n_reversed == dated
    assert durations.reversed_date_trials(spark, folder).count() == forward.n_reversed
    swapped = durations.trial_durations(spark, folder).where(F.col("duration") < 0).count()
    assert swapped == 0


def test_cohort_laws(spark, folder):
    cohort = cohorts.keyword_cohort(spark, folder)
    assert total(cohorts.diabetes_completions_by_year(spark, folder), "n_studies") == cohort.count()
    share = cohorts.diabetes_share_by_year(spark, folder)
    assert total(share, "n_diabetes") == cohort.count()
    views = sorted(tuple(r) for r in cohorts.sql_views_diabetes_trend(spark, folder).collect())
    direct = sorted(tuple(r) for r in cohorts.diabetes_completions_by_year(spark, folder).collect())
    assert views == direct
    assert cohorts.cohort_mean_duration(spark, folder).first().n_studies == cohort.count()


def test_version_laws(spark, folder):
    export = trial_export(spark, folder)
    n_ids = export.select("trial_id").distinct().count()
    n_captures = export.select("trial_id", "exported_at").distinct().count()
    assert versions.latest_trial_versions(spark, folder).count() == n_ids
    assert total(versions.distinct_trial_type_frequency(spark, folder), "n_trials") == n_ids
    assert total(versions.status_transitions(spark, folder), "n_transitions") == n_captures - n_ids
    copies = versions.duplicate_export_rows(spark, folder)
    assert total(copies.select((F.col("n_copies") - 1).alias("extra")), "extra") == export.count() - export.distinct().count()


def test_quarantine_partitions_rows(spark, folder):
    from tests.helpers import spark_rows

    export = trial_export(spark, folder)
    base = tempfile.mkdtemp(prefix="quarantine-") + "/tables"
    ok, bad = quality.quarantine_shifted_rows(export, field_domains(spark, folder), base)
    accepted, quarantined = spark.read.schema(export.schema).parquet(ok), spark.read.schema(export.schema).parquet(bad)
    assert Counter(spark_rows(accepted.unionByName(quarantined))) == Counter(spark_rows(export))
    assert quarantined.where(F.col("study_type").isNull()).count() == 0
    assert 0 < quarantined.count() < export.count()
    assert Counter(spark_rows(quality.shifted_row_quarantine(spark, folder))) == Counter(spark_rows(quarantined))


def test_persist_rerun_gives_same_contents(spark, folder):
    first = sorted((tuple(r) for r in storage.persist_clean_trials(spark, folder).collect()), key=repr)
    second = sorted((tuple(r) for r in storage.persist_clean_trials(spark, folder).collect()), key=repr)
    assert first == second
    assert sum(n for _, n in first) == trial_export(spark, folder).count()


def test_registry_prepare_registers_view(spark, folder):
    typed = prepare.registry_prepare(spark, folder)
    assert spark.table("ct1").count() == typed.count() == trial_export(spark, folder).count()
    assert dict(typed.dtypes)["enrollment"] == "int"


def test_approximate_distinct_items_within_bound(spark, folder):
    export = trial_export(spark, folder)
    exact = export.select(F.explode(F.split("conditions", "[|]", -1)).alias("i")).distinct().count()
    approx = conditions.distinct_condition_count_approx(spark, folder).first().n_distinct
    assert abs(approx - exact) <= 0.05 * exact


def test_quantiles_are_ranked_durations(spark, folder):
    from trialscope.operators.durations import with_duration

    exact = sorted(
        r[0] for r in with_duration(load_typed(spark, folder), "start_date", "completion_date").select("duration").collect()
    )
    n = len(exact)
    rows = durations.duration_quantiles_approx(spark, folder).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        lo, hi = max(1, int(r.q * n - 0.01 * n - 1)), min(n, int(r.q * n + 0.01 * n + 1) + 1)
        assert r.duration in exact[lo - 1 : hi]


def test_persist_never_replaces_a_folder_it_did_not_write(spark, folder):
    existing = tempfile.mkdtemp(prefix="not-ours-")
    with pytest.raises(FileExistsError):
        storage.write_typed_table(load_typed(spark, folder), existing)
    fresh = existing + "/table"
    storage.write_typed_table(load_typed(spark, folder), fresh)
    storage.write_typed_table(load_typed(spark, folder), fresh)
    assert total(storage.partition_row_counts(spark, fresh), "n_rows") == trial_export(spark, folder).count()
