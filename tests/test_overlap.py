"""Estimates from stored condition summaries against exact sets of trials."""

from collections import defaultdict

from trialscope.plans.common import load_typed
from trialscope.plans.overlap import condition_overlaps, write_condition_summaries


def test_overlaps_are_close_for_any_years(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.01", str(tmp_path / "summaries")
    write_condition_summaries(spark, folder, path)
    canonical = dict(spark.read.parquet(f"{folder}/condition_synonyms.parquet").select("term", "canonical").collect())
    rows = load_typed(spark, folder).selectExpr("trial_id", "conditions", "year(start_date)").where("start_date IS NOT NULL").collect()
    for first, last in ((1900, 2100), (2015, 2018)):
        trials = defaultdict(set)
        for trial, listed, year in rows:
            for item in (listed or "").split("|") if first <= year <= last else ():
                if item in canonical:
                    trials[canonical[item]].add(trial)
        found = condition_overlaps(spark.read.parquet(path).where(f"start_year BETWEEN {first} AND {last}")).collect()
        assert {(r.condition_a, r.condition_b) for r in found} == {(a, b) for a in trials for b in trials if a < b}
        for row in found:
            a, b = trials[row.condition_a], trials[row.condition_b]
            assert abs(row.n_either - len(a | b)) <= 0.05 * len(a | b) and abs(row.n_both - len(a & b)) <= 0.05 * len(a | b)
