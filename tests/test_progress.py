"""Progress, spelling and large-file operators on small made-up rows, against plain versions of their rules."""

import random
from itertools import product
from statistics import mean, median

import numpy as np
import pytest

from trialscope.operators.progress import distribution_distance, expected_completions, mean_intervals, share_running, under_way_by_month
from trialscope.operators.spellings import merge_spellings
from trialscope.plans import conditions, prepare, progress
from trialscope.sources.csv_files import write_csv
from trialscope.sources.large_csv import read_large_csv
from pyspark.sql import functions as F


def test_share_running_counts_unfinished_runs_until_they_were_last_seen(spark):
    rows = [("a", 2, True), ("a", 2, False), ("a", 3, False), ("a", 5, True), ("b", 1, False), ("c", None, True), (None, 4, True)]
    found = share_running(spark.createDataFrame(rows, "kind string, months int, done boolean"), "kind", "months", "done")
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 2, 4, 1, 0.75), ("a", 5, 1, 1, 0.0), (None, 4, 1, 1, 0.0)]


def test_months_without_runs_have_rows(spark):
    rows = [("2020-01-31", "2020-01-31"), ("2020-01-01", "2020-02-29"), ("2020-04-10", "2020-04-11"), ("2021-01-01", "2020-01-01"), (None, "2020-01-01")]
    df = spark.createDataFrame(rows, "a string, b string").select(F.to_date("a").alias("a"), F.to_date("b").alias("b"))
    found = [(str(m)[:7], *n) for m, *n in under_way_by_month(df, "a", "b").orderBy("month").collect()]
    assert found == [("2020-01", 2, 1, 2), ("2020-02", 0, 1, 1), ("2020-03", 0, 0, 0), ("2020-04", 1, 1, 1)]
    assert under_way_by_month(df.limit(0), "a", "b").count() == 0


def test_expected_completions_follow_older_years(spark):
    # Of four old runs two completed after a year; of two young ones as many may follow.
    rows = [(2018, 1), (2018, 1), (2018, None), (2018, None), (2020, None), (2020, None)]
    found = expected_completions(spark.createDataFrame(rows, "y int, age int"), "y", "age", F.lit(2020))
    assert sorted(map(tuple, found.collect())) == [(2018, 4, 2, 2.0), (2020, 2, 0, 1.0)]


def test_intervals_hold_the_stated_share_of_all_draws(spark):
    values = {"even": [1, 2, 2, 30], "odd": [5, 7, 11, 12, 100], "one": [9], None: [0, 0, 1]}
    rows = [(kind, value) for kind, group in values.items() for value in group]
    found = mean_intervals(spark.createDataFrame([*rows, ("one", None)], "kind string, value long"), "kind", "value")
    for row in found.collect():
        group = values[row.kind]
        draws = list(product(group, repeat=len(group)))
        assert (row.n_rows, row["mean"], row["median"]) == (len(group), mean(group), median(group))
        for name, of in (("mean", mean), ("median", median)):
            drawn = np.array([of(draw) for draw in draws], float)
            low, high = row[f"{name}_low"], row[f"{name}_high"]
            assert np.mean(drawn < low - 1e-9) <= 0.04 and np.mean(drawn <= low + 1e-9) >= 0.01
            assert np.mean(drawn > high + 1e-9) <= 0.04 and np.mean(drawn >= high - 1e-9) >= 0.01


def test_distance_of_one_group_from_the_others(spark):
    rows = [("a", 1), ("a", 2), ("b", 5), ("b", 6), ("c", 2), ("c", 5)]
    df = spark.createDataFrame(rows, "kind string, value int")
    assert {r.kind: r.distance for r in distribution_distance(df, "kind", "value").collect()} == {"a": 0.75, "b": 0.75, "c": 0.25}
    assert distribution_distance(df.where("kind = 'a'"), "kind", "value").count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def alike(a, b):
    differing = [(x, y) for x, y in zip(a.split(" "), b.split(" "), strict=False) if x != y]
    if len(a.split(" ")) != len(b.split(" ")) or len(differing) != 1:
        return False
    return all(len(w) >= 5 and not any(c in "0123456789" for c in w) for w in differing[0]) and one_edit(*differing[0])


def plain_groups(terms):
    names, groups = sorted(terms), []
    for name in names:
        near = [group for group in groups if any(alike(name, other) for other in group)]
        groups = [group for group in groups if group not in near] + [[name, *(other for group in near for other in group)]]
    return sorted((min(g, key=lambda t: (-terms[t], t)), sorted(g), sum(terms[t] for t in g)) for g in groups)


def test_merged_spellings_match_a_comparison_of_all_terms(spark):
    rng = random.Random(2)
    words = ["syndrome", "sjogren", "sjögren", "hepatitis", "b", "c", "type1", "type2", "cancer", "cance", "canc", "stage"]
    terms = {" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(60)}
    for term in sorted(terms)[:40]:
        at = rng.randrange(len(term))
        if term[at] != " ":
            terms |= {term[:at] + "x" + term[at + 1 :], term[:at] + "y" + term[at:]}
    counted = {term: rng.randint(1, 5) for term in sorted(terms)}
    found = merge_spellings(spark.createDataFrame(list(counted.items()), "term string, n long"))
    assert sorted((r.term, r.spellings, r.n) for r in found.collect()) == plain_groups(counted)


def test_condition_misspellings_of_the_sample(spark, data_root):
    folder = f"{data_root}/odd"
    counted = {}
    for (listed,) in spark.read.parquet(f"{folder}/trial_export.parquet").select("conditions").collect():
        for item in (listed or "").split("|"):
            term = " ".join(word for word in item.lower().translate(dict.fromkeys(map(ord, "\t\n\r "), " ")).split(" ") if word)
            if term:
                counted[term] = counted.get(term, 0) + 1
    found = conditions.condition_misspellings(spark, folder)
    assert sorted(map(tuple, found.collect())) == plain_groups(counted)


def test_ingest_checks_can_be_read(spark, data_root):
    folder = f"{data_root}/odd"
    prepare.registry_prepare(spark, folder)
    checks = {row.column_name: row for row in spark.table("ct1_checks").collect()}
    nulls = prepare.null_profile_query(spark, folder).first().asDict()
    assert {name: row.n_null for name, row in checks.items()} == nulls
    assert {row.n_rows for row in checks.values()} == {spark.table("ct1").count()}
    for row in prepare.date_format_conformance(spark, folder).collect():
        assert (checks[row.column_name].n_day, checks[row.column_name].n_month) == (row.n_day, row.n_month)


@pytest.mark.parametrize("part_bytes", ["40", "1000000"])
def test_records_that_span_lines_and_parts_of_a_file(spark, tmp_path, part_bytes):
    rng = random.Random(1)
    texts = [None, "", " ", "plain", 'say "hi", then go', "two\nlines", '"\n"\n\n', "é\r\nü", ",", '""']
    rows = [(i, rng.choice(texts), rng.choice(texts)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, a string, `b c` string")
    write_csv(df.coalesce(1).sortWithinPartitions("id"), str(tmp_path / "one"))
    settings = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = read_large_csv(spark, str(tmp_path / "one"), "`b c` string, id long").orderBy("record_no").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    line, expected = 2, []
    for i, a, b in rows:
        expected.append((i + 1, line, b, i, a))
        line += 1 + (a or "").count("\n") + (b or "").count("\n")
    assert list(map(tuple, found)) == expected


def test_duration_intervals_cover_every_study_type(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = progress.duration_intervals(spark, folder).collect()
    assert found and all(r.mean_low <= r.mean_duration <= r.mean_high and r.median_low <= r.median_duration <= r.median_high for r in found)
