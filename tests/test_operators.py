"""Generic operators on small hand-made tables, odd rows included."""

import datetime

from pyspark.sql import functions as F

from trialscope.functions.parsing import DAY_SHAPE, MONTH_SHAPE
from trialscope.operators.cleaning import type_columns
from trialscope.operators.cohorts import keyword_cohort, yearly_counts
from trialscope.operators.cooccurrence import item_pairs, top_pairs
from trialscope.operators.durations import (
    duration_distribution,
    duration_quantiles,
    mean_duration,
    median_duration,
)
from trialscope.operators.frequency import frequency, top_items, top_per_group
from trialscope.operators.keywords import keyword_matches
from trialscope.operators.lookup import bounded_broadcast, fits_broadcast
from trialscope.operators.profiling import format_conformance, null_profile, preview, row_count
from trialscope.operators.quality import domain_violations, parse_failures, split_by_domain
from trialscope.operators.versions import duplicate_rows, latest_versions, transitions

# A made-up registry extract written the way messy exports come: a month-only
# date, an impossible date, junk in the study type, a list with an empty item.
TRIALS = [
    (1, "INTERVENTIONAL", "COMPLETED", "Type 2 Diabetes|Obesity", "120", "2018-01-15", "2019-05-14"),
    (2, "INTERVENTIONAL", "COMPLETED", "Prediabetes|DIABETES", "45", "2017-06", "2019-06"),
    (3, "OBSERVATIONAL", "COMPLETED", "Diabetic Foot", "n/a", "2020-01-31", "2020-02-29"),
    (4, "INTERVENTIONAL", "RECRUITING", "Healthy", "12.7", "2021-05-01", None),
    (5, "OBSERVATIONAL", "COMPLETED", "Healthy|Healthy", None, "2021-06-01", "2020-06-01"),
    (6, "INTERVENTIONAL", "Completed", "Type 2 Diabetes", "300", "2015-03", "2016-03-01"),
    (7, None, "COMPLETED", "diabetes insipidus", "8", None, "2021-12"),
    (8, "France", "TERMINATED", None, "3000000000", "UNKNOWN", "2021-02-30"),
    (9, "INTERVENTIONAL", "COMPLETED", "Obesity|| Healthy", "0", "2010", "2012-07-04"),
    (10, "OBSERVATIONAL", "RECRUITING", "Healthy", "1000", "1990-01", "2100-01"),
]
SCHEMA = (
    "`Trial Id` int, `Study Type` string, `Study Status` string, Conditions string, "
    "Enrollment string, `Start Date` string, `Completion Date` string"
)


def trials(spark):
    return spark.createDataFrame(TRIALS, SCHEMA)


def typed(spark):
    return type_columns(trials(spark), ["Enrollment"], ["Start Date", "Completion Date"])


def test_type_columns_keeps_rows_and_positions(spark):
    df = typed(spark)
    assert df.columns == trials(spark).columns
    assert dict(df.dtypes)["Enrollment"] == "int"
    assert dict(df.dtypes)["Start Date"] == "date"
    assert df.count() == 10
    assert df.agg(F.sum("Enrollment")).first()[0] == 1485


def test_format_conformance(spark):
    got = {r.column_name: r for r in format_conformance(trials(spark), ["Start Date", "Completion Date"], {"day": DAY_SHAPE, "month": MONTH_SHAPE}).collect()}
    start, end = got["Start Date"], got["Completion Date"]
    assert (start.n_day, start.n_month, start.n_conforming, start.n_rows, start.pct) == (4, 3, 7, 10, 70)
    assert (end.n_day, end.n_month, end.n_conforming, end.pct) == (6, 3, 9, 90)


def test_profiles_on_empty_table(spark):
    empty = trials(spark).where(F.lit(False))
    row = format_conformance(empty, ["Start Date"], {"day": DAY_SHAPE}).first()
    assert (row.n_day, row.n_rows, row.pct) == (0, 0, None)
    assert list(null_profile(empty).first()) == [0] * 7
    assert row_count(empty).first().n_rows == 0
    assert mean_duration(empty, "Start Date", "Completion Date").first().average_duration is None


def test_null_profile_counts_failed_conversions(spark):
    assert list(null_profile(typed(spark)).first()) == [0, 1, 0, 1, 3, 3, 2]


def test_frequency_orders_ties_by_key_with_null_last(spark):
    got = [tuple(r) for r in frequency(trials(spark), "Study Type").collect()]
    assert got == [("INTERVENTIONAL", 5), ("OBSERVATIONAL", 3), ("France", 1), (None, 1)]


def test_top_items_counts_items_as_written(spark):
    got = [tuple(r) for r in top_items(trials(spark), "Conditions", k=20, alias="condition").collect()]
    assert got[:3] == [("Healthy", 4), ("Obesity", 2), ("Type 2 Diabetes", 2)]
    rest = sorted(got[3:])
    assert rest == sorted(
        [("", 1), (" Healthy", 1), ("DIABETES", 1), ("Diabetic Foot", 1), ("Prediabetes", 1), ("diabetes insipidus", 1)]
    )
    assert top_items(trials(spark), "Conditions", k=2, alias="c").count() == 2


def test_top_per_group_ranks_without_gaps(spark):
    counts = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 5), ("a", "z", 1), ("b", "x", 2), (None, "q", 3)], "g string, item string, n long"
    )
    got = sorted(tuple(r) for r in top_per_group(counts.fillna("-", ["g"]), ["g"], "item", "n", 2).collect())
    assert got == [("-", 1, "q", 3), ("a", 1, "x", 5), ("a", 2, "y", 5), ("b", 1, "x", 2)]
    with_null = {(r.g, r.rank): r.item for r in top_per_group(counts, ["g"], "item", "n", 2).collect()}
    assert with_null[(None, 1)] == "q" and len(with_null) == 4


def test_durations(spark):
    dist = [tuple(r) for r in duration_distribution(typed(spark), "Start Date", "Completion Date").collect()]
    assert dist == [(1320, 1), (24, 1), (15, 1), (12, 2), (0, 1)]
    assert mean_duration(typed(spark), "Start Date", "Completion Date").first()[0] == 231.0
    med = median_duration(typed(spark), "Start Date", "Completion Date").first()
    assert (med.n_trials, med.median_duration) == (6, 13.5)


def test_duration_quantiles_rank_error(spark, data_root):
    from trialscope.plans.common import load_typed
    from trialscope.operators.durations import with_duration

    t = load_typed(spark, f"{data_root}/sf0.01")
    exact = sorted(r[0] for r in with_duration(t, "start_date", "completion_date").select("duration").collect())
    n = len(exact)
    for r in duration_quantiles(t, "start_date", "completion_date").collect():
        ok = [i for i in range(1, n + 1) if exact[i - 1] == r.duration and abs(i - r.q * n) <= 0.01 * n + 1]
        assert ok, (r.q, r.duration)


def test_keyword_cohort_and_yearly_counts(spark):
    cohort = keyword_cohort(typed(spark), "Conditions", "diabetes", "Study Status", "COMPLETED", "Completion Date")
    assert sorted(r[0] for r in cohort.select("Trial Id").collect()) == [1, 2, 7]
    got = [tuple(r) for r in yearly_counts(cohort, "Completion Date").collect()]
    assert got == [(2021, 1), (2019, 2)]


def test_keyword_matches(spark, monkeypatch):
    keywords = spark.createDataFrame([("Diabetes",), ("healthy",), ("OBESITY",), ("diabetes",), ("betes",), (None,), ("",)], "keyword string")
    whole = sorted((r["Trial Id"], r.keyword) for r in keyword_matches(trials(spark), "Conditions", keywords).collect())
    texts = {r["Trial Id"]: r["Conditions"].lower() for r in trials(spark).where("Conditions IS NOT NULL").collect()}
    words = ["diabetes", "healthy", "obesity", "betes", ""]
    assert whole == sorted((i, word) for i, text in texts.items() for word in words if word in text)
    monkeypatch.setattr("trialscope.operators.keywords.KEYWORDS_AT_ONCE", 2)
    assert whole == sorted((r["Trial Id"], r.keyword) for r in keyword_matches(trials(spark), "Conditions", keywords).collect())
    none = keyword_matches(trials(spark), "Conditions", keywords.where("keyword = 'no such'"))
    assert none.count() == 0


def test_item_pairs(spark):
    df = spark.createDataFrame([("b|a|b||c",), ("a",), (None,), ("a|b",)], "l string")
    got = sorted(tuple(r) for r in item_pairs(df, "l").collect())
    assert got == [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c")]
    top = [tuple(r) for r in top_pairs(df, "l", k=2).collect()]
    assert top == [("a", "b", 2), ("a", "c", 1)]


def test_lookup_size_check(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 10) and not fits_broadcast(small, 9)
    assert bounded_broadcast(small, 5).count() == 10


T = datetime.datetime


def test_versions(spark):
    rows = [
        ("A", T(2020, 1, 1), "RECRUITING"),
        ("A", T(2021, 1, 1), "COMPLETED"),
        ("A", T(2021, 1, 1), "COMPLETED"),
        ("A", T(2019, 1, 1), None),
        ("B", T(2020, 5, 5), "RECRUITING"),
        ("C", T(2020, 5, 5), "WITHDRAWN"),
        ("C", T(2022, 5, 5), "WITHDRAWN"),
    ]
    df = spark.createDataFrame(rows, "id string, at timestamp_ntz, status string")
    latest = {r.id: (r.at, r.status, r.n_versions) for r in latest_versions(df, "id", "at").collect()}
    assert latest == {"A": (T(2021, 1, 1), "COMPLETED", 3), "B": (T(2020, 5, 5), "RECRUITING", 1), "C": (T(2022, 5, 5), "WITHDRAWN", 2)}
    dups = [tuple(r) for r in duplicate_rows(df, ["id", "at"]).collect()]
    assert dups == [("A", T(2021, 1, 1), 2)]
    moves = {(r.from_value, r.to_value): r.n_transitions for r in transitions(df, "id", "at", "status").collect()}
    assert moves == {(None, "RECRUITING"): 1, ("RECRUITING", "COMPLETED"): 1, ("WITHDRAWN", "WITHDRAWN"): 1}


def test_quality_checks(spark):
    df = spark.createDataFrame(
        [("ALL", "PHASE1|Phase 2", "ADULT, OLDER_ADULT"), ("F", "PHASE1|PHASE1", "Adult, Adult"), (None, None, "ADULT,CHILD")],
        "sex string, phases string, age string",
    )
    domains = spark.createDataFrame(
        [("sex", "ALL"), ("phases", "PHASE1"), ("age", "ADULT"), ("age", "OLDER_ADULT"), ("age", "CHILD")],
        "field string, value string",
    )
    got = sorted(tuple(r) for r in domain_violations(df, domains, ["sex"], {"phases": "|", "age": ", "}).collect())
    assert got == [("age", "ADULT,CHILD", 1), ("age", "Adult", 1), ("phases", "Phase 2", 1), ("sex", "F", 1)]
    accepted, quarantined = split_by_domain(df, "sex", domains.where("field = 'sex'"))
    assert accepted.count() == 2 and [r.sex for r in quarantined.collect()] == ["F"]
    fails = sorted(tuple(r) for r in parse_failures(trials(spark), ["Enrollment"], lambda c: c.try_cast("int")).collect())
    assert fails == [("Enrollment", "12.7", 1), ("Enrollment", "3000000000", 1), ("Enrollment", "n/a", 1)]


def test_transitions_with_one_hot_key_split_over_partitions(spark):
    from pyspark.sql import Window

    hours = datetime.timedelta(hours=1)
    statuses = ["A", "B", "C", None]
    rows = [("HOT", T(2000, 1, 1) + i * hours, statuses[i % 4 if i % 7 else 1]) for i in range(6000)]
    rows += [(f"K{j}", T(2001, 1, 1) + i * hours, statuses[(i + j) % 2]) for j in range(200) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, status string")
    w = Window.partitionBy("k").orderBy("at")
    plain = (
        df.select(F.lag("status").over(w).alias("f"), F.col("status").alias("t"), F.row_number().over(w).alias("n"))
        .where("n > 1")
        .groupBy("f", "t")
        .count()
    )
    want = {(r.f, r.t): r["count"] for r in plain.collect()}
    got = {(r.from_value, r.to_value): r.n_transitions for r in transitions(df, "k", "at", "status").collect()}
    assert got == want
    assert sum(got.values()) == len(rows) - 201


def test_preview(spark):
    got = [tuple(r) for r in preview(trials(spark), 3, cols=["Trial Id", "Conditions"], order_by=["Trial Id"]).collect()]
    assert got == [(1, "Type 2 Diabetes|Obesity"), (2, "Prediabetes|DIABETES"), (3, "Diabetic Foot")]
    assert preview(trials(spark), 4).count() == 4


def test_read_csv_infers_types_without_a_schema(spark):
    import tempfile

    from trialscope.sources.csv_files import read_csv, write_csv

    path = tempfile.mkdtemp(prefix="csv-infer-") + "/out"
    write_csv(trials(spark), path)
    back = read_csv(spark, path)
    assert dict(back.dtypes)["Trial Id"] == "int" and dict(back.dtypes)["Enrollment"] == "string"
    assert back.count() == 10


def test_generic_operators_accept_awkward_column_names(spark):
    df = spark.createDataFrame(
        [("a", "x|y", 1, T(2020, 1, 1)), ("a", "x", 2, T(2021, 1, 1)), ("b", "y", 3, T(2020, 1, 1))],
        "`grp.name` string, `the list` string, `n v` int, `at time` timestamp_ntz",
    )
    top = [tuple(r) for r in top_items(df, "the list", k=5, alias="item.name").collect()]
    assert top == [("x", 2), ("y", 2)]
    counts = df.groupBy("`grp.name`").count()
    ranked = top_per_group(counts, ["grp.name"], "grp.name", "count", 1)
    assert ranked.count() == 2
    latest = {r[0]: r[2] for r in latest_versions(df, "grp.name", "at time").collect()}
    assert latest == {"a": 2, "b": 3}


def test_longer_items_count_under_their_last_words(spark):
    from trialscope.operators.frequency import roll_up_by_last_words

    rows = [("stage i prostate cancer", 2), ("prostate cancer", 5), ("cancer", 1), ("breast cancer", 4), ("precancer", 7)]
    found = roll_up_by_last_words(spark.createDataFrame(rows, "item string, n long"), "item", "n", "total")
    assert {r.item: r.total for r in found.collect()} == {
        "stage i prostate cancer": 2, "prostate cancer": 7, "cancer": 12, "breast cancer": 4, "precancer": 7
    }
