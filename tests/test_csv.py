"""CSV export round trips and schema inference."""

import datetime
import tempfile

import pytest

from trialscope.sources.csv_files import infer_csv_schema, read_csv, read_csv_downloads, read_export_csv, write_csv
from trialscope.sources.tables import trial_export

SCHEMA = "a string, b string, n bigint, t timestamp_ntz"

# Made-up field values chosen to break naive CSV handling: quotes, commas,
# line breaks of three kinds, surrounding spaces, empty text next to NULL.
ROWS = [
    ("plain", None, 1, datetime.datetime(2020, 1, 2, 3, 4, 5, 123456)),
    ("", " padded ", None, datetime.datetime(2020, 1, 2)),
    ('say "hi", then go', "l1\nl2\r\nl3\r", 3, None),
    ('\\"odd\\', ",", 4, datetime.datetime(1999, 12, 31, 23, 59, 59, 1)),
    ("#not a comment", "NULL", 5, None),
    ("Sjögren Ménière", "\u0085", 6, None),
    ("2019-05-01\n", "\n", 7, None),
    (None, None, None, None),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_round_trip_is_lossless(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = tempfile.mkdtemp(prefix="csv-a-") + "/out"
    write_csv(df, first)
    back = read_csv(spark, first, df.schema)
    assert _rows(back) == _rows(df)
    second = tempfile.mkdtemp(prefix="csv-b-") + "/out"
    write_csv(back, second)
    assert _rows(read_csv(spark, second, df.schema)) == _rows(df)


def test_backslash_escape_shifts_fields(spark):
    path = tempfile.mkdtemp(prefix="csv-c-") + "/out"
    df = spark.createDataFrame([('say "hi", then go', "next")], "a string, b string")
    write_csv(df, path)
    default_escape = read_csv(spark, path, df.schema, escape="\\").first()
    assert tuple(default_escape) != ('say "hi", then go', "next")
    assert tuple(read_csv(spark, path, df.schema).first()) == ('say "hi", then go', "next")


def test_export_round_trip(spark, data_root):
    export = trial_export(spark, f"{data_root}/odd")
    path = tempfile.mkdtemp(prefix="csv-d-") + "/out"
    write_csv(export.repartition(3), path)
    back = read_export_csv(spark, path)
    assert back.schema == export.schema
    assert back.exceptAll(export).count() == 0 and export.exceptAll(back).count() == 0


def test_infer_schema(spark):
    df = spark.createDataFrame([(1, "x", 2.5), (2, "y", None)], "i int, s string, d double")
    path = tempfile.mkdtemp(prefix="csv-e-") + "/out"
    write_csv(df, path)
    got = [tuple(r) for r in infer_csv_schema(spark, path).orderBy("position").collect()]
    assert got == [(1, "i", "int"), (2, "s", "string"), (3, "d", "double")]


# A made-up ten-record export in the shape registry downloads have: header row,
# one record spanning two lines, a quoted comma, junk and gaps in several fields.
EDGE_CSV = """Trial Id,Study Type,Study Status,Conditions,Interventions,Enrollment,Start Date,Completion Date
1,INTERVENTIONAL,COMPLETED,Type 2 Diabetes|Obesity,DRUG: A|DRUG: B,120,2018-01-15,2019-05-14
2,INTERVENTIONAL,COMPLETED,Prediabetes|DIABETES,"DEVICE: pump, portable",45,2017-06,2019-06
3,OBSERVATIONAL,COMPLETED,Diabetic Foot,,n/a,2020-01-31,2020-02-29
4,INTERVENTIONAL,RECRUITING,Healthy,"OTHER: line one
line two",12.7,2021-05-01,
5,OBSERVATIONAL,COMPLETED,Healthy|Healthy,OTHER: C,,2021-06-01,2020-06-01
6,INTERVENTIONAL,Completed,Type 2 Diabetes,DRUG: A,300,2015-03,2016-03-01
7,,COMPLETED,diabetes insipidus,DRUG: D,8,,2021-12
8,France,TERMINATED,,DRUG: E,3000000000,UNKNOWN,2021-02-30
9,INTERVENTIONAL,COMPLETED,Obesity|| Healthy,DRUG: F,0,2010,2012-07-04
10,OBSERVATIONAL,RECRUITING,Healthy,OTHER: G,1000,1990-01,2100-01
"""


def test_edge_csv_answers(spark):
    import os

    from pyspark.sql import functions as F

    from trialscope.operators.cleaning import type_columns
    from trialscope.operators.cohorts import keyword_cohort, yearly_counts
    from trialscope.operators.durations import duration_distribution, mean_duration
    from trialscope.operators.frequency import frequency, top_items
    from trialscope.operators.profiling import null_profile

    folder = tempfile.mkdtemp(prefix="edge-csv-")
    with open(os.path.join(folder, "trials.csv"), "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    raw = read_csv(spark, folder, escape="\\")
    assert raw.count() == 10
    types = dict(raw.dtypes)
    assert types["Trial Id"] == "int" and all(t == "string" for c, t in types.items() if c != "Trial Id")
    assert raw.where(F.col("Trial Id") == 4).first().Interventions == "OTHER: line one\nline two"

    typed = type_columns(raw, ["Enrollment"], ["Start Date", "Completion Date"])
    assert list(null_profile(typed).first()) == [0, 1, 0, 1, 1, 3, 3, 2]
    assert typed.agg(F.sum("Enrollment")).first()[0] == 1485
    assert [tuple(r) for r in frequency(typed, "Study Type").collect()] == [
        ("INTERVENTIONAL", 5), ("OBSERVATIONAL", 3), ("France", 1), (None, 1)
    ]
    assert [tuple(r) for r in top_items(typed, "Conditions", 3, alias="c").collect()] == [
        ("Healthy", 4), ("Obesity", 2), ("Type 2 Diabetes", 2)
    ]
    dist = [tuple(r) for r in duration_distribution(typed, "Start Date", "Completion Date").collect()]
    assert dist == [(1320, 1), (24, 1), (15, 1), (12, 2), (0, 1)]
    assert mean_duration(typed, "Start Date", "Completion Date").first()[0] == 231.0
    cohort = keyword_cohort(typed, "Conditions", "diabetes", "Study Status", "COMPLETED", "Completion Date")
    assert [tuple(r) for r in yearly_counts(cohort, "Completion Date").collect()] == [(2021, 1), (2019, 2)]


def _csv_folder(*files):
    import pathlib

    folder = pathlib.Path(tempfile.mkdtemp(prefix="csv-header-"))
    for i, text in enumerate(files):
        (folder / f"{i}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_columns_are_found_by_header_name(spark):
    moved = read_csv(spark, _csv_folder("n,more,b,a\n1,x,two,one\n"), "a string, b string, n bigint")
    assert moved.columns == ["a", "b", "n", "more"]
    assert [tuple(r) for r in moved.collect()] == [("one", "two", 1, "x")]
    assert moved.count() == 1 and moved.select("b").first().b == "two"


def test_missing_column_and_differing_headers_are_errors(spark):
    with pytest.raises(ValueError, match="missing from the CSV header: b"):
        read_csv(spark, _csv_folder("a\n1\n"), "a string, b string")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, _csv_folder("a,b\n1,2\n", "b,a\n2,1\n"), "a string, b string").collect()


def test_downloads_are_read_each_by_its_own_header(spark):
    folder = _csv_folder("a,b\n1,\"x\ny\"\n", "more,b,a\nm,y,2\n", "a,b\n3,z\n", "")
    found = read_csv_downloads(spark, folder, "a string, b string")
    assert found.columns == ["a", "b", "more"]
    assert sorted(map(tuple, found.collect()), key=str) == [("1", "x\ny", None), ("2", "y", "m"), ("3", "z", None)]
    with pytest.raises(ValueError, match="missing from the CSV header: b"):
        read_csv_downloads(spark, _csv_folder("a,b\n1,2\n", "a\n1\n"), "a string, b string")
