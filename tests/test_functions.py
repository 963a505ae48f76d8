"""Typing, list and calendar expressions on small hand-made values."""

import datetime

import pytest
from pyspark.sql import functions as F

from trialscope.functions import (
    half_even_percent,
    intervention_type,
    item_count,
    lenient_int,
    normalized_item,
    partial_date,
    site_country,
    split_items,
    strict_date,
    whole_months_between,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


INT_CASES = [
    ("+7", 7),
    ("-3.9", -3),
    ("12.7", 12),
    ("12.", 12),
    (" 45 ", 45),
    ("\t45\n", 45),
    ("007", 7),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("3000000000", None),
    ("1e3", None),
    (".5", None),
    ("n/a", None),
    ("NA", None),
    ("TBD", None),
    ("", None),
    ("4 5", None),
    ("45 ", None),
    (None, None),
]


def test_lenient_int(spark):
    values, expected = zip(*INT_CASES)
    assert one_column(spark, list(values), lenient_int) == list(expected)


D = datetime.date
DATE_CASES = [
    ("2019-05", D(2019, 5, 1)),
    ("2019-05-01", D(2019, 5, 1)),
    ("2020-02-29", D(2020, 2, 29)),
    ("2019-02-30", None),
    ("2019-13", None),
    ("2019-13-01", None),
    ("2021", None),
    ("2021-3-4", None),
    ("2009-6-10", None),
    ("2021-03-04 x", None),
    (" 2019-05-01", None),
    ("2019-05-01 ", None),
    ("2019-05-01\n", None),
    ("2019-05\n", None),
    ("17/02/2013", None),
    ("Jan-2025", None),
    ("UNKNOWN", None),
    ("abcdefg", None),
    ("", None),
    (None, None),
]


def test_partial_date(spark):
    values, expected = zip(*DATE_CASES)
    assert one_column(spark, list(values), partial_date) == list(expected)


def test_month_form_equals_first_of_month(spark):
    got = one_column(spark, ["2018-11", "2018-11-01"], partial_date)
    assert got[0] == got[1] == D(2018, 11, 1)


def test_strict_date_rejects_month_form(spark):
    assert one_column(spark, ["2019-05", "2019-05-07"], strict_date) == [None, D(2019, 5, 7)]


def test_partial_date_ignores_ansi_setting(spark):
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            values, expected = zip(*DATE_CASES)
            assert one_column(spark, list(values), partial_date) == list(expected)
            values, expected = zip(*INT_CASES)
            assert one_column(spark, list(values), lenient_int) == list(expected)
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


MONTH_CASES = [
    (D(2020, 1, 15), D(2020, 3, 14), 1),
    (D(2020, 1, 15), D(2020, 3, 15), 2),
    (D(2020, 1, 31), D(2020, 2, 29), 0),
    (D(2020, 2, 29), D(2021, 2, 28), 11),
    (D(2019, 5, 14), D(2018, 1, 15), 15),
    (D(1990, 1, 1), D(2100, 1, 1), 1320),
    (D(2020, 6, 1), D(2020, 6, 1), 0),
    (None, D(2020, 6, 1), None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_whole_months_between(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(MONTH_CASES, "a date, b date, want long")
        rows = df.select(
            whole_months_between("a", "b").alias("ab"), whole_months_between("b", "a").alias("ba"), "want"
        ).collect()
        for r in rows:
            assert r.ab == r.want and r.ba == r.want
        dst = spark.createDataFrame([(D(2017, 10, 15), D(2017, 11, 15))], "a date, b date")
        assert dst.select(whole_months_between("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_half_even_percent(spark):
    cases = [(1, 8, 12), (3, 8, 38), (5, 8, 62), (1, 3, 33), (2, 3, 67), (8, 8, 100), (0, 5, 0), (0, 0, None)]
    df = spark.createDataFrame(cases, "part long, whole long, want int")
    for r in df.select(half_even_percent("part", "whole").alias("got"), "want").collect():
        assert r.got == r.want


def test_split_items_keeps_empty_items(spark):
    values = ["A||B|", "", "Healthy", " Healthy |healthy", "a.b|c*d", None]
    got = one_column(spark, values, split_items)
    assert got == [["A", "", "B", ""], [""], ["Healthy"], [" Healthy ", "healthy"], ["a.b", "c*d"], None]
    assert one_column(spark, values, item_count) == [4, 1, 1, 2, 2, None]


def test_split_on_other_separator(spark):
    got = one_column(spark, ["CHILD, ADULT", "ADULT,OLDER_ADULT"], lambda c: split_items(c, ", "))
    assert got == [["CHILD", "ADULT"], ["ADULT,OLDER_ADULT"]]


def test_site_country(spark):
    sites = ["Hospital, Seoul, Korea, Republic of", "Clinic, Lyon, France", "Clinic, Lyon", "A, B, ", "Solo"]
    assert one_column(spark, sites, site_country) == ["Korea, Republic of", "France", None, "", None]


def test_intervention_type(spark):
    items = ["DRUG: Aspirin", "DEVICE: pump, portable", "no colon", "A:B:C", ": x"]
    assert one_column(spark, items, intervention_type) == ["DRUG", "DEVICE", None, "A", ""]


def test_normalized_item(spark):
    items = ["  Healthy\t", "HEALTHY\r\n", "Sjögren", "  ", "Ménière Disease"]
    assert one_column(spark, items, normalized_item) == ["healthy", "healthy", "sjögren", "", "ménière disease"]
