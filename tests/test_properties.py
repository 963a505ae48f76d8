"""Typing and month arithmetic agree with plain Python versions on generated values."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.functions import lenient_int, partial_date, whole_months_between

DIGIT = st.sampled_from("0123456789")
NOISE = st.sampled_from([" ", "\t", "\n", "-", "/", ".", "+", "e", "x", " ", " ", ""])


@st.composite
def date_texts(draw):
    year = "".join(draw(st.lists(DIGIT, min_size=2, max_size=5)))
    # Year 0 exists for Spark's proleptic calendar but not for Python's date type.
    year = "2000" if year == "0000" else year
    month = "".join(draw(st.lists(DIGIT, min_size=1, max_size=3)))
    day = "".join(draw(st.lists(DIGIT, min_size=0, max_size=3)))
    text = year + draw(NOISE) + month + (draw(NOISE) + day if day else "")
    return draw(NOISE) + text + draw(NOISE)


def python_partial_date(text):
    if text is None:
        return None
    if len(text) == 7:
        text = text + "-01" if re.fullmatch(r"[0-9]{4}-[0-9]{2}", text) else None
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    year, month, day = (int(p) for p in text.split("-"))
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


@st.composite
def int_texts(draw):
    body = draw(st.sampled_from(["", "+", "-", "--"])) + "".join(draw(st.lists(DIGIT, min_size=0, max_size=11)))
    if draw(st.booleans()):
        body += "." + "".join(draw(st.lists(DIGIT, min_size=0, max_size=3)))
    return draw(NOISE) + body + draw(NOISE)


def python_lenient_int(text):
    m = re.fullmatch(r"[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def python_months(a, b):
    lo, hi = min(a, b), max(a, b)
    return 12 * (hi.year - lo.year) + hi.month - lo.month - (1 if hi.day < lo.day else 0)


SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(date_texts(), min_size=50, max_size=200))
def test_partial_date_matches_python(spark, texts):
    texts += ["2020-02-29", "1900-02-29", "2019-04-31", "2019-12", "0001-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(partial_date("t")).collect()]
    assert got == [python_partial_date(t) for t in texts]


@SETTINGS
@given(st.lists(int_texts(), min_size=50, max_size=200))
def test_lenient_int_matches_python(spark, texts):
    texts += ["2147483647", "-2147483648", "2147483648", "12.", "-0.9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [python_lenient_int(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.dates(), st.dates()), min_size=50, max_size=200))
def test_months_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(whole_months_between(F.col("a"), F.col("b"))).collect()]
    assert got == [python_months(a, b) for a, b in pairs]
