"""Comparison of Spark results with DuckDB statements of the same queries."""

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["trial_export", "export_files", "condition_synonyms", "field_domains"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    got, want = spark_rows(df), duck_rows(con, sql)
    if ordered:
        assert got == want
    else:
        diff_missing = Counter(want) - Counter(got)
        diff_extra = Counter(got) - Counter(want)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
        )
