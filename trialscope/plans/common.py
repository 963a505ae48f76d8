"""The registry export bound to the generic operators, and shared SQL fragments.

Every registry query reads its tables from a folder through these helpers and
types the export the same way: enrollment as a lenient int, start and
completion dates from day- or month-precision text.  The SQL fragments state the
same rules for DuckDB, so each query can carry a DuckDB statement of what it
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators.cleaning import type_columns
from trialscope.schema import TYPED_DATE_COLUMNS, TYPED_INT_COLUMNS
from trialscope.sources.tables import trial_export

COMPLETED = "COMPLETED"


def typed_export(export: DataFrame) -> DataFrame:
    """The export with enrollment, start_date and completion_date typed in place."""
    return type_columns(export, TYPED_INT_COLUMNS, TYPED_DATE_COLUMNS)


def load_typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_export(trial_export(spark, folder))


# DuckDB forms of the typing rules, used by the DuckDB statements of the queries.
def sql_partial_date(c: str) -> str:
    return (
        f"(CASE WHEN length({c}) = 7 THEN CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c} || '-01', '%Y-%m-%d') AS DATE) END "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_strict_date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_lenient_int(c: str, after_point: str = "*") -> str:
    return (
        f"TRY_CAST(NULLIF(regexp_extract({c}, '^[ \\t\\r\\n]*([+-]?[0-9]+)(\\.[0-9]{after_point})?[ \\t\\r\\n]*$', 1), '') "
        f"AS INTEGER)"
    )


def sql_months(a: str, b: str) -> str:
    lo, hi = f"least({a}, {b})", f"greatest({a}, {b})"
    return (
        f"CAST(12 * (year({hi}) - year({lo})) + month({hi}) - month({lo}) "
        f"- CASE WHEN day({hi}) < day({lo}) THEN 1 ELSE 0 END AS BIGINT)"
    )


# Typed export as a DuckDB common table expression named `typed`.
SQL_TYPED = (
    "typed AS (SELECT * REPLACE ("
    f"{sql_lenient_int('enrollment')} AS enrollment, "
    f"{sql_partial_date('start_date')} AS start_date, "
    f"{sql_partial_date('completion_date')} AS completion_date) FROM trial_export)"
)

# Typed export rows with both dates and their duration in complete months.
SQL_DURATIONS = (
    SQL_TYPED
    + ", durations AS (SELECT *, "
    + sql_months("start_date", "completion_date")
    + " AS duration FROM typed WHERE start_date IS NOT NULL AND completion_date IS NOT NULL)"
)

# Whole-value shape tests that, like Java's `$`, tolerate one final line terminator.
SQL_LINE_END = "(\\n|\\r\\n|\\r|\\x{85}|\\x{2028}|\\x{2029})?$"
SQL_DAY_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}" + SQL_LINE_END
SQL_MONTH_SHAPE = "^[0-9]{4}-[0-9]{2}" + SQL_LINE_END


def sql_half_even_percent(part: str, whole: str) -> str:
    num, den = f"(100 * CAST({part} AS BIGINT))", f"CAST(NULLIF({whole}, 0) AS BIGINT)"
    q, r = f"({num} // {den})", f"({num} % {den})"
    return (
        f"CAST({q} + CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} = {den} AND {q} % 2 = 1 "
        f"THEN 1 ELSE 0 END AS INTEGER)"
    )
