"""Typing a raw text table in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialscope.functions.parsing import lenient_int, partial_date


def type_columns(
    df: DataFrame, int_cols: Sequence[str] = (), date_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace integer and partial-date text columns by typed ones, under the same names.

    Keeps every row and every other column; values that do not convert become
    NULL.  One projection, so it fuses with the scan into a single stage.
    """
    typed = {c: lenient_int(c) for c in int_cols}
    typed.update({c: partial_date(c) for c in date_cols})
    return df.withColumns(typed) if typed else df
