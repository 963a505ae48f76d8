"""Lenient typing of registry text columns.

Registry exports carry every field as text, and a share of it is dirty.  These
column expressions turn the text into typed values without ever raising: a value
that does not have the expected shape becomes NULL, whatever the session's ANSI
setting.  All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape tests on raw date text.  Java's `$` also matches before one final line
# terminator (\n, \r\n, \r, U+0085, U+2028, U+2029), which is the tolerance the
# conformance report keeps.
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}$"

# Whole-text shape of an integer, with an optional fraction that is dropped; a point may end the number.
INTEGER_TEXT = r"^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*\z"
# The same, but a point needs digits after it.
WHOLE_FRACTION_TEXT = r"^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\r\n]*\z"

_STRICT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRICT_MONTH = r"^[0-9]{4}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column, shape: str = INTEGER_TEXT) -> Column:
    """Integer text to int: the signed digits before any decimal point.

    `' 45 '` gives 45, `'12.7'` and `'12.'` give 12 and `'-3.9'` gives -3.  Text of any
    other shape (`'n/a'`, `'1e3'`, `'.5'`, empty text) and values outside the 32-bit
    range give NULL.  With WHOLE_FRACTION_TEXT as `shape`, `'12.'` gives NULL too.
    """
    digits = F.regexp_extract(_col(c), shape, 1)
    return F.when(digits != "", digits.try_cast("int"))


def strict_date(c: str | Column) -> Column:
    """`yyyy-MM-dd` text to a date; any other text, or a day that does not exist, gives NULL."""
    text = _col(c)
    return F.when(text.rlike(_STRICT_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def partial_date(c: str | Column) -> Column:
    """Day- or month-precision date text to a date.

    Text of exactly seven characters is read as `yyyy-MM` on the first of the
    month; any other text as `yyyy-MM-dd`.  Both readings are strict: four-digit
    year, two-digit month, a day that exists, no surrounding white space.
    """
    text = _col(c)
    month_start = F.when(
        text.rlike(_STRICT_MONTH), F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd")
    )
    return F.when(F.length(text) == 7, month_start).otherwise(strict_date(text))


def is_day_shaped(c: str | Column) -> Column:
    """True when the raw text has the `yyyy-MM-dd` shape (NULL text is not)."""
    return F.coalesce(_col(c).rlike(DAY_SHAPE), F.lit(False))


def is_month_shaped(c: str | Column) -> Column:
    """True when the raw text has the `yyyy-MM` shape (NULL text is not)."""
    return F.coalesce(_col(c).rlike(MONTH_SHAPE), F.lit(False))
