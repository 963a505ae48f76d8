"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_from(earlier: str | Column, later: str | Column) -> Column:
    """Complete calendar months from `earlier` to `later` (negative when reversed).

    12 x (year difference) + (month difference), minus one when the later day of
    month is smaller than the earlier one: 15 Jan to 14 Mar is 1 month and
    31 Jan to 29 Feb is 0.  Plain date fields, so no time zone can shift it.
    """
    lo, hi = _col(earlier), _col(later)
    months = (F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)
    short = F.when(F.dayofmonth(hi) < F.dayofmonth(lo), 1).otherwise(0)
    return (months - short).cast("bigint")


def whole_months_between(a: str | Column, b: str | Column) -> Column:
    """Complete calendar months between two dates in either order; never negative.

    NULL when either date is NULL (`least` and `greatest` would skip the NULL).
    """
    a, b = _col(a), _col(b)
    span = months_from(F.least(a, b), F.greatest(a, b))
    return F.when(a.isNotNull() & b.isNotNull(), span)


def half_even_percent(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole rounded half to even, as int; NULL when whole is 0.

    Integer arithmetic throughout, so 1 in 8 gives exactly 12 and no floating
    point error can move a value across a half.
    """
    num = _col(part).cast("bigint") * 100
    den = F.when(_col(whole) > 0, _col(whole).cast("bigint"))
    r = num % den
    q = ((num - r) / den).cast("bigint")
    bump = F.when(r * 2 > den, 1).when((r * 2 == den) & (q % 2 == 1), 1).otherwise(0)
    return (q + bump).cast("int")
