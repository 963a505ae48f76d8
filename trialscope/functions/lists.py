"""Expressions over delimited list fields.

Registry exports pack multi-valued attributes into one text field with a
separator: conditions, interventions, phases and sites use `|`, age groups use
`, `.  Splitting is literal (the separator is escaped before it reaches the
regex engine) and keeps empty items, including one after a trailing separator.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"

# Characters trimmed from both ends of an item before comparing spellings:
# space, tab, line feed, carriage return and the no-break space U+00A0.
_BLANK = "[ \\t\\n\\r\\u00A0]"
_EDGE_BLANKS = f"^{_BLANK}+|{_BLANK}+\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(c: str | Column, separator: str = LIST_SEPARATOR) -> Column:
    """Split a delimited text into an array of items, exactly as written.

    NULL text gives a NULL array, empty text gives one empty item.
    """
    return F.split(_col(c), re.escape(separator), -1)


def item_count(c: str | Column, separator: str = LIST_SEPARATOR) -> Column:
    """Number of items in a delimited text: separators plus one; NULL for NULL text."""
    return F.when(_col(c).isNotNull(), F.size(split_items(c, separator)))


def drop_empty(items: Column) -> Column:
    """The array without its empty-string items."""
    return F.filter(items, lambda x: x != "")


def trim_blanks(c: str | Column) -> Column:
    """Remove spaces, tabs, line breaks and no-break spaces from both ends."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def normalized_item(c: str | Column) -> Column:
    """An item with surrounding blanks trimmed and letters in Unicode lower case."""
    return F.lower(trim_blanks(c))


def spaced_words(c: str | Column) -> Column:
    """The words of a text in Unicode lower case, joined by single spaces; blanks of any kind separate words."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), f"{_BLANK}+", " "))


def site_country(site: Column) -> Column:
    """Country of a `Facility, City, Country` site: all text after its second `, `.

    A site with fewer than two `, ` has no country (NULL).
    """
    head = F.substring_index(site, ", ", 2)
    return F.when(F.length(head) < F.length(site), F.substring(site, F.length(head) + 3, 1 << 30))


def intervention_type(item: Column) -> Column:
    """The code written before the first `:` of an intervention item; NULL without `:`."""
    return F.when(F.instr(item, ":") > 0, F.substring_index(item, ":", 1))
