"""Column expressions: lenient parsing, list handling and calendar arithmetic."""

from trialscope.functions.calendar import half_even_percent, months_from, whole_months_between
from trialscope.functions.lists import (
    drop_empty,
    intervention_type,
    item_count,
    normalized_item,
    site_country,
    split_items,
    trim_blanks,
)
from trialscope.functions.parsing import (
    is_day_shaped,
    is_month_shaped,
    lenient_int,
    partial_date,
    strict_date,
)

__all__ = [
    "drop_empty",
    "half_even_percent",
    "intervention_type",
    "is_day_shaped",
    "is_month_shaped",
    "item_count",
    "lenient_int",
    "months_from",
    "normalized_item",
    "partial_date",
    "site_country",
    "split_items",
    "strict_date",
    "trim_blanks",
    "whole_months_between",
]
