"""Generic DataFrame operators; each takes column names, so it works on any table."""

from trialscope.operators.cleaning import type_columns
from trialscope.operators.cohorts import keyword_cohort, mentions, yearly_counts
from trialscope.operators.cooccurrence import item_pairs, top_pairs
from trialscope.operators.durations import (
    duration_distribution,
    duration_quantiles,
    mean_duration,
    mean_duration_by,
    median_duration,
    with_duration,
)
from trialscope.operators.frequency import explode_items, frequency, top_items, top_k, top_per_group
from trialscope.operators.keywords import keyword_matches
from trialscope.operators.lookup import bounded_broadcast, fits_broadcast
from trialscope.operators.profiling import format_conformance, null_profile, null_share, preview, row_count
from trialscope.operators.quality import domain_violations, flag_by_domain, parse_failures, split_by_domain
from trialscope.operators.versions import duplicate_rows, latest_values, latest_versions, transitions

__all__ = [
    "bounded_broadcast",
    "domain_violations",
    "duplicate_rows",
    "duration_distribution",
    "duration_quantiles",
    "explode_items",
    "fits_broadcast",
    "flag_by_domain",
    "format_conformance",
    "frequency",
    "item_pairs",
    "keyword_cohort",
    "keyword_matches",
    "latest_values",
    "latest_versions",
    "mean_duration",
    "mean_duration_by",
    "median_duration",
    "mentions",
    "null_profile",
    "null_share",
    "parse_failures",
    "preview",
    "row_count",
    "split_by_domain",
    "top_items",
    "top_k",
    "top_pairs",
    "top_per_group",
    "transitions",
    "type_columns",
    "with_duration",
    "yearly_counts",
]
