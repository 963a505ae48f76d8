"""Data quality checks: failed conversions, disallowed codes and quarantine."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.lists import split_items
from trialscope.functions.names import by_name
from trialscope.operators.lookup import bounded_broadcast


def parse_failures(
    df: DataFrame, cols: Sequence[str], parse: Callable[[Column], Column]
) -> DataFrame:
    """Distinct non-NULL raw texts that `parse` turns into NULL, per column.

    One row per (column_name, raw_value) with n_rows.  The columns are stacked
    into one (name, text) column first, so a single aggregate covers them all.
    """
    stacked = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), by_name(c).alias("raw_value")) for c in cols]
            )
        )
    )
    failed = stacked.where(F.col("raw_value").isNotNull() & parse(F.col("raw_value")).isNull())
    return failed.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))


def _tagged(field: str, value: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), value.alias("value"))


def _tagger(field: str) -> Callable[[Column], Column]:
    return lambda item: _tagged(field, item)


def domain_violations(
    df: DataFrame,
    domains: DataFrame,
    whole_fields: Sequence[str],
    list_fields: Mapping[str, str],
    field_col: str = "field",
    value_col: str = "value",
) -> DataFrame:
    """Values of coded fields that the domain table does not allow, with their row counts.

    `whole_fields` are checked as whole values; `list_fields` maps a field to the
    separator of its items, checked one by one.  A row counts once per distinct
    violating (field, value).  Candidate values are counted before the check, so
    the anti join sees one row per distinct value instead of one per row.
    """
    candidates = [F.array(_tagged(f, by_name(f))) for f in whole_fields]
    for f, sep in list_fields.items():
        candidates.append(F.coalesce(F.transform(split_items(f, sep), _tagger(f)), F.array()))
    flat = F.flatten(F.array(*candidates))
    per_row = F.array_distinct(F.filter(flat, lambda s: s["value"].isNotNull()))
    values = df.select(F.explode(per_row).alias("c")).select("c.field", "c.value")
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    allowed = domains.select(F.col(field_col).alias("field"), F.col(value_col).alias("value")).distinct()
    return counts.join(bounded_broadcast(allowed), on=["field", "value"], how="left_anti")


def flag_by_domain(
    df: DataFrame, col: str, allowed: DataFrame, allowed_col: str = "value", flag: str = "outside_domain"
) -> DataFrame:
    """`df` with a boolean column `flag`: true where `col` is not NULL and not an allowed value.

    The allowed values are de-duplicated and broadcast when their size allows,
    so the check adds no shuffle of `df`.
    """
    codes = bounded_broadcast(allowed.select(F.col(allowed_col).alias("_code")).distinct())
    joined = df.join(codes, by_name(col) == F.col("_code"), "left")
    return joined.withColumn(flag, by_name(col).isNotNull() & F.col("_code").isNull()).drop("_code")


def split_by_domain(
    df: DataFrame, col: str, allowed: DataFrame, allowed_col: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): rows whose non-NULL `col` is not an allowed value are quarantined.

    NULL values are accepted.  Every input row lands in exactly one of the two.
    """
    flagged = flag_by_domain(df, col, allowed, allowed_col, flag="_bad")
    return flagged.where(~F.col("_bad")).drop("_bad"), flagged.where(F.col("_bad")).drop("_bad")
