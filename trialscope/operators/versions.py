"""Record versions: copies, the latest capture of each key, and changes between captures.

An export can carry the same record several times: exact copies of one capture
and older captures of the same key.  These operators rely only on the capture
time: rows equal in key and capture time are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.names import by_name
from trialscope.session import shared_root


def latest_values(
    df: DataFrame, key: str, order_col: str, cols: Sequence[str]
) -> DataFrame:
    """Per key, the named columns of its row with the greatest `order_col`.

    `max_by` is merged map-side, so a key with very many rows is reduced in each
    partition before the shuffle.
    """
    payload = F.struct(*[by_name(c).alias(c) for c in cols])
    latest = df.groupBy(by_name(key).alias(key)).agg(
        F.max_by(payload, by_name(order_col)).alias("_latest")
    )
    return latest.select(by_name(key), *[F.col("_latest").getField(c).alias(c) for c in cols])


def latest_versions(
    df: DataFrame, key: str, order_col: str, count_alias: str | None = "n_versions"
) -> DataFrame:
    """One row per key: its most recently captured row, every column as written.

    With `count_alias`, adds the number of distinct capture times of the key.
    The latest row comes from `max_by`, which each map task applies to its own
    rows first: a key with very many copies or versions leaves every map task
    as a single row, so no reducer receives a hot key's rows.  The count comes
    from a narrow aggregate on (key, capture time) and is joined on the key,
    where both sides hold one row per key.
    """
    cols = df.columns
    in_order = [by_name(c) for c in cols]
    latest = latest_values(df, key, order_col, [c for c in cols if c != key]).select(*in_order)
    if count_alias is None:
        return latest
    n_versions = df.groupBy(by_name(key).alias(key)).agg(
        F.count_distinct(by_name(order_col)).alias(count_alias)
    )
    return latest.join(n_versions, on=key, how="inner").select(*in_order, count_alias)


def duplicate_rows(df: DataFrame, key_cols: Sequence[str], alias: str = "n_copies") -> DataFrame:
    """Groups of copies with at least two members: the key columns and the group size.

    `key_cols` must identify a row's content (for an export, key and capture time).
    """
    counts = df.groupBy(*[by_name(c).alias(c) for c in key_cols]).agg(
        F.count(F.lit(1)).alias(alias)
    )
    return counts.where(F.col(alias) > 1)


def consecutive_versions(df: DataFrame, key: str, order_col: str, value: Column) -> DataFrame:
    """Each version of a key beside the one before it: key, before, after, old and new.

    `before` and `after` are capture times, `old` and `new` the values of `value`.
    Copies collapse first (one row per key and capture time); first versions have no row.

    The versions are range-partitioned on (key, capture time), so a key with
    a very large number of versions is split over several partitions instead
    of landing in one task.  Pairs are formed inside each (partition, key)
    chunk; the pairs that cross a partition boundary join the last version of
    a partition to the first of the next non-empty one, when both share a key.
    """
    # Rows equal in key and capture time are copies, so de-duplicating on all
    # three columns keeps one row per version, with a hash aggregate.
    versions = df.select(by_name(key).alias("_k"), by_name(order_col).alias("_t"), value.alias("_v")).distinct()
    # Checkpointed, so both uses below see the same rows in the same partitions.
    shared_root(df.sparkSession)
    ordered = versions.repartitionByRange("_k", "_t").checkpoint(eager=True)
    chunks = ordered.withColumn("_part", F.spark_partition_id())

    in_chunk = Window.partitionBy("_part", "_k").orderBy("_t")
    paired = chunks.select(
        F.col("_k").alias("key"),
        F.lag("_t").over(in_chunk).alias("before"),
        F.col("_t").alias("after"),
        F.lag("_v").over(in_chunk).alias("old"),
        F.col("_v").alias("new"),
        (F.row_number().over(in_chunk) > 1).alias("_has_previous"),
    ).where("_has_previous")

    # First and last version of every partition: one row per partition.
    row = F.struct("_k", "_t", "_v")
    position = F.struct("_k", "_t")
    edges = chunks.groupBy("_part").agg(
        F.min_by(row, position).alias("_first"), F.max_by(row, position).alias("_last")
    )
    # Ordering the per-partition rows needs one task, and they number no more
    # than the shuffle partitions.
    along = Window.orderBy("_part")
    crossing = edges.select(F.lag("_last").over(along).alias("_prev"), "_first").where(
        F.col("_prev._k") == F.col("_first._k")
    )
    crossing = crossing.select(
        F.col("_first._k").alias("key"),
        F.col("_prev._t").alias("before"),
        F.col("_first._t").alias("after"),
        F.col("_prev._v").alias("old"),
        F.col("_first._v").alias("new"),
    )
    return paired.drop("_has_previous").unionByName(crossing)


def transitions(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    from_alias: str = "from_value",
    to_alias: str = "to_value",
    count_alias: str = "n_transitions",
) -> DataFrame:
    """How often `value_col` went from one value to another between consecutive versions.

    Pairs whose value stayed the same are counted too; NULL is a value of its own.
    """
    pairs = consecutive_versions(df, key, order_col, by_name(value_col))
    return pairs.groupBy(F.col("old").alias(from_alias), F.col("new").alias(to_alias)).agg(
        F.count(F.lit(1)).alias(count_alias)
    )


def change_log(df: DataFrame, key: str, order_col: str, cols: Sequence[str]) -> DataFrame:
    """One row per text column in `cols` that differs between consecutive versions of a key.

    Returns the key, `order_col` of the later version, column_name,
    `previous_<order_col>`, old_value and new_value.  NULL equals NULL and
    differs from every text.
    """
    pairs = consecutive_versions(df, key, order_col, F.struct(*[by_name(c).alias(c) for c in cols]))
    fields = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("old").getField(c).alias("old_value"),
            F.col("new").getField(c).alias("new_value"),
        )
        for c in cols
    ]
    changed = F.filter(F.array(*fields), lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return pairs.select("key", "before", "after", F.inline(changed)).select(
        F.col("key").alias(key),
        F.col("after").alias(order_col),
        "column_name",
        F.col("before").alias(f"previous_{order_col}"),
        "old_value",
        "new_value",
    )


def values_over_time(df: DataFrame, key: str, order_col: str, value_col: str) -> DataFrame:
    """How many keys had each value at the end of each month, by their latest version until then.

    Returns month (its first day), `value_col` and n_keys, from the month of the
    first version to that of the last.  NULL is a value of its own.  Keys are not
    repeated for every month: only their changes are counted, and summed up.
    """
    months = df.select(by_name(key).alias("key"), F.trunc(by_name(order_col), "month").alias("month"), by_name(order_col).alias("at"), by_name(value_col).alias("value"))
    last = months.agg(F.max("month")).first()[0]
    ends = months.groupBy("key", "month").agg(F.max_by(F.struct("value"), "at").alias("now"))
    ends = ends.withColumn("old", F.lag("now").over(Window.partitionBy("key").orderBy("month")))
    gained = F.struct(F.col("now.value").alias("value"), F.lit(1).alias("change"))
    lost = F.struct(F.col("old.value").alias("value"), F.lit(-1).alias("change"))
    steps = F.when(F.col("old").isNull(), F.array(gained)).otherwise(F.array(gained, lost))
    changes = ends.select("month", F.inline(steps)).groupBy("month", "value").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("value").orderBy("month")
    totals = changes.select(
        "month",
        "value",
        F.sum("change").over(in_order).alias("n_keys"),
        F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.lit(last).cast("date")).alias("until"),
    ).where("n_keys > 0")
    each_month = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return totals.select(each_month.alias("month"), F.col("value").alias(value_col), "n_keys")
