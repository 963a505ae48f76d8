"""Linked item tables: lists can be put together again, and a rerun replaces all tables."""

import tempfile

from pyspark.sql import functions as F

from trialscope.plans.storage import LIST_COLUMNS, read_list_items, write_relational_tables
from trialscope.schema import EXPORT_COLUMNS, EXPORT_SCHEMA


def _trials(spark, rows):
    given = [tuple(row.get(c) for c in EXPORT_COLUMNS) for row in rows]
    return spark.createDataFrame(given, EXPORT_SCHEMA)


def test_items_rebuild_the_lists_and_reruns_replace(spark):
    path = tempfile.mkdtemp(prefix="relational-") + "/tables"
    write_relational_tables(_trials(spark, [{"trial_id": "old", "phases": "P1"}]), path)
    rows = [{"trial_id": "t1", "conditions": "a||a|", "phases": ""}, {"trial_id": "t2", "locations": "x, y, z"}]
    write_relational_tables(_trials(spark, rows), path)
    items = read_list_items(spark, path)
    lists = items.groupBy("trial_id", "list_name").agg(F.sort_array(F.collect_list(F.struct("position", "item"))).alias("i"))
    rebuilt = {(r.trial_id, r.list_name): "|".join(item for _, item in r.i) for r in lists.collect()}
    assert rebuilt == {(r["trial_id"], c): r[c] for r in rows for c in LIST_COLUMNS if r.get(c) is not None}
