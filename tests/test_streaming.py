"""Streaming jobs give the batch answer after restarts, whatever the batching."""

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from trialscope.plans.cohorts import diabetes_completions_by_year
from trialscope.plans.common import typed_export
from trialscope.plans.versions import latest_trial_versions
from trialscope.schema import EXPORT_COLUMNS
from trialscope.sources.tables import trial_export
from trialscope.streaming.buckets import bucket_folders, bucket_of
from trialscope.streaming.conditions import CURRENT_CONDITIONS_SQL, current_conditions, start_current_conditions
from trialscope.streaming.ingest import start_ingest
from trialscope.streaming.latest import current_trials, start_latest_versions
from trialscope.streaming.trend import current_trend, start_yearly_trend


def _staged_files(spark, folder, n_files, newest_first=False):
    """The export split into n Parquet files, in the order they should arrive."""
    export = trial_export(spark, folder)
    order = F.desc("exported_at") if newest_first else F.rand(7)
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    export.repartitionByRange(n_files, order).write.parquet(f"{staging}/parts")
    parts = sorted(glob.glob(f"{staging}/parts/part-*.parquet"))
    return parts


def _feed(parts, source):
    os.makedirs(source, exist_ok=True)
    for p in parts:
        shutil.copy(p, source)


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_resumes_without_loss_or_duplicates(spark, data_root):
    folder = f"{data_root}/odd"
    parts = _staged_files(spark, folder, 6)
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    _feed(parts[:3], source)
    start_ingest(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    first = spark.read.parquet(table).count()
    assert 0 < first < trial_export(spark, folder).count()
    _feed(parts[3:], source)
    start_ingest(spark, source, table, checkpoint, files_per_batch=2).awaitTermination()
    start_ingest(spark, source, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    want = typed_export(trial_export(spark, folder))
    assert got.schema == want.schema
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_trend_resumes_and_counts_late_rows(spark, data_root):
    folder = f"{data_root}/odd"
    parts = _staged_files(spark, folder, 5, newest_first=True)
    base = tempfile.mkdtemp(prefix="stream-trend-")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    _feed(parts[:2], source)
    start_yearly_trend(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    _feed(parts[2:], source)
    start_yearly_trend(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    want = diabetes_completions_by_year(spark, folder)
    assert _rows(current_trend(spark, table), ["year", "n_studies"]) == _rows(want, ["year", "n_studies"])


def test_latest_versions_never_overwritten_by_older_capture(spark, data_root):
    folder = f"{data_root}/odd"
    parts = _staged_files(spark, folder, 4, newest_first=True)
    base = tempfile.mkdtemp(prefix="stream-latest-")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    _feed(parts[:1], source)
    start_latest_versions(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    _feed(parts[1:], source)
    start_latest_versions(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    got = current_trials(spark, table)
    want = latest_trial_versions(spark, folder)
    assert _rows(got, EXPORT_COLUMNS) == _rows(want, EXPORT_COLUMNS)


def test_replayed_commit_is_a_no_op(spark):
    from trialscope.streaming.snapshots import commit_snapshot, read_current

    table = tempfile.mkdtemp(prefix="snapshots-") + "/t"
    commit_snapshot(spark.createDataFrame([(1,)], "x int"), table, 0)
    commit_snapshot(spark.createDataFrame([(2,)], "x int"), table, 1)
    commit_snapshot(spark.createDataFrame([(3,)], "x int"), table, 1)
    assert [r.x for r in read_current(spark, table).collect()] == [2]
    assert spark.read.parquet(table + "/_commits").count() == 2


def test_stop_mid_stream_then_resume(spark, data_root):
    import time

    folder = f"{data_root}/odd"
    parts = _staged_files(spark, folder, 8)
    base = tempfile.mkdtemp(prefix="stream-stop-")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    _feed(parts, source)
    query = start_ingest(spark, source, table, checkpoint, files_per_batch=1)
    deadline = time.time() + 60
    while query.isActive and not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    start_ingest(spark, source, table, checkpoint, files_per_batch=3).awaitTermination()
    got = spark.read.parquet(table)
    want = typed_export(trial_export(spark, folder))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_merge_latest_both_ways_agree(spark, data_root):
    from trialscope.streaming.latest import merge_latest

    export = trial_export(spark, f"{data_root}/odd")
    older = export.where(F.col("exported_at") < "2015-01-01")
    newer = export.where(F.col("exported_at") >= "2012-01-01")
    from trialscope.operators.versions import latest_versions

    current = latest_versions(older, "trial_id", "exported_at", count_alias=None)
    small = merge_latest(current, newer)
    large = merge_latest(current, newer, max_broadcast_rows=0)
    want = latest_versions(export, "trial_id", "exported_at", count_alias=None)
    assert _rows(small, EXPORT_COLUMNS) == _rows(want, EXPORT_COLUMNS)
    assert _rows(large, EXPORT_COLUMNS) == _rows(want, EXPORT_COLUMNS)


def test_only_buckets_with_changes_are_rewritten(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base = tempfile.mkdtemp(prefix="stream-buckets-")
    source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
    trial_export(spark, folder).write.parquet(source)
    start_latest_versions(spark, source, table, checkpoint).awaitTermination()
    before = bucket_folders(spark, table)
    changed = current_trials(spark, table).limit(1).withColumn("exported_at", F.expr("exported_at + INTERVAL 1 DAY"))
    changed = changed.withColumn("study_status", F.lit("CHANGED")).checkpoint()
    changed.write.mode("append").parquet(source)
    start_latest_versions(spark, source, table, checkpoint).awaitTermination()
    after = bucket_folders(spark, table)
    assert {bucket for bucket in after if after[bucket] != before[bucket]} == {changed.select(bucket_of("trial_id")).first()[0]}
    assert current_trials(spark, table).where("study_status = 'CHANGED'").exceptAll(changed).count() == 0
    assert current_trials(spark, table).count() == trial_export(spark, folder).select("trial_id").distinct().count()


def test_condition_counts_follow_new_versions_in_any_order(spark, data_root):
    folder = f"{data_root}/odd"
    for newest_first in (False, True):
        parts = _staged_files(spark, folder, 3, newest_first)
        base = tempfile.mkdtemp(prefix="stream-conditions-")
        source, table, checkpoint = f"{base}/source", f"{base}/table", f"{base}/checkpoint"
        _feed(parts[:2], source)
        start_current_conditions(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
        _feed(parts[2:], source)
        start_current_conditions(spark, source, table, checkpoint).awaitTermination()
        start_current_conditions(spark, source, table, checkpoint).awaitTermination()
        assert_same_rows(current_conditions(spark, table), duck(folder), CURRENT_CONDITIONS_SQL)


def test_a_replayed_batch_counts_once(spark, data_root, monkeypatch):
    """The first attempt stops between the commit of the counts and that of the versions."""
    from trialscope.streaming import conditions

    table = tempfile.mkdtemp(prefix="stream-replay-")
    batch = trial_export(spark, f"{data_root}/sf0.001").select("trial_id", "exported_at", "conditions", "study_status")
    update, commit = conditions._update(table), conditions.commit_buckets

    def stop_at_versions(df, key, path, batch_id):
        if key == "trial_id":
            raise RuntimeError("stopped")
        commit(df, key, path, batch_id)

    monkeypatch.setattr(conditions, "commit_buckets", stop_at_versions)
    try:
        update(batch, 0)
    except RuntimeError:
        monkeypatch.setattr(conditions, "commit_buckets", commit)
    update(batch, 0)
    update(batch, 1)
    assert_same_rows(current_conditions(spark, table), duck(f"{data_root}/sf0.001"), CURRENT_CONDITIONS_SQL)
