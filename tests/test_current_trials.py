"""Current trials, their refresh from export files and their frequent conditions, on small made-up rows and the sample tables."""

import random
from collections import Counter
from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, duck
from trialscope.operators.versions import values_over_time
from trialscope.plans import current_trials, refresh
from trialscope.schema import EXPORT_SCHEMA
from trialscope.streaming.frequent import frequent_conditions, start_frequent_conditions, streaming_frequent_conditions

CASES = [
    (current_trials.trial_record_audit, current_trials.TRIAL_RECORD_AUDIT_SQL),
    (current_trials.treatment_progress, current_trials.TREATMENT_PROGRESS_SQL),
    (current_trials.status_counts_by_month, current_trials.STATUS_COUNTS_BY_MONTH_SQL),
    (refresh.registry_file_refresh, refresh.REGISTRY_FILE_REFRESH_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_statement(spark, data_root, query, sql, sample):
    folder = f"{data_root}/{sample}"
    assert_same_rows(query(spark, folder), duck(folder), sql)


def export(spark, rows):
    """Export rows from dicts of the columns that matter."""
    return spark.createDataFrame([tuple(row.get(c) for c in EXPORT_SCHEMA.names) for row in rows], EXPORT_SCHEMA)


def test_values_hold_until_they_change(spark):
    rows = [("a", "2020-01-05", "x"), ("a", "2020-01-09", None), ("a", "2020-04-01", "x"), ("b", "2020-02-01", "x"), ("b", "2020-03-01", "x")]
    df = spark.createDataFrame([(k, datetime.fromisoformat(at), v) for k, at, v in rows], "k string, at timestamp_ntz, v string")
    found = {(str(r.month)[:7], r.v, r.n_keys) for r in values_over_time(df, "k", "at", "v").collect()}
    nothing = {("2020-01", None, 1), ("2020-02", None, 1), ("2020-03", None, 1)}
    assert found == nothing | {("2020-02", "x", 1), ("2020-03", "x", 1), ("2020-04", "x", 2)}
    assert values_over_time(df.limit(0), "k", "at", "v").count() == 0


def test_files_load_once_and_in_order(spark, tmp_path):
    def row(file_id, trial_id, day, study_type="A"):
        return {"file_id": file_id, "trial_id": trial_id, "exported_at": datetime(2020, 1, day), "study_type": study_type}

    path = f"{tmp_path}/registry"
    types = spark.createDataFrame([("A",)], "value string")
    files = spark.createDataFrame([(2, datetime(2020, 1, 1)), (1, datetime(2020, 1, 2)), (3, datetime(2020, 1, 3))], "file_id long, pulled_at timestamp_ntz")
    first = [row(1, "t", 2), row(1, "t", 2), row(1, "u", 1, None), row(2, "t", 1), row(2, "v", 1, "shifted")]

    def state():
        report = {tuple(r)[:6] for r in refresh.load_report(spark, path).collect()}
        trials = {(r.trial_id, r.exported_at.day) for r in refresh.current_trials(spark, path).collect()}
        return report, trials, refresh.quarantined_rows(spark, path).count()

    refresh.load_files(export(spark, first), files, types, path)
    report = {(1, 3, 0, 1, 1, 0), (2, 2, 1, 1, 0, 0), (3, 0, 0, 0, 0, 0)}
    assert state() == (report, {("t", 2), ("u", 1)}, 1)
    refresh.load_files(export(spark, first), files, types, path)
    assert state() == (report, {("t", 2), ("u", 1)}, 1)

    later = [*first, row(9, "t", 1), row(9, "u", 3), row(9, "v", 2), row(9, "w", 2, "shifted")]
    refresh.load_files(export(spark, later), files, types, path)
    assert state() == (report | {(9, 4, 1, 1, 1, 1)}, {("t", 2), ("u", 3), ("v", 2)}, 2)


def check_frequent(found, counts):
    """`found` keeps to the allowed error for `counts`, the true frequency per month and condition."""
    for month, true in counts.items():
        whole = true.total()
        rows = {r.condition: r.frequency for r in found if str(r.month)[:7] == month}
        assert {c for c, n in true.items() if n >= 0.01 * whole} <= rows.keys()
        assert all(true[c] >= 0.008 * whole and abs(true[c] - n) <= 0.002 * whole for c, n in rows.items())


def test_frequent_conditions_of_a_stream(spark, tmp_path):
    rng = random.Random(4)
    source, table, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "table", "checkpoint"))
    counts = {"2020-01": Counter(), "2020-02": Counter()}
    for _ in range(2):
        rows = []
        for i in range(3_000):
            month = rng.choice([1, 2])
            # Far more conditions than a sketch holds, and some frequent ones.
            items = [f"rare {rng.random()}" for _ in range(6)] + [f"common {int(rng.expovariate(0.2))}"]
            counts[f"2020-0{month}"].update(items)
            rows.append({"exported_at": datetime(2020, month, 1 + i % 28), "conditions": "|".join([*items, ""])})
        export(spark, [*rows, {"exported_at": datetime(2020, 3, 1)}]).coalesce(2).write.mode("append").parquet(source)
        # The second run is a restart with the same checkpoint.
        start_frequent_conditions(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
    check_frequent(frequent_conditions(spark, table).collect(), counts)


def test_frequent_conditions_of_the_sample(spark, data_root):
    folder = f"{data_root}/odd"
    counts = {}
    sql = "SELECT strftime(exported_at, '%Y-%m'), unnest(string_split(conditions, '|')) FROM trial_export"
    for month, condition in duck(folder).sql(sql).fetchall():
        if condition:
            counts.setdefault(month, Counter())[condition] += 1
    found = streaming_frequent_conditions(spark, folder).collect()
    assert {str(r.month)[:7] for r in found} <= counts.keys()
    check_frequent(found, counts)
