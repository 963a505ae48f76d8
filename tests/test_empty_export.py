"""Every query runs on an export with no rows and gives the empty-table answers."""

import tempfile

import pytest

from trialscope.catalog import QUERIES
from trialscope.sources.tables import read_table


@pytest.fixture(scope="module")
def empty_folder(spark, data_root):
    folder = tempfile.mkdtemp(prefix="empty-export-")
    source = f"{data_root}/sf0.001"
    for name in ["trial_export", "export_files", "condition_synonyms", "field_domains"]:
        table = read_table(spark, source, name)
        if name == "trial_export":
            table = table.limit(0)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


ONE_ROW = {
    "export_row_count": (0,),
    "mean_trial_duration": (None,),
    "median_trial_duration": (0, None),
    "mean_duration_forward_only": (0, 0, None),
    "cohort_mean_duration": (0, 0, None),
    "distinct_condition_count_approx": (0,),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_export(spark, empty_folder, name):
    rows = [tuple(r) for r in QUERIES[name](spark, empty_folder).collect()]
    if name in ONE_ROW:
        assert rows == [ONE_ROW[name]]
    elif name == "null_profile":
        assert rows == [tuple([0] * 22)]
    elif name in ("null_share_profile",):
        assert len(rows) == 22 and all(r[1] == 0 and r[2] == 0 and r[3] is None for r in rows)
    elif name in ("date_format_conformance", "date_conformance_all_columns"):
        assert rows and all(r[1:5] == (0, 0, 0, 0) and r[5] is None for r in rows)
    elif name == "export_file_row_counts":
        assert rows and all(r[3] == 0 and r[4] == 0 for r in rows)
    elif name == "registry_file_refresh":
        # Files that are listed but hold no rows are reported too.
        assert rows and all(r[1:] == (0, 0, 0, 0, 0) for r in rows)
    elif name == "funder_type_frequency":
        assert rows == []
    else:
        assert rows == [], name
