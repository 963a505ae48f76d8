"""The command line lists and runs queries."""

import tempfile

from trialscope.catalog import QUERIES
from trialscope.cli import main
from trialscope.sources.csv_files import write_csv
from trialscope.sources.tables import trial_export


def test_list(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES)
    assert any(line.startswith("top_conditions: ") for line in lines)


def test_run_shows_rows(spark, data_root, capsys):
    assert main(["run", "study_type_frequency", "--tables", f"{data_root}/sf0.001", "--show", "3"]) == 0
    assert "study_type" in capsys.readouterr().out


def test_run_writes_output(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["run", "top_conditions", "--tables", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_report_from_csv(spark, data_root):
    folder = tempfile.mkdtemp(prefix="cli-report-")
    export = trial_export(spark, f"{data_root}/sf0.001")
    write_csv(export, f"{folder}/csv")
    assert main(["report", "--csv", f"{folder}/csv", "--output", f"{folder}/report"]) == 0
    report = {(r.section, r.label): r.value for r in spark.read.parquet(f"{folder}/report").collect()}
    assert report["profile", "n_rows"] == export.count()
    assert report["profile", "study_type_n_null"] == export.where("study_type is null").count()
    assert report["study_types", "INTERVENTIONAL"] == export.where("study_type = 'INTERVENTIONAL'").count()
