"""Jobs find their state again in a later application with the same shared folder."""

import os
import pathlib
import subprocess
import sys
import tempfile

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from trialscope.plans.storage import persist_clean_trials
from trialscope.streaming.ingest import streaming_registry_ingest

shared, folder = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", shared).getOrCreate()
)
persisted = persist_clean_trials(spark, folder).groupBy().sum("n_rows").first()[0]
print("rows", persisted, streaming_registry_ingest(spark, folder).count())
"""


def test_second_application_replaces_and_resumes(data_root):
    shared = tempfile.mkdtemp(prefix="restart-")
    root = str(pathlib.Path(__file__).parent.parent)
    outputs = []
    for _ in range(2):
        done = subprocess.run(
            [sys.executable, "-c", APPLICATION, shared, f"{data_root}/sf0.001"],
            env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, check=True, timeout=300,
        )
        outputs.append([line for line in done.stdout.splitlines() if line.startswith("rows")])
    assert outputs[0] == outputs[1] != []
    assert len(list(pathlib.Path(shared).glob("clean-trials-*"))) == 1
    assert len(list(pathlib.Path(shared).glob("streaming-ingest-*"))) == 1
    assert len(list(pathlib.Path(shared).glob("streaming-ingest-*/checkpoint/commits/[0-9]*"))) == 1
