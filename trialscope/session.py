"""Where jobs keep the data they write between steps.

Intermediate tables, stream checkpoints and output folders go below the shared
folder that the cluster names in `spark.checkpoint.dir`, so that any executor
can read them back after a failure.  Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; created for local sessions that lack one."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions have no SparkContext; the setting is all there is.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialscope-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder, for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """The folder below the shared folder where `job` keeps its state and output for `source`.

    Built on `spark.checkpoint.dir` itself, so a later application with the same
    setting finds the job's checkpoint and table again; without the setting it is
    stable for one application.  Different sources never mix.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/{job}-{digest}"
