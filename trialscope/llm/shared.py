"""Intermediate results in the folder that driver and executors share."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from trialscope.session import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there; works on every machine of a cluster."""
    scheme, colon, rest = uri.partition(":")
    if scheme == "file" and colon:
        uri = "/" + rest.lstrip("/")
    return FileSystem.from_uri(uri)


def read_rows(uri: str) -> list[dict]:
    """The rows of a small Parquet folder; none if the folder does not exist."""
    files, path = open_folder(uri)
    if files.get_file_info(path).type == FileType.NotFound:
        return []
    return pq.read_table(path, filesystem=files, partitioning=None).to_pylist()
