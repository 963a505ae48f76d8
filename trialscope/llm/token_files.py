"""Document lengths in flat token files.

A flat token file is nothing but token ids, 16-bit and little-endian, each
document followed by a separator id.  There is no index, so the files are read
in blocks of equal size, in parallel, and searched for separators.  A document
may span blocks: a running maximum over a file's blocks carries the last
separator before each block, and a running sum the number of documents.  Only
these two numbers per block go through the scan, then back to the blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.shared import checkpointed, open_folder
from trialscope.llm.tokens import encoder
from trialscope.llm.words import rows
from trialscope.session import scratch_path

BLOCK_TOKENS = 4_000_000
TOKEN_BYTES = 2


def write_token_files(docs: DataFrame, separator: int) -> DataFrame:
    """Write the texts of `docs` (doc_id, text) to flat token files of some thousand documents each.

    Returns path, tokens and ids, the doc_ids in the order of the file.  A missing
    text is an empty document; other columns are ignored.  The files lie below the
    session's shared folder.
    """
    folder = scratch_path(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder().encode, np.uint16(separator).tobytes()
        system, root = open_folder(folder)
        system.create_dir(root)
        for batch in batches:
            path, ids, tokens = f"{uuid.uuid4().hex}.bin", [], 0
            with system.open_output_stream(f"{root}/{path}", compression=None) as out:
                for doc_id, text in rows([batch]):
                    data = np.frombuffer(encode(text or ""), "<u4").astype("<u2").tobytes() + end
                    out.write(data)
                    ids.append(doc_id)
                    tokens += len(data) // TOKEN_BYTES
            columns = [pa.array([f"{folder}/{path}"]), pa.array([tokens]), pa.array([ids], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "tokens", "ids"])

    return checkpointed(docs.select("doc_id", "text").mapInArrow(write, "path string, tokens long, ids array<long>"))


def separators(data: bytes, separator: int, first: int, at_end: bool) -> np.ndarray:
    """Places in the file of the separators in a block that starts at token `first`.

    At the end of the file, tokens without a separator after them end at the file's end.
    """
    ids = np.frombuffer(data, "<u2")
    found = np.flatnonzero(ids == separator) + first
    if at_end and len(ids) and ids[-1] != separator:
        found = np.append(found, first + len(ids))
    return found


def document_lengths(files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """path, document (from 0), start and n_tokens for each document of `files` (path, tokens).

    `tokens` is the number of tokens in the file.  The separator is not counted;
    two separators in a row enclose an empty document.  Empty files have none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, tokens, first in rows(batches):
            system, place = open_folder(path)
            size = min(block_tokens, tokens - first)
            with system.open_input_file(place) as file:
                data = file.read_at(size * TOKEN_BYTES, first * TOKEN_BYTES)
            found = separators(data, separator, first, first + size == tokens)
            columns = [pa.array([path]), pa.array([first], pa.int64()), pa.array([found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "first", "ends"])

    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))
    blocks = files.where("tokens > 0").select("path", "tokens", F.explode(starts).alias("first"))
    tasks = max(1, files.agg(F.sum(F.ceil(F.col("tokens") / block_tokens))).first()[0] or 0)
    found = checkpointed(blocks.repartition(int(tasks)).mapInArrow(search, "path string, first long, ends array<long>"))
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "first", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        "path",
        "first",
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    stitched = found.join(sums, ["path", "first"])
    begins = F.concat(F.array("open_since"), F.transform("ends", lambda end: end + 1))
    each = stitched.select("path", "before", F.posexplode(F.arrays_zip(F.slice(begins, F.lit(1), F.size("ends")).alias("start"), "ends")))
    return each.select(
        "path",
        (F.col("before") + F.col("pos")).alias("document"),
        F.col("col")["start"].alias("start"),
        (F.col("col")["ends"] - F.col("col")["start"]).alias("n_tokens"),
    )
