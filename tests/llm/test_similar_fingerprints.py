"""SimHash components against a comparison of all fingerprints, on made-up texts and fingerprints."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trialscope.llm import similar_fingerprints
from trialscope.llm.queries import fingerprint_components

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = dict(enumerate(range(len(prints))))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghé", k=5)) for _ in range(300)]
    found = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 400))) for _ in range(40)]
    found += [f"{text} {vocabulary[i]}" for i, text in enumerate(found[:30])]
    return [*found, found[3].upper(), found[3].replace(" ", "\n "), None, "", " \t", "one", "One two", "word " * 120_000]


def test_components_match_all_pairs(spark, texts):
    prints = [plain_fingerprint(text) for text in texts[:-1]]
    prints.append(xxhash.xxh64_intdigest(b"word word word", 42))
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, node string").repartition(3)
    found = {row.doc_id: row for row in similar_fingerprints.similar_fingerprints(docs).collect()}
    assert {i: row.fingerprint % 2**64 for i, row in found.items()} == dict(enumerate(prints))
    assert {i: row.component_id for i, row in found.items()} == plain_components(prints)
    assert len({row.component_id for row in found.values()}) < len(set(prints))


@pytest.mark.parametrize("long_list", [1000, 2])
def test_chains_of_similar_fingerprints(spark, monkeypatch, long_list):
    """Many fingerprints around a few centres, some of them in long lists, given in place of texts."""
    monkeypatch.setattr(similar_fingerprints, "LONG_LIST", long_list)
    rng = random.Random(long_list)
    prints = [0, 2**64 - 1, 3, 5 << 60]
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(150):
            prints.append(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(similar_fingerprints, "fingerprints", lambda text: F.col(text).cast("string").cast("long"))
    docs = spark.createDataFrame([(i, str(value)) for i, value in enumerate(signed)], "doc_id long, text string")
    found = similar_fingerprints.similar_fingerprints(docs).collect()
    assert {row.doc_id: row.component_id for row in found} == plain_components(prints)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "same words here"), (7, "same words here"), (7, "same words here"), (None, "other"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_fingerprints.similar_fingerprints(docs).collect()
    assert sorted((str(row.doc_id), str(row.component_id)) for row in found) == [("2", "2"), ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert similar_fingerprints.similar_fingerprints(docs.limit(0)).count() == 0


def test_query_over_the_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    ids = sorted(docs)
    prints = [plain_fingerprint(docs[i]) for i in ids]
    roots = plain_components(prints)
    expected = {i: (f"{prints[n]:016x}", ids[roots[n]]) for n, i in enumerate(ids)}
    assert {row.doc_id: tuple(row)[1:] for row in fingerprint_components(spark, folder).select("doc_id", "fingerprint", "component_id").collect()} == expected
