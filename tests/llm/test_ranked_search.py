"""Ranked search against scores computed for every pair of query and document, on made-up texts."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from trialscope.llm import ranked_search
from trialscope.llm.queries import benchmark_sources

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, queries, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = []
    for item in {item for item, _ in queries}:
        asked = {term for other, text in queries if other == item for term in terms(text)}
        scores = []
        for doc_id, c in counts:
            norm = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in asked & c.keys()
            )
            scores.append((-score, doc_id is None, doc_id))
        found += [(item, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:k]) if score < 0]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé7", k=rng.randint(1, 4))) for _ in range(150)]
    found = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(300)]
    return [*found, *found[:20], None, "", "--", "Word, word; WORD " * 5000, f"{found[0]}\n{found[1]}"]


@pytest.fixture(scope="module")
def queries(texts):
    return [(1, texts[4]), (2, texts[5] + "!"), (2, texts[5] + "!"), (2, texts[6]), (3, None), (4, "not-there"), (5, "WORD"), (None, texts[7])]


def search(spark, docs, queries, **settings):
    table = spark.createDataFrame([(i, text, "x", "y") for i, text in docs], "doc_id long, text string, term string, n_terms string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, ranked_search.best_documents(table.repartition(3), items, **settings).collect()), key=str)


def test_ranking_matches_all_pairs(spark, texts, queries):
    docs = [*enumerate(texts), (None, texts[4])]
    assert search(spark, docs, queries) == plain_ranking(docs, queries)


def test_small_ranges_and_blocks_change_nothing(spark, texts, queries, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_PER_BLOCK", 40)
    monkeypatch.setattr(ranked_search, "RANGE_COUNTS", 50)
    monkeypatch.setattr(ranked_search, "HALVED_AT_ONCE", 2)
    docs = list(enumerate(texts))
    assert search(spark, docs, queries, k=4) == plain_ranking(docs, queries, k=4)


def test_empty_tables(spark, texts, queries):
    assert search(spark, [], queries) == []
    assert search(spark, list(enumerate(texts)), []) == []


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(2)
    grid = rng.integers(0, 50, (37, 300)) * (rng.random((37, 300)) < 0.2)
    row, column = np.nonzero(grid)
    treap = ranked_search.ImpactTreap(row, column, grid[row, column])
    for n in (1, 5, 37):
        asked, weights = np.sort(rng.choice(37, n, replace=False)), rng.integers(0, 5, n)
        sums = weights @ grid[asked]
        best = [i for i in np.lexsort((np.arange(300), -sums))[:10] if sums[i]]
        columns, scores = treap.best(asked, weights, 10)
        assert columns.tolist() == best and scores.tolist() == sums[best].tolist()


def test_query_over_the_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, benchmark_sources(spark, folder).collect()), key=str) == plain_ranking(docs, items)
