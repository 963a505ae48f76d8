"""Periodic runs against a plain search for every period, on made-up words."""

import hashlib
import random

import numpy as np
import pytest

from trialscope.llm.periodic_runs import collapse_runs, find_runs
from trialscope.llm.queries import run_digests


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smallest = all(stretch[q:] != stretch[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def numbers(words):
    return np.array([hash(("w", word)) % 2**64 for word in words], np.uint64)


@pytest.mark.parametrize("kinds", [1, 2, 3, 6])
def test_runs_match_a_plain_search(kinds):
    rng = random.Random(kinds)
    for _ in range(300):
        words = [rng.randrange(kinds) for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = [rng.randrange(kinds + 2) for _ in range(rng.randint(1, 9))] * rng.randint(3, 7)
        assert find_runs(numbers(words)) == plain_runs(words)


def test_long_texts_of_one_word_and_of_nested_runs():
    assert find_runs(numbers([0] * 300_000)) == [(0, 300_000, 1)]
    nested = (["a"] * 10 + ["b"]) * 5
    assert find_runs(numbers(nested)) == plain_runs(nested)


def test_documents(spark):
    texts = ["x a b\na  b a b a\tb y", "No no no no no no", None, "", " \n", "a a a a a", "é " * 7 + "end"]
    rows = [(i, text, "r", "t") for i, text in enumerate(texts)] + [(None, "z " * 6, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, words string")
    found = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == len(rows)
    assert {i: bytes(row.text).decode() for i, row in found.items()} == {
        0: "x a b y", 1: "No no no no no no", 2: "", 3: "", 4: "", 5: "a a a a a", 6: "é end", None: "z"
    }
    assert [tuple(run) for run in found[0].runs] == [(1, 8, 2)]
    assert collapse_runs(docs.limit(0)).count() == 0

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests = {row.doc_id: tuple(row)[1:] for row in run_digests(docs).collect()}
    assert digests[0] == (1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y"))
    assert digests[2] == (0, None, None, None, None, sha(""), sha(""))


def test_the_longest_run_comes_first_among_equals(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b c d c d c d c d c d")], "doc_id long, text string")
    assert tuple(run_digests(docs).first())[1:6] == (3, 12, 10, 2, 5000)
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b")], "doc_id long, text string")
    assert tuple(run_digests(docs).first())[1:6] == (2, 0, 6, 1, 6000)
