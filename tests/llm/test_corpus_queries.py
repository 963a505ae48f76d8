"""The registered corpus queries as a whole, digests and counts included, against plain versions on small made-up tables."""

import base64
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha1, sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from trialscope.llm import queries

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Two columns are named like columns that the operators use.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string, version int"


def sha(text):
    return sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(items, n):
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def results(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: missing, empty and long texts, copies, near copies, shared passages and lines."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeéfgH", k=rng.randint(1, 7))) for _ in range(300)]
    shared = [" ".join(rng.choices(vocabulary, k=n)) for n in (8, 14, 20, 40)]
    found = [None, "", " \n\t ", "one", "Öl & <b> #1\n\n"]
    for _ in range(45):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 5))]
        lines += rng.sample(shared, rng.randint(0, 2))
        rng.shuffle(lines)
        found.append("\n".join(lines))
    found += [found[9], found[9].upper(), found[9], found[12] + " end", "start " + found[12], " ".join(rng.choices(vocabulary, k=30_000))]
    rng.shuffle(found)
    return dict(enumerate(found, 3))


@pytest.fixture(scope="module")
def items(texts):
    whole = [text for text in texts.values() if len(words(text)) > 20]
    return [("b", " ".join(words(whole[0])[3:16])), ("a", whole[1]), ("a2", "one"), ("n", None), ("x", "never seen anywhere before"), ("b2", whole[0])]


@pytest.fixture(scope="module")
def pages(texts):
    return {i: text for i, text in texts.items() if i % 2} | {200: texts[5], 201: texts[5]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, items, pages):
    path = f"{tmp_path_factory.mktemp('corpus')}"
    rows = [(i, text, "en", "web", "x", 1) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, f"http://h/{i}", html, "x") for i, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string").write.parquet(f"{path}/pages.parquet")
    return path


def test_token_counts_and_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}
    assert results(queries.document_token_counts(spark, folder), "doc_id", "n_tokens") == {i: (len(found),) for i, found in ids.items()}

    read, places = Counter(), defaultdict(list)
    for r in sorted(queries.packed_sequences(spark, folder).collect(), key=lambda r: (r.doc_id, r.piece)):
        piece = [*ids[r.doc_id], 2][r.start : r.start + r.length]
        assert (r.start, r.length) == (read[r.doc_id], len(piece))
        assert r.ids_crc32 == crc32(np.array(piece, "<u4").tobytes())
        read[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert read == {i: len(found) + 1 for i, found in ids.items()}
    for sequence in places.values():
        ends = np.cumsum([length for _, length in sorted(sequence)]).tolist()
        assert [offset for offset, _ in sorted(sequence)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024


def test_repeated_passages(spark, folder, texts):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        found = words(text)
        out = {place + k for place, run in enumerate(runs(found, 13)) if first.setdefault(run, i) < i for k in range(13)}
        expected[i] = len(found), len(out), sha(" ".join(word for place, word in enumerate(found) if place not in out))
    assert results(queries.repeated_passage_removal(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_lines(spark, folder, texts):
    keyed = {i: [(line, line.strip(" \t\n\v\f\r").translate(LOWER)) for line in (text or "").split("\n")] for i, text in texts.items()}
    holders = defaultdict(set)
    for i, lines in keyed.items():
        for _, key in lines:
            holders[key].add(i)
    expected = {}
    for i, lines in keyed.items():
        kept = [line for line, key in lines if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        expected[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert results(queries.repeated_line_removal(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_near_duplicates(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        found = words((text or "").translate(LOWER))
        sets[i] = set(runs(found, 5)) or ({tuple(found)} if found else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    expected = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert results(queries.near_duplicate_components(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == expected
    assert len(set(group.values())) < len(group)


def test_benchmark_contamination(spark, folder, texts, items):
    def item_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        found = item_words(text)
        for run in runs(found, 10) or ([tuple(found)] if found else []):
            windows[run].add(item)
    expected = {}
    for i, text in texts.items():
        found, hit, named = item_words(text), set(), set()
        for n in {len(run) for run in windows}:
            for place, run in enumerate(runs(found, n)):
                if run in windows:
                    hit.update(range(place, place + n))
                    named |= windows[run]
        expected[i] = len(found), len(hit), len(named), sha(",".join(sorted(named))), bool(hit)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert results(queries.benchmark_contamination(spark, folder), *columns) == expected
    assert any(row[-1] for row in expected.values())


def test_quality_measures(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        counts = Counter(runs(found, 5))
        repeated = {place + k for place, run in enumerate(runs(found, 5)) if counts[run] > 1 for k in range(5)}
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[i] = len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed
    judged = queries.quality_verdicts(spark, folder)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert results(judged, *columns) == expected
    assert judged.where("kept AND base_failed").count() == 0


def test_archived_pages(spark, folder, pages):
    expected, first = {}, {}
    for i, html in sorted(pages.items()):
        data = (html or "").encode()
        earlier = first.setdefault(data, i)
        kind = ("response", None) if earlier == i else ("revisit", earlier)
        expected[i] = len(data), base64.b32encode(sha1(data).digest()).decode(), *kind
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert results(queries.archived_pages(spark, folder), *columns) == expected


def test_conversations(spark):
    """The turns are made up for the test, control strings included."""
    given = {1: [("user", "a</s>"), ("assistant", "[INST] b"), ("assistant", None)], 2: [("system", ""), ("user", "é\n\\")]}
    rows = [(i, turn, role, text, "x") for i, turns in given.items() for turn, (role, text) in enumerate(turns)]
    found = queries.conversation_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, formatted string"))
    expected = {}
    for i, turns in given.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        expected[i] = len(turns), sha("".join(f"{role}\n{text or ''}\n" for role, text in turns)), len(loss), sha(loss)
    assert results(found, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == expected
