"""Each corpus operator against a plain version of its rule, on small made-up rows that include odd ones."""

import random
import re
from collections import defaultdict
from io import BytesIO
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from tokenizers import Tokenizer

from trialscope.llm import (
    chat,
    contamination,
    html_text,
    lines,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_files,
    tokens,
    warc,
)
from trialscope.llm.shared import checkpointed
from trialscope.operators import lookup

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, source string, node string, accepted_range string"


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, copies, near copies, shared passages and lines, empty and missing texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    found += found[:5] + [text.upper() for text in found[5:8]]
    for text in found[10:20]:
        words = text.split()
        words[len(words) // 2] = "changed"
        found.append(" ".join(words))
    passage, line = " ".join(rng.choices(vocabulary, k=30)), "A line that many documents repeat"
    found += [f"{a}\n {line} \n{passage} {b}" for a, b in zip(found[20:26], found[30:36], strict=True)]
    return [*found, None, "", " \n\t", "one", "word " * 3000, f"{line}\n{line.upper()}"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, text, "en" if i % 3 else None, "s", "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, "same words here", "en", "s", "x", "y")] * 3 + [(None, "same words here", None, None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = by_id(near_duplicates.near_duplicates(docs))
    sets = {}
    for i, text in enumerate(texts):
        words = word_list((text or "").translate(LOWER))
        sets[i * 3] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }


def test_sets_of_a_large_group_are_linked_across_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 1)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_large_groups_send_each_set_a_few_times(spark, monkeypatch):
    """Near copies of one text, in many parts, and a chain of texts of which only the first are close to the centre."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 2)]
    texts += [" ".join([*base[n:], *(f"new{i}" for i in range(n))]) for n in range(0, 200, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sent = spark.sparkContext.accumulator(0)
    send = near_duplicates._send_sets

    def counted(batches):
        for batch in send(batches):
            sent.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(near_duplicates, "_send_sets", counted)
    found = []
    for most in (4000, 10):
        monkeypatch.setattr(near_duplicates, "BLOCK_NODES", most)
        before = sent.value
        found.append({r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()})
        found.append(sent.value - before)
    assert found[0] == found[2] == dict.fromkeys(range(len(texts)), 0)
    assert found[3] < 4 * found[1]


def test_symbols_of_unrelated_long_texts_differ():
    rng = np.random.default_rng(1)
    a, b = (near_duplicates.signature(rng.integers(0, 2**64, 100_000, dtype=np.uint64)) for _ in range(2))
    assert (a == b).sum() <= 1


def test_repeated_lines(docs, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i * 3)
    for row in docs.select("doc_id", lines.drop_repeated_lines(docs).alias("l")).select("doc_id", "l.*").collect():
        given = (texts[row.doc_id // 3] or "").split("\n")
        kept = [x for x in given if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, bytes(row.text).decode()) == (len(given), len(given) - len(kept), "\n".join(kept))


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    assert sorted(lines.PerfectHash.build(keys).places(keys)) == list(range(5000))
    assert lines.PerfectHash.build(keys[:0]).places(keys[:3]).tolist() == [-1, -1, -1]


def test_repeated_passages(docs, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words, gone, own = word_list(text), set(), []
        for j in range(len(words) - 12):
            run = tuple(words[j : j + 13])
            own.append(run)
            if run in seen:
                gone |= set(range(j, j + 13))
        seen |= dict.fromkeys(own)
        expected[i * 3] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = by_id(substrings.drop_repeated_passages(docs))
    assert {i: (r.n_words, r.n_removed, bytes(r.text).decode()) for i, r in found.items()} == expected


def test_benchmark_overlap(spark, docs, texts):
    items = [(1, " ".join(word_list(texts[40])[:25]).upper()), (2, "ONE"), (3, None), (None, texts[41]), (1, texts[42])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[j : j + n])] |= {str(item)} - {"None"}
    for row in contamination.benchmark_overlap(docs, benchmark).collect():
        words, hit, met = pattern.findall((texts[row.doc_id // 3] or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in windows:
                    hit |= set(range(j, j + n))
                    met |= windows[tuple(words[j : j + n])]
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(met), bool(hit))


def test_long_lists_of_fingerprints_are_not_broadcast(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(1, texts[40])], "item_id long, text string")

    def broadcasts():
        found = contamination.benchmark_overlap(docs, benchmark)
        return found._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")

    usual = broadcasts()
    monkeypatch.setattr(lookup, "BROADCAST_ITEM_LIMIT", 0)
    assert broadcasts() == usual - 1


def test_quality_measures_and_limits(spark):
    assert quality.measure("a#é\n\nb b\nb b\n".encode()) == (5, 7, 1, 1, 0, 0)
    assert quality.measure(b"a b c d e x a b c d e") == (11, 11, 0, 0, 10, 0)
    rng = random.Random(1)
    good = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(150)]
    rows = [(i, text, "en", "s", "x", "y") for i, text in enumerate([*good, " ".join(w + "$$" for w in good[0].split()), "few words", None])]
    judged = quality.judge(spark.createDataFrame(rows, SCHEMA))
    assert judged.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "quality"]
    assert [i for i, ok in judged.select("doc_id", "quality.kept").collect() if not ok] == [150, 151, 152]


def test_quality_ranges_measure_each_text_once(docs, monkeypatch):
    plans = []

    def seen(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(quality, "checkpointed", seen)
    quality.judge(docs)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]


def test_repeated_rows_and_missing_ids(odd):
    near = near_duplicates.near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near) == [(0, 0, True)] * 2 + [(1, 1, True)] * 3
    assert [r.n_removed for r in substrings.drop_repeated_passages(odd).collect()] == [0] * 5
    assert odd.select(lines.drop_repeated_lines(odd)["n_dropped"]).collect() == [(0,)] * 5
    assert quality.judge(odd).where("quality.kept").count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert substrings.drop_repeated_passages(none).count() == 0
    assert none.select(lines.drop_repeated_lines(none)).count() == 0
    assert quality.judge(none).count() == 0
    assert contamination.benchmark_overlap(none, benchmark).count() == 0
    assert contamination.benchmark_overlap(docs, benchmark).where("contaminated").count() == 0
    assert packing.packed(packing.tokenised_pieces(none)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).count() == 0
    assert html_text.main_texts(pages).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns with control strings, escapes and missing values.
    given = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|><|im_start|>", "plain \\ < text\n", "", "<"]
    rows = [(c, t, "assistant" if t % 2 else "user", text) for c in (1, 2) for t, text in enumerate(given[c - 1 :])]
    turns = spark.createDataFrame([*rows, (3, None, None, None)], "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns)
    read = done.select("conv_id", chat.read_turns(done.formatted).alias("t"), chat.read_loss_text(done.formatted, done.loss_spans).alias("l"))
    for row in read.collect():
        source = [(role, text) for c, _, role, text in rows if c == row.conv_id] or [("", "")]
        assert [tuple(turn) for turn in row.t] == source
        assert row.l == "".join(text for role, text in source if role == "assistant")


def test_packing_keeps_every_token(docs, texts):
    reference = Tokenizer.from_file(tokens.tokenizer_folder(None) + "/byte_bpe_50k.json")
    found = packing.packed(packing.tokenised_pieces(docs)).collect()
    places, ids = defaultdict(list), defaultdict(bytes)
    for row in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id]) // 4
        ids[row.doc_id] += bytes(row.ids)
        places[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert memoryview(ids[i * 3]).cast("I").tolist() == expected
    for pieces in places.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(places) <= -(-sum(r.length for r in found) // packing.SEQUENCE_TOKENS) + 1


@pytest.mark.parametrize("low, high, n", [(1, 1025, 3000), (1, 100, 3000), (300, 700, 2000), (250, 420, 3000), (200, 500, 60), (1, 2, 0)])
def test_packing_needs_no_more_sequences_than_best_fit(low, high, n):
    sizes = np.random.default_rng(n).integers(low, high, n)
    sequence, offset = packing.pack(sizes)
    opened = sequence.max(initial=-1) + 1
    assert -(-sizes.sum() // packing.SEQUENCE_TOKENS) <= opened <= packing.best_fit(sizes, packing.SEQUENCE_TOKENS)[0].max(initial=-1) + 1
    for mine in (np.flatnonzero(sequence == i) for i in range(opened)):
        mine = mine[np.argsort(offset[mine])]
        assert offset[mine].tolist() == [0, *np.cumsum(sizes[mine])[:-1]] and sizes[mine].sum() <= packing.SEQUENCE_TOKENS


def test_end_of_text_in_a_text_is_one_token_for_packing_only():
    reference = Tokenizer.from_file(tokens.tokenizer_folder(None) + "/byte_bpe_50k.json")
    encoder = tokens.encoder()
    for text in ("a<|endoftext|>b", "<|endoftext|>", "one two <|endoftext|> three<|endoftext|><|endoftext|>\n", "<|endoftext"):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert memoryview(encoder.encode_special(text)).cast("I").tolist() == expected
        assert tokens.END_OF_TEXT_ID not in memoryview(encoder.encode(text)).cast("I").tolist()


def test_archives_round_trip(spark):
    rows = [(5, "http://a/é b", "<p>x"), (3, None, "<p>x"), (4, "u", None), (9, "u", ""), (7, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert found == {
        5: ("revisit", 3, 4), 3: ("response", None, 4), 4: ("response", None, 0), 9: ("revisit", 4, 0), 7: ("response", None, 3_000_000)
    }
    # A record deliberately corrupted for the test.
    whole = next(warc.members(BytesIO(warc.record(1, "u", b"payload", "1970-01-01T00:00:00Z"))))
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(whole.replace(b"payload\r\n", b"pAyload\r\n"))


def test_page_text(spark):
    article = "<nav>menu</nav><div class='ad'>buy</div><article><h1>T &amp; x</h1><p>a\n <b>b</b><p>c<aside>no</aside></article><footer>f</footer>"
    shared = "<div>these are eight words that all pages have</div>"
    rows = [(1, "http://h/1", article), (2, "http://h/2", f"{shared}<p>first own text"), (3, "http://h/3", f"{shared}<p>second own text"), (4, None, None)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "T & x\na b\nc", 2: "first own text", 3: "second own text", 4: ""}


def test_containers_and_drawings_do_not_swallow_the_article(spark):
    article = '<h1 class="article-header">Title</h1><p>text</p>'
    pages = [
        f'<div class="content has-sidebar"><article>{article}<div class="related"><article>no</article></div></article></div>',
        f'<div class="sidebar"><article>{article}</article></div>',
        f'<div class="modal"><main>{article}</main></div><p>other</p>',
        f"<div><form action='/'><nav>menu</nav><article>{article}</article></form></div><p>other</p>",
        f"<form><label>Find</label><div>{article}</div></form>",
        f'<body style="overflow: hidden"><article>{article}</article>',
        f"<article><svg/>{article}</article>",
        f"<article><svg><path/>{article}</article>",
    ]
    rows = [(i, f"http://h{i}/", html) for i, html in enumerate(pages)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == dict.fromkeys(range(len(pages)), "Title\ntext")


def test_only_long_runs_on_many_pages_are_boilerplate(spark):
    footer = "all rights to the texts of this site are reserved by its owners"
    phrase = "a phrase of nine words that two pages share"
    own = [f"first {phrase} end", f"second {phrase} end", *(f"text number {i}" for i in range(4))]
    rows = [(i, f"http://h/{i}", f"<h2>Summary</h2><p>{text}<p>{footer}") for i, text in enumerate(own)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Summary\n{text}" for i, text in enumerate(own)}


def plain_page_texts(pages):
    """For pages given as (host, [(block, is furniture)]): what is left without runs of 8 words on half of the host's pages."""
    found = []
    for host, blocks in pages:
        others = {tuple(text for text, _ in page) for other, page in pages if other == host}
        streams = [" ".join(page).split() for page in others]
        words = [(word, i) for i, (text, _) in enumerate(blocks) for word in text.split()]
        dropped = set()
        for start in range(len(words) - 7):
            run = [word for word, _ in words[start : start + 8]]
            holders = sum(any(stream[i : i + 8] == run for i in range(len(stream))) for stream in streams)
            if holders >= max(2, len(others) / 2):
                dropped.update(range(start, start + 8))
        kept = [[] for _ in blocks]
        for place, (word, block) in enumerate(words):
            if place not in dropped and not blocks[block][1]:
                kept[block].append(word)
        found.append("\n".join(" ".join(block) for block in kept if block))
    return found


def test_unnamed_menus_and_notices_without_articles(spark):
    rng = random.Random(3)
    menu = "Home News Sport Culture Travel Science Weather Archive Contact".split()
    notice = "this site keeps small files on your device to remember what you have read"
    pages = []
    for host, n in (("a", 9), ("b", 4), ("c", 1)):
        for _ in range(n):
            body = [(" ".join(rng.choices("abcdefghij", k=rng.randint(1, 30))), False) for _ in range(rng.randint(0, 4))]
            start = [(item, False) for item in menu] if rng.random() < 0.8 else []
            end = [(f"{rng.choice(menu)} {notice}", False)] if rng.random() < 0.7 else []
            pages.append((host, [*start, *body, *end, ("Imprint of " + host, True)]))
    pages += [pages[0], pages[0], ("b", []), ("a", [("long " * 20_000 + notice, False)])]
    html = ["".join(f"<footer>{text}</footer>" if out else f"<div>{text}</div>" for text, out in blocks) for _, blocks in pages]
    # Page ids repeat and one is missing; the extra columns are named like columns that the operator uses.
    rows = [(None if i == 1 else i // 2, f"http://{host}/{i}", html[i], "x", 1) for i, (host, _) in enumerate(pages)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host string, places int"))
    expected = {row[1]: text for row, text in zip(rows, plain_page_texts(pages), strict=True)}
    assert {r.url: r.text for r in found.collect()} == expected
    assert found.count() == len(pages)
    assert not any("Sport" in text for url, text in expected.items() if "//a/" in url)


def test_notices_inside_most_articles_are_boilerplate(spark):
    notice = ["Read more stories like this one", "by signing up for our letter"]
    rng = random.Random(7)
    own = [" ".join(rng.choices("abcdefghij", k=20)) for _ in range(12)]
    licence = "this text may be copied by anyone who names its author"  # in five articles only
    texts = [[text, *([licence] if i < 5 else [])] for i, text in enumerate(own)]
    rows = [(i, f"http://h/{i}", "".join(f"<p>{t}" for t in [*text, *notice]).join(["<article>", "</article>"])) for i, text in enumerate(texts)]
    # Copies of one article that differ in a word each are all kept whole.
    copies = [" ".join(["the same long report on many sites"] * 5) + f" {i}" for i in range(12)]
    rows += [(100 + i, f"http://copies/{i}", f"<article>{text}</article>") for i, text in enumerate(copies)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    expected = {i: "\n".join(text) for i, text in enumerate(texts)} | {100 + i: text for i, text in enumerate(copies)}
    assert {r.page_id: r.text for r in found.collect()} == expected


@pytest.mark.parametrize("part_pages", [5, 150])
def test_hosts_compared_in_parts_give_the_same_texts(spark, monkeypatch, part_pages):
    rng = random.Random(5)
    notice = "this site keeps small files on your device to remember what you have read"
    rare = "two pages in five say that they are sponsored by a reader"
    own = [" ".join(rng.choices("abcdef", k=20)) + (f" {rare}" if i % 5 < 2 else "") for i in range(400)]
    rows = [(i, "http://h/", f"<p>{text}<p>{notice if i % 2 else i}") for i, text in enumerate(own)]
    monkeypatch.setattr(html_text, "PART_PAGES", part_pages)
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: text if i % 2 else f"{text}\n{i}" for i, text in enumerate(own)}


def test_token_files_in_blocks_of_any_size(spark, tmp_path):
    given = [3, 0, 5, 1, 7]
    ids = np.concatenate([[1] * n + [9] for n in given])[:-1].astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    files = spark.createDataFrame([(str(tmp_path / "a.bin"), len(ids)), ("unused", 0)], "path string, tokens long")
    for block in (1, 4, 1000):
        found = token_files.document_lengths(files, 9, block).orderBy("document").collect()
        assert [(r.document, r.n_tokens) for r in found] == list(enumerate(given))
