"""The main text of web pages.

Every page is cut into blocks of text and compared with the other pages of its
host: a suffix array over the words of all their blocks shows which passages the
pages repeat.  Long passages on half of the pages are boilerplate.  Tags say what is
an article and what is a menu, an advert, a form label and the like.  Since copies
of an article are still its text, an article only loses whole blocks that many
different articles repeat, such as a notice below each of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.shared import checkpointed
from trialscope.llm.words import covered, rows, run_hashes, word_hashes
from trialscope.operators.lookup import bounded_broadcast, broadcast_lists

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "math", "textarea", "select", "button", "title", "object"}
# Those that may end at once, as in <svg/>, and those that do not run to the end of the page if nothing closes them.
FOREIGN = {"svg", "math"}
NEVER_TO_THE_END = FOREIGN | {"select", "button", "object"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ENDS_ITSELF = set("dd dt li option p td th tr".split())
ARTICLE = {"article", "main"}
FURNITURE = {"nav", "header", "footer", "aside", "dialog", "menu", "head"}
COMMENT_NAMES = {"comment", "comments", "comment-body"}
# Whole names in class, id or role that mark a part of the page which is not its article.
FURNITURE_NAMES = COMMENT_NAMES | set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related reply replies respond share sharing sidebar social sponsor sponsored subscribe "
    "ad-banner ad-container ad-slot comment-form comment-list comments-area cookie-banner cookie-consent cookie-notice "
    "main-menu main-nav main-navigation newsletter-signup page-footer related-posts share-buttons site-footer site-header "
    "site-nav site-navigation social-links".split()
)
RUN_WORDS = 8
# So many pages at least must repeat a passage, outside and inside their articles.
PAGES, ARTICLES = 2, 10
# Hosts with more pages or characters of HTML are compared in parts of about this size.
PART_PAGES, PART_CHARS = 1000, 16_000_000
# Pages are dealt to parts by hash: with so many in a part, an eighth of them hold whatever half of the host's pages do.
EVEN_PART = 100
# CONTAINER is furniture by its name only, and NESTED an article in it.
OUTSIDE, INSIDE, BOILERPLATE, CONTAINER, NESTED = range(5)


def _zone(name: str, attributes: str, around: int) -> int:
    """Where an element's text belongs, given where the element stands."""
    if around == BOILERPLATE:
        return around
    values = {key.lower(): value.strip("\"'").lower() for key, value in ATTRIBUTE.findall(attributes)}
    names = set(" ".join(values.get(key, "") for key in ("class", "id", "role")).replace("_", "-").split())
    if name == "main" or "main" in values.get("role", "").split():
        return INSIDE
    if name in ARTICLE and not names & COMMENT_NAMES:
        return NESTED if around in (CONTAINER, NESTED) else INSIDE
    if name in {"html", "body"}:
        return around
    in_article = around in (INSIDE, NESTED)
    if "hidden" in values or name in FURNITURE and not (name == "header" and in_article):
        return BOILERPLATE
    if names & FURNITURE_NAMES - ({"header"} if in_article else set()):
        return CONTAINER
    return around


def blocks(html: str | None) -> list[tuple[str, int]]:
    """The blocks of a page in order, each with its zone; white space within a block is one space."""
    html = html or ""
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    inside = [("", OUTSIDE)]  # the open elements and their zones

    def close_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            found.append((text, inside[-1][1]))
        parts.clear()

    def leave(place: int) -> None:
        if inside[place][0] not in INLINE or inside[-1][1] != inside[place - 1][1]:
            close_block()
        del inside[place:]

    at = 0
    while tag := MARKUP.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            places = [i for i, (opened, _) in enumerate(inside) if opened == name]
            if places:
                leave(places[-1])
            elif name not in INLINE:
                close_block()
            continue
        if name in FOREIGN and tag[3].endswith("/"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            if end or name not in NEVER_TO_THE_END:
                at = end.end() if end else len(html)
            continue
        if name == "br":
            parts.append(" ")
        if name in ENDS_ITSELF:
            last = max(i for i, (opened, _) in enumerate(inside) if opened not in INLINE)
            if inside[last][0] == name:
                leave(last)
        elif name == "body":
            close_block()
            del inside[1:]
        zone = _zone(name, tag[3], inside[-1][1])
        if name == "label" and zone != BOILERPLATE and any(opened == "form" for opened, _ in inside):
            zone = CONTAINER
        if name not in INLINE or zone != inside[-1][1]:
            close_block()
        if name not in EMPTY:
            inside.append((name, zone))
    parts.append(html[at:])
    close_block()
    return found


def _host(url: str) -> Column:
    address = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^[a-z+.-]*://([^/@]*@)?", "")
    return F.substring_index(address, "/", 1)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed words of each page outside its article, and those of its article, as two rows."""
    for batch in batches:
        out = []
        for host, parts, html in rows([batch]):
            found = blocks(html)
            article = [text for text, zone in found if zone == INSIDE]
            outside = [text for text, zone in found if zone != INSIDE]
            for texts, in_article, known_by in ((outside, False, [outside, article]), (article, True, article)):
                if texts or not in_article:
                    version = xxhash.xxh3_64_intdigest(repr(known_by))
                    words = word_hashes(" ".join(texts).encode()).astype(np.uint32)
                    out.append((host, in_article, parts, version % parts, version.to_bytes(8), words.tobytes()))
        columns = zip(*out, strict=True) if out else [[]] * len(STREAMS)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STREAMS, strict=True)], schema=STREAMS)


STREAMS = pa.schema(
    [
        ("host", pa.string()),
        ("in_article", pa.bool_()),
        ("parts", pa.int64()),
        ("part", pa.int64()),
        ("version", pa.binary()),
        ("words", pa.binary()),
    ]
)


def suffix_ranks(words: np.ndarray) -> np.ndarray:
    """For each suffix of `words` (32-bit numbers) its rank in the suffix array, sorted by the first `RUN_WORDS` words.

    Suffixes that share these words have the same rank.  Each round sorts by twice
    as many words: a suffix by its own rank, then by that of the suffix behind them.
    """
    ranks, depth = words.astype(np.uint64), 1
    while depth < RUN_WORDS:
        behind = np.zeros_like(ranks)
        behind[:-depth] = ranks[depth:]
        pairs = ranks << np.uint64(32) | behind
        order = np.argsort(pairs)
        pairs = pairs[order]
        ranks[order] = np.concatenate([[0], np.cumsum(pairs[1:] != pairs[:-1])])
        depth *= 2
    return ranks


def repeated_runs(streams: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `RUN_WORDS` words that `least` streams or more hold, and how many do.

    A longer repeat is a chain of runs, each starting one word after the last.
    """
    streams = [words for words in streams if len(words) >= RUN_WORDS]
    if len(streams) < least or not streams:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = np.concatenate(streams)
    sizes = np.array([len(stream) for stream in streams])
    page = np.repeat(np.arange(len(streams), dtype=np.uint64), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    ranks = suffix_ranks(words)
    places = np.flatnonzero(left >= RUN_WORDS)
    places = places[np.bincount(ranks[places].astype(np.int64))[ranks[places]] >= least]
    held = np.unique(ranks[places] << np.uint64(32) | page[places])
    shared, holders = np.unique(held >> np.uint64(32), return_counts=True)
    ranked, first = np.unique(ranks[places], return_index=True)
    found = places[first[np.searchsorted(ranked, shared[holders >= least])]]
    return run_hashes(words.astype(np.uint64), RUN_WORDS)[found], holders[holders >= least]


def _compare(table: pa.Table) -> pa.Table:
    """The repeated runs of one part of a host; the row without a run counts its different pages."""
    host, in_article, parts = (table[name][0].as_py() for name in ("host", "in_article", "parts"))
    different = dict(zip(table["version"].to_pylist(), table["words"].to_pylist(), strict=True))
    n = len(different)
    if parts == 1:
        least = max(ARTICLES if in_article else PAGES, -(-n // 2))
    else:
        least = n // 8 if n >= EVEN_PART else 1
    runs, holders = repeated_runs([np.frombuffer(words, np.uint32) for words in different.values()], least)
    return pa.table(
        {
            "host": pa.array([host] * (len(runs) + 1), pa.string()),
            "in_article": pa.array([in_article] * (len(runs) + 1), pa.bool_()),
            "run": pa.array([None, *runs.view(np.int64).tolist()], pa.int64()),
            "holders": pa.array([n, *holders.tolist()], pa.int64()),
        }
    )


def boilerplate(pages: DataFrame) -> DataFrame:
    """host, in_article and runs: hashes of the runs of words that half of the host's pages repeat.

    `pages` has host and html.  Pages with the same text are one page here, and so are
    equal articles.  Large hosts are compared in parts whose counts are added up.
    """
    chars = F.coalesce(F.sum(F.length("html").cast("long")), F.lit(0))
    parts = F.ceil(F.greatest(F.count("*") / PART_PAGES, chars / PART_CHARS))
    large = pages.groupBy("host").agg(parts.alias("parts")).where("parts > 1")
    sized = pages.join(bounded_broadcast(large), "host", "left").select("host", F.coalesce("parts", F.lit(1)).alias("parts"), "html")
    streams = sized.mapInArrow(_streams, "host string, in_article boolean, parts long, part long, version binary, words binary")
    found = streams.groupBy("host", "in_article", "part").applyInArrow(_compare, "host string, in_article boolean, run long, holders long")
    counts = found.groupBy("host", "in_article", "run").agg(F.sum("holders").alias("holders"))
    different = F.max(F.when(F.col("run").isNull(), F.col("holders"))).over(Window.partitionBy("host", "in_article"))
    least = F.greatest(F.when(F.col("in_article"), ARTICLES).otherwise(PAGES), F.ceil(different / 2))
    repeated = counts.withColumn("least", least).where("run IS NOT NULL AND holders >= least")
    return repeated.groupBy("host", "in_article").agg(F.collect_list("run").alias("runs"))


def _repeated_words(texts: list[str], runs: np.ndarray | None) -> list[np.ndarray]:
    """For each block which of its words a repeated run covers; runs may span blocks."""
    sizes = [text.count(" ") + 1 for text in texts]
    marks = np.zeros(sum(sizes), bool)
    if runs is not None and len(marks) >= RUN_WORDS:
        words = word_hashes(" ".join(texts).encode()).astype(np.uint32)
        marks = covered(np.isin(run_hashes(words.astype(np.uint64), RUN_WORDS), runs), RUN_WORDS)
    return np.split(marks, np.cumsum(sizes)[:-1]) if texts else []


def main_text(html: str | None, outside_runs: np.ndarray | None, article_runs: np.ndarray | None) -> str:
    """The text of one page, given what its host repeats outside and inside articles."""
    found = blocks(html)
    article = [text for text, zone in found if zone == INSIDE]
    if article:
        repeated = _repeated_words(article, article_runs)
        if 2 * sum(marks.sum() for marks in repeated) >= sum(map(len, repeated)):
            return "\n".join(article)  # a copy of other articles
        return "\n".join(text for text, marks in zip(article, repeated, strict=True) if not marks.all())
    repeated = _repeated_words([text for text, _ in found], outside_runs)
    left = [
        " ".join([word for word, mark in zip(text.split(" "), marks.tolist(), strict=True) if not mark])
        for (text, zone), marks in zip(found, repeated, strict=True)
        if zone in (OUTSIDE, NESTED)
    ]
    return "\n".join(filter(None, left))


@F.arrow_udf(T.StringType())
def _main_texts(html: pa.Array, outside_runs: pa.Array, article_runs: pa.Array) -> pa.Array:
    def runs(found: pa.ListScalar) -> np.ndarray | None:
        return found.values.to_numpy().view(np.uint64) if found.is_valid else None

    pages = zip(html, outside_runs, article_runs, strict=True)
    return pa.array([main_text(page.as_py(), runs(outside), runs(article)) for page, outside, article in pages], pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text for each row of `pages` (page_id, url, html).

    Blocks of text are joined by line breaks.  If a page marks an article, its text
    is that, without blocks in runs of 8 or more words that half of the host's
    articles (ten at least) have; an article of which such runs make up half is a copy
    and stays whole.  Otherwise the text is what menus and other furniture leave, with
    any article inside a part that only its name calls furniture, and without runs of
    8 or more words that half of the host's pages (two at least) have outside their
    articles.  Runs may span blocks, as the items of a menu do.  A missing or empty page
    has an empty text; repeated rows and page ids each have their own; other columns
    are ignored; very long pages are read whole.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", _host("url").alias("host"), "html")
    repeated = checkpointed(boilerplate(pages.select("host", "html")))
    for name, kind in (("outside_runs", ~F.col("in_article")), ("article_runs", F.col("in_article"))):
        runs = repeated.where(kind).select("host", F.col("runs").alias(name))
        pages = pages.join(broadcast_lists(runs, name), "host", "left")
    return pages.select("page_id", "url", _main_texts("html", "outside_runs", "article_runs").alias("text"))
