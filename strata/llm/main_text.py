"""The main text of web pages: markup first, then what a host repeats.

A page becomes blocks of text, each known to be inside the article, known
to be furniture (menus, forms, adverts and the like, which are dropped), or
open. The open blocks of some hundred pages form one stream of words, whose
suffix array brings equal stretches together. Tables of these stretches show
what several pages of a host share, however many pages it has. That is
boilerplate and goes; what only one page has stays, also where the whole page
has copies. Text inside an article is the page's own in any case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shingles import U64, mixed
from strata.llm.storage import stored
from strata.session import read_table

FURNITURE = frozenset(
    "nav footer aside form script style noscript template head title button select textarea iframe svg canvas object dialog menu".split()
)
MAIN = frozenset(["article", "main"])
BLOCKS = frozenset(
    "address article blockquote body dd div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header hr html li main "
    "nav ol p pre section table tbody td tfoot th thead tr ul aside form".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Names in class, id or role that mark furniture, as they are or with where they stand or what holds them; ``has-sidebar`` marks none.
MARKS = re.compile(
    r"(?:^|\s)(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary|post|article|user|cookie|ad)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|banner|box|buttons?|container|form|items?|left|links?|list|menu|notice|posts|right|section|top|widget|wrapper|\d+))?(?=$|\s)",
    re.IGNORECASE,
)
#: Words in a stretch that makes it boilerplate when another page of the host has it too.
REPEATED = 8
#: Pages that one task works on at a time.
PAGES = 400


class Blocks(HTMLParser):
    """Collects ``(text, is_main)`` of every block that isn't furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool]] = []  # elements with whether they are furniture
        self.text: list[str] = []
        self.hidden = self.main = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.main > 0))
        self.text = []

    def pop(self) -> None:
        tag, hidden = self.open.pop()
        self.hidden -= hidden
        self.main -= tag in MAIN

    def end_paragraph(self) -> None:
        """A block ends the paragraph that it would stand in, whether or not that has an end tag."""
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in BLOCKS), None)
        if depth is not None and self.open[depth][0] == "p":
            while len(self.open) > depth:
                self.pop()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            self.end_paragraph()
        if tag in VOID:
            self.text.append(" " if tag == "br" else "")
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.pop()
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = tag in FURNITURE or (tag == "header" and not self.main) or (tag not in ("html", "body", *MAIN) and bool(MARKS.search(marks)))
        self.open.append((tag, hidden))
        self.hidden += hidden
        self.main += tag in MAIN

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if any(x == tag for x, _ in self.open):
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def page_blocks(html: str) -> list[tuple[str, bool]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


BLOCK = pa.list_(pa.struct([("text", pa.string()), ("main", pa.bool_())]))
PARSED = "page_id bigint, url string, host bigint, group bigint, body bigint, blocks array<struct<text: string, main: boolean>>"


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page, and ``body``, a hash of all their words."""
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES):
            batch = whole.slice(start, PAGES)
            pages = [page_blocks(html) for html in batch["html"].to_pylist()]
            bodies = [xxhash.xxh3_64_intdigest(" ".join(text for text, _ in blocks)) for blocks in pages]
            blocks = pa.array([[{"text": text, "main": main} for text, main in blocks] for blocks in pages], BLOCK)
            columns = [*(batch[x] for x in ("page_id", "url", "host", "group")), pa.array(np.array(bodies, U64).view(np.int64)), blocks]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "group", "body", "blocks"])


def open_words(pages: pa.Table) -> tuple[list[tuple[int, int, str]], np.ndarray, np.ndarray]:
    """Page, block and text of every word in open blocks, its hash, which differs between hosts, and where its page's words end."""
    places = [
        (i, j, word)
        for i, blocks in enumerate(pages["blocks"].to_pylist())
        for j, block in enumerate(blocks)
        if not block["main"]
        for word in block["text"].split()
    ]
    hashes = {word: xxhash.xxh3_64_intdigest(word) for word in {x[2] for x in places}}
    page = np.array([x[0] for x in places], np.int64)
    words = mixed(np.array([hashes[x[2]] for x in places], U64) ^ pages["host"].to_numpy().view(U64)[page])
    return places, words, np.searchsorted(page, page, "right")


def stretch_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the ``REPEATED`` words from each start."""
    keys = np.zeros(len(starts), U64)
    for i in range(REPEATED):
        keys = mixed(keys * U64(3) + words[starts + i])
    return keys.view(np.int64)


def suffix_ranks(words: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` words; equal stretches have equal ranks.

    The suffixes are sorted by their first words, twice as many in every
    turn. Stretches end with their page, at ``last``.
    """
    size = len(words)
    ranks, step = np.unique(words, return_inverse=True)[1] + 1, 1
    while step < length:
        ahead = min(step, length - step)
        at = np.arange(size) + ahead
        following = np.where(at < last, ranks[np.minimum(at, size - 1)], 0)
        ranks = np.unique(ranks.astype(np.int64) * (size + 2) + following, return_inverse=True)[1] + 1
        step += ahead
    return ranks


def stretches(pages: pa.Table) -> pa.Table:
    """Every distinct stretch of ``REPEATED`` open words, with the least and the greatest body that has it."""
    places, words, last = open_words(pages)
    whole = np.flatnonzero(np.arange(len(words)) + REPEATED <= last)
    order = whole[np.argsort(suffix_ranks(words, last, REPEATED)[whole], kind="stable")] if len(whole) else whole
    keys = stretch_keys(words, order)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else whole
    bodies = pages["body"].to_numpy()[np.array([places[x][0] for x in order], np.int64)]
    low, high = (f.reduceat(bodies, first) if len(first) else bodies for f in (np.minimum, np.maximum))
    return pa.table({"group": np.full(len(first), pages["group"][0].as_py()), "key": keys[first], "low": low, "high": high})


def own_text(pages: pa.Table, shared: pa.Table) -> pa.Table:
    """The texts of pages, without the stretches of open words whose keys are in ``shared``."""
    places, words, last = open_words(pages)
    starts = np.flatnonzero(np.arange(len(words)) + REPEATED <= last)
    begins = starts[np.isin(stretch_keys(words, starts), shared["key"].to_numpy())]
    covered = np.zeros(len(words) + 1, np.int64)
    covered[begins] += 1
    covered[begins + REPEATED] -= 1
    kept: dict[tuple[int, int], list[str]] = {}
    for (i, j, word), gone in zip(places, np.cumsum(covered)[:-1] > 0, strict=True):
        if not gone:
            kept.setdefault((i, j), []).append(word)
    texts = []
    for i, blocks in enumerate(pages["blocks"].to_pylist()):
        own = [x["text"] if x["main"] else " ".join(kept.get((i, j), ())) for j, x in enumerate(blocks)]
        texts.append("\n\n".join(x for x in own if x))
    return pages.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Pages are worked on in groups of some hundred, whatever their hosts. Each
    group gives every stretch of its open words once; a stretch that pages
    with different bodies have on one host is repeated, and the groups that
    have it get it back. Pages without open blocks have their text already and
    take no part in that. Null pages are empty and have an empty text. A null
    url is a host of its own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    group = F.floor(F.monotonically_increasing_id() / PAGES)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.xxhash64(host).alias("host"), group.alias("group"))
    parsed = stored(pages.mapInArrow(parse, PARSED))
    is_open = F.exists("blocks", lambda x: ~x["main"])
    settled, opened = parsed.where(~is_open), parsed.where(is_open)
    blocks = opened.select("host", "group", "body", F.filter("blocks", lambda x: ~x["main"]).alias("blocks"))
    found = stored(blocks.groupBy("group").applyInArrow(stretches, "group bigint, key bigint, low bigint, high bigint"))
    repeated = found.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high").select("key")
    shared = found.select("group", "key").join(repeated, "key")
    texts = opened.groupBy("group").cogroup(shared.groupBy("group")).applyInArrow(own_text, "page_id bigint, url string, text string")
    texts = texts.union(settled.select("page_id", "url", F.array_join("blocks.text", "\n\n")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return main_texts(read_table(spark, folder, "pages"))
