"""Packing documents into training sequences with little padding.

A document gives full windows and one shorter rest. How many rests of each
length there are is all that planning needs: combinations of two or three
lengths that fill a window are enumerated, non-negative least squares finds
how often to repeat each so that together they use up the lengths, and what
rounding leaves over is packed greedily. The plan's size depends on the
window alone. Documents then look up their places in it by length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ordering import with_running_total
from strata.llm.shingles import pieces
from strata.llm.storage import stored
from strata.session import read_table

WINDOW, END = 1024, 0
#: Bytes of text at work at once, how many words go into one call (a call's tokens take much memory), and how many a task remembers.
PIECE, CALL, REMEMBERED = 1 << 20, 5000, 250_000
#: Places inside words at which a byte-level pre-tokenizer always cuts: between a letter and a sign, and around a single line break.
SIGN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"
BREAK = r"([!-~À-ÖØ-öø-ÿ])\n([!-~À-ÖØ-öø-ÿ])"
#: Opens a word that follows no space.
CUT = "\0"
#: Rows of one length that are numbered in one task.
ROWS_PER_PART = 200_000


@cache
def tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def encoded(words: list[str], definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and where each word's ids start."""
    ids = [np.zeros(0, np.uint32)]
    for i in range(0, len(words), CALL):
        ids += [np.array(x.ids, np.uint32) for x in tokenizer(definition).encode_batch_fast(words[i : i + CALL], add_special_tokens=False)]
    return np.concatenate(ids), np.cumsum([len(x) for x in ids])


@cache
def opens_with_space(definition: str) -> np.ndarray:
    """For every id whether its token starts with a space, which byte-level vocabularies write as ``Ġ``."""
    vocabulary = tokenizer(definition).get_vocab()
    opening = np.zeros(max(vocabulary.values()) + 1, bool)
    opening[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    return opening


def encoded_after_space(words: list[str], definition: str) -> tuple[np.ndarray, np.ndarray]:
    """As ``encoded``, for words that follow a space; thousands are encoded as one text and told apart by their spaces."""
    runs = ("".join(f" {x}" for x in words[i : i + CALL]) for i in range(0, len(words), CALL))
    ids = np.concatenate([np.zeros(0, np.uint32), *(encoded([x], definition)[0] for x in runs)])
    return ids, np.append(np.flatnonzero(opens_with_space(definition)[ids]), len(ids))


class EncodedWords:
    """Words that a task has encoded, with their ids one after another. Too many of them make it start anew."""

    def __init__(self, encode, definition: str):
        self.encode, self.definition = encode, definition
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The number of each of these distinct words, whose ids lie between two of ``starts``."""
        new = [x for x in words if x not in self.numbers]
        if len(self.numbers) + len(new) > REMEMBERED and self.numbers:
            self.clear()
            new = words
        if new:
            ids, starts = self.encode(new, self.definition)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.starts = np.append(self.starts, starts[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids)
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))


def text_ids(texts: pa.Array, definition: str, known: tuple[EncodedWords, EncodedWords] | None = None) -> Iterator[np.ndarray]:
    """The token ids of each text, as a tokenizer with byte-level pre-tokenization gives them.

    Such a tokenizer never joins a space to what stands before it, so texts
    are cut before spaces, and words at signs and line breaks, and each distinct word is encoded once, or taken
    from those ``known``. Where a space is followed by more white space the
    cut could split a run of it; those texts are encoded whole, as are texts with the character that marks cuts.
    """
    later, opening = known or word_memory(definition)
    for _, piece in pieces(texts, PIECE):
        marked = pc.replace_substring_regex(piece, BREAK, f"\\1 {CUT}\n {CUT}\\2")
        words = pc.split_pattern(pc.replace_substring_regex(marked, SIGN, rf"\1 {CUT}\2"), " ")
        whole = pc.match_substring(piece, CUT).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        limits = words.offsets.to_numpy() - words.offsets[0].as_py()
        cut = np.array([x.startswith(CUT) for x in distinct], bool)
        first = cut[codes]
        first[limits[:-1]] = True
        openings, opening_codes = np.unique(codes[first], return_inverse=True)
        splits_run = np.array([not x or x[0].isspace() for x in distinct], bool)
        unsafe = splits_run[codes] & ~first
        joined = np.flatnonzero(~splits_run & ~cut)
        numbers = np.zeros(len(distinct), np.int64)
        numbers[joined] = later.find([distinct[i] for i in joined])
        names = [distinct[i].removeprefix(CUT) for i in openings]
        known_names = list(dict.fromkeys(names))
        places_of = dict(zip(known_names, opening.find(known_names), strict=True))
        opening_numbers = np.array([places_of[x] for x in names], np.int64)
        ids = np.concatenate([later.ids, opening.ids])
        starts = np.concatenate([later.starts[:-1], opening.starts + len(later.ids)])
        places = numbers[codes]
        places[first] = len(later.starts) - 1 + opening_numbers[opening_codes]
        sizes = np.where(unsafe, 0, np.diff(starts)[places] if len(starts) > 1 else 0)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        every = ids[np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], sizes)]
        bad = np.concatenate([[0], np.cumsum(unsafe)])
        for i, (start, stop) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
            if whole[i] or bad[stop] > bad[start]:
                yield encoded([piece[i].as_py()], definition)[0]
            else:
                yield every[ends[start] : ends[stop]]


def word_memory(definition: str) -> tuple[EncodedWords, EncodedWords]:
    """What a task remembers of words after a space and of words that open a text."""
    return EncodedWords(encoded_after_space, definition), EncodedWords(encoded, definition)


def windows(definition: str, window: int):
    """Token counts of texts, and the checksum of every window and of the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_memory(definition)
        for batch in batches:
            sizes, sums = [], []
            for ids in text_ids(batch[1], definition, known):
                data = np.append(ids, np.uint32(END)).astype("<u4").tobytes()
                sizes.append(len(data) // 4)
                sums.append([crc32(data[i : i + 4 * window]) for i in range(0, len(data), 4 * window)])
            columns = [batch[0], pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_tokens", "sums"])

    return cut


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill a window with two or three of the lengths, as rows of three (0: none)."""
    usable = np.zeros(window + 1, bool)
    usable[lengths] = True
    usable[0] = True
    a, b = np.meshgrid(np.flatnonzero(usable), np.flatnonzero(usable), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = window - a - b
    kept = (a <= b) & (b <= c) & (b > 0) & usable[c.clip(0)]
    return np.stack([a, b, c], axis=1)[kept]


def least_squares(combos: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats of the combinations that come closest to the histogram, by accelerated projected gradient."""
    size = len(histogram)
    counted = combos > 0
    used = lambda x: np.bincount(combos[counted], np.repeat(x, counted.sum(axis=1)), size)
    against = lambda y: (y[combos] * counted).sum(axis=1)
    steepest = against(used(np.ones(len(combos)))).max(initial=1.0)
    x = ahead = np.zeros(len(combos))
    for k in range(steps):
        after = np.maximum(ahead - against(used(ahead) - histogram) / steepest, 0)
        ahead = after + k / (k + 3) * (after - x)
        x = after
    return x


def plan(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Groups of lengths that share a sequence, each with its number of sequences; they use every piece once."""
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    groups = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combos = combinations(np.flatnonzero(left), window)
    repeats = np.rint(least_squares(combos, left.astype(float))).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths = combos[i][combos[i] > 0]
        distinct, times = np.unique(lengths, return_counts=True)
        n = int(min(repeats[i], (left[distinct] // times).min()))
        if n:
            left[distinct] -= n * times
            groups.append((tuple(map(int, lengths)), n))
    while left.any():  # each turn uses up a length
        space, group, rest = window, [], left.copy()
        while (fitting := np.flatnonzero(rest[: space + 1])).size:
            group.append(int(fitting[-1]))
            rest[group[-1]] -= 1
            space -= group[-1]
        distinct, times = np.unique(group, return_counts=True)
        n = int((left[distinct] // times).min())
        left[distinct] -= n * times
        groups.append((tuple(group), n))
    return groups


def slots(groups: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a group: length, the first and last number of the pieces that go there, first sequence, offset."""
    rows, given, sequence = [], {}, 0
    for lengths, n in groups:
        for length, offset in zip(lengths, accumulate(lengths, initial=0), strict=False):
            first = given.get(length, 0)
            rows.append((length, first, first + n - 1, sequence, offset))
            given[length] = first + n
        sequence += n
    return rows


def packed(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` has ``doc_id`` and ``text``; ``definition`` is a tokenizer's
    JSON. A document ends with id 0 and is cut after every full window. A
    row per piece names its ``start`` and ``length`` in the document, the
    checksum of its ids, its sequence and its offset there. Null texts are
    empty and have the one id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return windows(shared.value, window)(batches)

    counted = texts.mapInArrow(cut, "doc_id bigint, doc_tokens bigint, sums array<bigint>")
    start = F.col("n").cast("long") * window
    parts = stored(
        counted.select("doc_id", "doc_tokens", F.posexplode("sums").alias("n", "ids_crc32")).select(
            "doc_id", start.alias("start"), F.least(F.lit(window), F.col("doc_tokens") - start).alias("length"), "ids_crc32", "doc_tokens"
        )
    )
    histogram = {row["length"]: row["count"] for row in parts.groupBy("length").count().collect()}  # a row per length
    schema = "length bigint, first bigint, last bigint, first_sequence bigint, offset bigint"
    places = spark.createDataFrame(slots(plan(histogram, window)), schema)
    split = max(histogram.values(), default=0) // ROWS_PER_PART + 16
    order = ["doc_id", "start", "ids_crc32"]
    numbered = with_running_total(
        parts, "number", F.lit(1).cast("long"), ["length"], F.pmod(F.xxhash64(*order), F.lit(split)), order
    )
    # the plan has at most some thousand rows, whatever the number of documents
    placed = numbered.join(F.broadcast(places), "length").where("number between first and last")
    return placed.select(*parts.columns, (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(read_table(spark, folder, "documents"), tokenizer_definition())
