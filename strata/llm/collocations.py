"""Phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted in HAT-tries over the numbers of their words: the
first words lead to a hash container, which bursts into two when it grows
too large, each with its own first words, or second ones where all start
alike. When a trie holds too many phrases, its largest containers are
spilled whole, each as a sorted run of phrases and counts, and Spark adds
the runs up.

Two passes keep the runs short. The first counts pairs and runs of three
words by hash, in a table of fixed size per task; only the places where
something was seen are sent and added up. A phrase can only be frequent where
its place is, and a longer one only if all of its parts are. So the second
pass counts words, and phrases whose parts may all be frequent: it never
misses a frequent one, and where a corpus fills the table it lets others
through, which costs time and disk but changes no result. Runs are dealt out by whole phrase, so neither a word nor
a pair that stands in a third of all texts makes a large group.

Defined results: null and empty texts have no words; a null language is
``und``; repeated rows count each time; an empty table gives an empty one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shingles import mixed, pieces, word_hashes
from strata.llm.storage import stored
from strata.session import configure, read_table

LONGEST = 4
#: Characters that end a piece of text, and how bytes are read: A-Z as a-z, a tab as a space.
ENDS = b".,;:!?\n\x0b\x0c\r"
READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(ENDS))
#: Bits of a number in a key. A key has the numbers of two words that follow each other, or of up to three pairs that overlap.
BITS = 21
MASK = (1 << BITS) - 1
#: Words or pairs that a task numbers before it starts anew, phrases in a container before it bursts, and in all before some are spilled.
VOCABULARY, BURST, SPILL = 200_000, 1 << 14, 200_000
#: Bytes of text counted at once.
PIECE = 1 << 20
#: Bits of a phrase's place in the table of short phrases (64 MB in a task, 8 MB when only one bit of each is left), and those within a stretch of it.
PLACE_BITS, STRETCH_BITS = 26, 16
#: Counts of words and pairs that a task holds.
TALLIED = 4_000_000
COUNTS = "lang string, phrase string, words int, n long"


def marked(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is set."""
    return (bits[places >> 3] >> (places & 7) & 1).astype(bool)


class Vocabulary:
    """Numbers for the words of texts; 0 stands between pieces of text."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.gap, self.nothing = self.numbers[b"\n"], self.numbers[b""]
        self.hashes = np.zeros(0, np.uint64)
        self.pairs = defaultdict(count().__next__)
        self.no_pair = self.pairs[0]

    def encoded(self, texts: pa.Array) -> np.ndarray:
        data = b"\n".join(texts.cast(pa.binary()).to_pylist()).translate(READ_AS)
        found = data.replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        return np.append(numbers[numbers != self.nothing], self.gap)

    def places(self, first: np.ndarray, *others: np.ndarray) -> np.ndarray:
        """The place of each phrase, given by its first and its other words, in the table of short phrases."""
        known = len(self.hashes)
        if known < len(self.numbers):
            new = pa.array(islice(self.numbers, known, None), pa.binary())
            hashes, limits = word_hashes(new)
            added = np.zeros(len(new), np.uint64)
            added[np.diff(limits) > 0] = hashes
            self.hashes = np.concatenate([self.hashes, added])
        hashes = self.hashes[first]
        for words in others:
            hashes = mixed(hashes * np.uint64(3) + self.hashes[words])
        return (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)

    def frequent_pairs(self, words: np.ndarray, bits: np.ndarray | None) -> np.ndarray:
        """The number of the pair that starts at each word, or 0 where that is not frequent. Without ``bits`` all pairs count as frequent."""
        distinct, place = np.unique(words[:-1] << BITS | words[1:], return_inverse=True)
        first, second = distinct >> BITS, distinct & MASK
        found = (first > 0) & (second > 0)
        if bits is not None:
            found &= marked(bits, self.places(first, second))
        numbers = np.zeros(len(distinct), np.int64)
        numbers[found] = np.fromiter(map(self.pairs.__getitem__, distinct[found].tolist()), np.int64, int(found.sum()))
        return numbers[place]

    def phrase_keys(self, words: np.ndarray, pairs: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """A key for each run of three words that may be frequent, with the fourth word where the run that ends with it may be too."""
        three = (pairs[:-2] > 0) & (pairs[1:-1] > 0)
        at = np.flatnonzero(three)
        three[at] = marked(bits, self.places(words[at], words[at + 1], words[at + 2]))
        last = np.where(np.append(three[1:], False), pairs[2:], 0)
        return (pairs[:-2] << 2 * BITS | pairs[1:-1] << BITS | last)[three]

    def tables(self) -> tuple[pa.Array, np.ndarray]:
        """All words and all pairs by number."""
        return pa.array(self.numbers, pa.binary()), np.fromiter(self.pairs, np.int64, len(self.pairs))

    def full(self) -> bool:
        return max(len(self.numbers), len(self.pairs)) > VOCABULARY


def spelt(keys: np.ndarray, length: int, words: pa.Array, pairs: np.ndarray) -> pa.Array:
    """The phrases of so many words, each given by the number of its word or pair, or by its key."""
    if length == 1:
        return words.take(pa.array(keys))
    parts = [keys] if length == 2 else [keys >> 2 * BITS, keys >> BITS & MASK, keys & MASK][: length - 1]
    numbers = [pairs[parts[0]] >> BITS, *(pairs[x] & MASK for x in parts)]
    return pc.binary_join_element_wise(*(words.take(pa.array(x)) for x in numbers), b" ")


class PhraseTrie:
    """Counts of keys in hash containers, each of which has all keys from its lower limit up to that of the next."""

    def __init__(self):
        self.limits, self.containers = [0], [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        ends = [*np.searchsorted(keys, self.limits[1:]).tolist(), len(keys)]
        for i, (start, stop) in reversed(list(enumerate(zip([0, *ends], ends, strict=False)))):
            if start < stop:
                self.containers[i].update(keys[start:stop].tolist())
                if len(self.containers[i]) > BURST:
                    self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a container in the middle: between two first numbers if it has several, else between two second ones, and so on."""
        keys = np.sort(np.fromiter(self.containers[i], np.int64, len(self.containers[i])))
        middle = int(keys[len(keys) // 2])
        limits = (middle >> bits << bits for bits in (2 * BITS, BITS, 0))
        limit = next(x for x in limits if x > keys[0])
        parts = Counter(), Counter()
        for key, n in self.containers[i].items():
            parts[key >= limit][key] = n
        self.containers[i : i + 1] = parts
        self.limits.insert(i + 1, limit)
        for part in (i + 1, i):
            if len(self.containers[part]) > BURST:
                self._burst(part)

    def spilled(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out whole containers, largest first, until at most ``most`` keys are left; each as a run of keys in order and counts."""
        left = len(self)
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if left <= most:
                break
            container, self.containers[i] = self.containers[i], Counter()
            left -= len(container)
            keys = np.fromiter(container.keys(), np.int64, len(container))
            order = np.argsort(keys)
            yield keys[order], np.fromiter(container.values(), np.int64, len(keys))[order]


def encoded_pieces(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[tuple[str, np.ndarray]]:
    """The language and the numbers of the words of each piece, in the vocabulary that ``vocabulary()`` gives for it."""
    for batch in batches:
        for start, piece in pieces(batch["text"], PIECE):
            langs = batch["lang"][start : start + len(piece)]
            for lang in pc.unique(langs).to_pylist():
                yield lang, vocabulary().encoded(piece.filter(pc.equal(langs, lang)))


def steps(places: np.ndarray) -> bytes:
    """Places in order as the steps between them, all low bytes before all high ones, which are mostly 0 and take little room when compressed."""
    return np.diff(places, prepend=0).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def stepped(data: bytes) -> np.ndarray:
    """The places that ``steps`` was given."""
    low, high = np.frombuffer(data, np.uint8).reshape(2, -1).astype(np.int64)
    return np.cumsum(high << 8 | low)


def phrase_places(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """How many pairs and runs of three words of the task have each place, up to ``most``; a row for each stretch of the table."""
    vocabulary, table = Vocabulary(), np.zeros(1 << PLACE_BITS, np.uint8)
    for _, words in encoded_pieces(batches, lambda: vocabulary):
        both = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        three = both[words[both + 2] > 0]  # a gap follows the last word
        found = vocabulary.places(words[both], words[both + 1]), vocabulary.places(words[three], words[three + 1], words[three + 2])
        places, n = np.unique(np.concatenate(found), return_counts=True)
        table[places] = np.minimum(table[places] + n, most)
        if vocabulary.full():
            vocabulary = Vocabulary()
    for i, stretch in enumerate(table.reshape(-1, 1 << STRETCH_BITS)):
        places = np.flatnonzero(stretch)
        if len(places):
            columns = [pa.array([i]), pa.array([steps(places)]), pa.array([stretch[places].tobytes()])]
            yield pa.record_batch(columns, ["stretch", "places", "n"])


def frequent_places(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each place in the table of short phrases, eight to a number: whether so many of them or more have it."""
    most = min(least, 255)  # what a place holds; a sum of capped counts reaches it whenever the true one does

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << STRETCH_BITS, np.int64)
        for batch in batches:
            for places, n in zip(batch["places"].to_pylist(), batch["n"].to_pylist(), strict=True):
                total[stepped(places)] += np.frombuffer(n, np.uint8)
        bits = np.packbits(total >= most, bitorder="little").tobytes()
        yield pa.record_batch([batch["stretch"][:1], pa.array([bits])], ["stretch", "bits"])

    rows = texts.mapInArrow(lambda batches: phrase_places(batches, most), "stretch long, places binary, n binary")
    table = np.zeros((1 << PLACE_BITS - STRETCH_BITS, 1 << STRETCH_BITS - 3), np.uint8)
    for row in rows.groupBy("stretch").applyInArrow(frequent, "stretch long, bits binary").collect():
        table[row["stretch"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def count_phrases(batches: Iterator[pa.RecordBatch], frequent=None) -> Iterator[pa.RecordBatch]:
    """Counts of the words in ``lang`` and ``text``, and of phrases whose parts may all be frequent; without that table, of all pairs only.

    Phrases can come several times, with a part of their count each. A row
    without a phrase has the number of words.
    """
    vocabulary, tries, totals = Vocabulary(), defaultdict(PhraseTrie), Counter()
    tallies: dict[tuple[str, int], np.ndarray] = {}

    def runs(most: int) -> Iterator[pa.RecordBatch]:
        tables = vocabulary.tables()
        for lang, trie in tries.items():
            for keys, n in trie.spilled(most // len(tries)):
                # the last number of a key is 0 where the phrase is shorter by a word
                starts = np.flatnonzero(np.diff(keys >> BITS, prepend=-1))
                longest = keys & MASK > 0
                yield counted(lang, spelt(keys[starts], LONGEST - 1, *tables), LONGEST - 1, np.add.reduceat(n, starts))
                yield counted(lang, spelt(keys[longest], LONGEST, *tables), LONGEST, n[longest])

    def tallied() -> Iterator[pa.RecordBatch]:
        tables = vocabulary.tables()
        for (lang, length), n in tallies.items():
            found = np.flatnonzero(n[1:]) + 1
            yield counted(lang, spelt(found, length, *tables), length, n[found])

    for lang, words in encoded_pieces(batches, lambda: vocabulary):
        totals[lang] += int((words > 0).sum())
        pairs = np.append(vocabulary.frequent_pairs(words, frequent and frequent.value), [0, 0])
        for length, numbers in ((1, words), (2, pairs)):
            before = tallies.get((lang, length), np.zeros(0, np.int64))
            tallies[lang, length] = np.bincount(numbers, minlength=len(before))
            tallies[lang, length][: len(before)] += before
        if frequent:
            tries[lang].add(vocabulary.phrase_keys(words, pairs, frequent.value))
        if vocabulary.full() or sum(map(len, tallies.values())) > TALLIED:
            yield from runs(0)
            yield from tallied()
            vocabulary, tries, tallies = Vocabulary(), defaultdict(PhraseTrie), {}
        elif sum(map(len, tries.values())) > SPILL:
            yield from runs(SPILL // 2)
    yield from runs(0)
    yield from tallied()
    for lang, n in totals.items():
        yield counted(lang, pa.array([b""]), 0, np.array([n]))


def counted(lang: str, phrases: pa.Array, words: int, n: np.ndarray) -> pa.RecordBatch:
    size = len(phrases)
    columns = [pa.repeat(lang, size), phrases.cast(pa.string()), pa.repeat(pa.scalar(words, pa.int32()), size), pa.array(n, pa.int64())]
    return pa.record_batch(columns, ["lang", "phrase", "words", "n"])


def added_up(runs: DataFrame, least: int) -> DataFrame:
    """The phrases with at least this count, and the numbers of all words.

    Runs are dealt out before they are added up: a trie has added up its own
    already, so doing it again in the same task would only cost memory.
    """
    sums = runs.repartition("lang", "phrase", "words").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stored(sums.where((F.col("n") >= least) | (F.col("words") == 0)))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to four words that occur at least so often in a language.

    One more row per language, with an empty phrase, has its number of words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_places(texts, least))
    return added_up(texts.mapInArrow(lambda batches: count_phrases(batches, frequent), COUNTS), least)


def scored_phrases(counts: DataFrame, scale: int = 2_000_000) -> DataFrame:
    """Each phrase of several words with its count ``a``, its weakest cut's parts' counts ``l`` and ``r``, and its score.

    A cut scores ``scale * a / (l + r)``, rounded down. Products are exact
    decimals. Of equal cuts the first counts.
    """
    known = counts.where("words > 0").select("lang", "phrase", "n")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left, right = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - words)")
    parts = cuts.withColumns({"left": left, "right": right})
    parts = parts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    whole = F.expr(f"CAST({scale} * CAST(a AS decimal(20, 0)) AS decimal(38, 0)) DIV (l + r)")
    weakest = F.min(F.struct(whole.alias("score"), "k", "l", "r")).alias("cut")
    return parts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """The phrases that do not mostly occur inside one longer phrase (so often or more, in percent)."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), k -> transform(sequence(0, words - k),"
        " i -> array_join(slice(split(phrase, ' '), i + 1, k), ' '))))"
    )
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"CAST(longer AS decimal(20, 0)) * 100 >= CAST(a AS decimal(20, 0)) * {percent}")
    return phrases.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is its number of words."""
    counts = phrase_counts(docs, least)
    kept = without_fragments(scored_phrases(counts))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of every language of the documents."""
    configure(spark)
    found = collocations(read_table(spark, folder, "documents"))
    return found.withColumns({"rank": F.col("rank").cast("long"), "score": F.col("score").cast("long")})
