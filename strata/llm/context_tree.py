"""Code lengths of texts under context-tree weighting, learned from a corpus of any size.

A text is a sequence of words and an end. A word is coded byte by byte and
a byte as eight binary decisions; the context of a decision is the bits
before it in the byte and the six bytes before that, also those of the words
before. Each context of each depth has a Krichevsky-Trofimov estimate from its
counts, and weighting mixes the depths by how well they have predicted.

Counts and tree are tables. The documents are dealt in chunks; a chunk asks
for the words and contexts that it has, and gets back their values. It has
millions of contexts, so they travel as packed columns, one row for each part
of the contexts, and not as rows of their own. A task goes through its chunk
piece by piece, and keeps only what the pieces add up to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log as log_of
from math import pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import read_table

#: Bytes of context, at most 6; with the byte itself they make one number.
DEPTH = 6
#: Contexts that share their last bytes, so many, are worked out in one task, some ``GROUP_KEYS`` of them at a time.
SHARED = 3
GROUP_KEYS = 200_000
#: Text that asks together, and how much of it is worked on at a time. Larger chunks share more contexts.
CHUNK_BYTES = 16_000_000
PIECE_BYTES = 2_000_000
#: Contexts are dealt to parts by their first bytes, modulo a prime; neighbours stay together and pack well.
NEIGHBOURS = 1 << 16
PRIME = 1_000_003
#: Stands for the end of a text, alone or among words; words contain neither spaces nor line ends.
END = "\n"
#: Five spaces in one number.
SPACES = 0x2020202020
HALF = log_of(0.5)
LN_PI = log_of(pi)


def estimate(zeros, ones, log):
    """ln of the Krichevsky-Trofimov probability of so many zeros and ones, of columns or arrays with their ``log``."""
    return log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - log_gamma(zeros + ones + 1.0, log) - LN_PI


def log_gamma(x, log):
    """ln of the gamma function for x >= 0.5, by Stirling's series six steps further up."""
    shifted = x + 6
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    series = 1 / (12 * shifted) - 1 / (360 * shifted * shifted * shifted)
    return (shifted - 0.5) * log(shifted) - shifted + 0.5 * log_of(2 * pi) + series - log(product)


def weighted(nodes: DataFrame) -> DataFrame:
    """Adds ``block``, the weighted log-probability of a node's history, and ``own``, the weight of its own estimate."""
    nodes = nodes.withColumn("estimate", estimate(F.col("zeros"), F.col("ones"), F.log))
    top = F.greatest("estimate", "below")
    block = HALF + top + F.log(F.exp(F.col("estimate") - top) + F.exp(F.col("below") - top))
    nodes = nodes.withColumn("block", block).withColumn("own", F.exp(HALF + F.col("estimate") - F.col("block")))
    return nodes.drop("estimate", "below")


@dataclass
class Level:
    """The nodes of one context length; ``parent`` is the place of each among those of the next shorter one."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    block: np.ndarray
    own: np.ndarray
    parent: np.ndarray | None = None


def branches(keys: np.ndarray, n: np.ndarray, depth: int, shared: int) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """The levels from ``depth`` to ``shared`` bytes of context, and node and bit of each key's eight decisions."""
    k, byte = np.arange(8), (keys & 255)[:, None]
    bits = byte >> (7 - k) & 1
    ids, at = np.unique((keys >> 8 << 8)[:, None] | (1 << k) + (byte >> (8 - k)), return_inverse=True)
    at = at.reshape(bits.shape)
    total = np.bincount(at.ravel(), np.repeat(n, 8), len(ids))
    ones = np.bincount(at.ravel(), (bits * n[:, None]).ravel(), len(ids))
    levels = [Level(ids, total - ones, ones, estimate(total - ones, ones, np.log), np.ones(len(ids)))]
    for d in range(depth - 1, shared - 1, -1):
        last = levels[-1]
        ids, last.parent = np.unique(last.ids & (1 << 8 * (d + 1)) - 1, return_inverse=True)
        zeros, ones, below = (np.bincount(last.parent, x, len(ids)) for x in (last.zeros, last.ones, last.block))
        own = estimate(zeros, ones, np.log)
        block = HALF + np.logaddexp(own, below)
        levels.append(Level(ids, zeros, ones, block, np.exp(HALF + own - block)))
    return levels, at, bits


def grower(depth: int, shared: int):
    def grow(table: pa.Table) -> pa.Table:
        """The nodes of ``shared`` bytes of context above some keys."""
        top = branches(table["key"].to_numpy(), table["n"].to_numpy(), depth, shared)[0][-1]
        return pa.table({"context": top.ids >> 8, "node": top.ids & 255, "zeros": top.zeros, "ones": top.ones, "block": top.block, "own": top.own})

    return grow


def coster(depth: int, shared: int):
    def cost(table: pa.Table, mixed: pa.Table) -> pa.Table:
        """The costs of some keys, given what the contexts of up to ``shared`` bytes say."""
        levels, at, bits = branches(table["key"].to_numpy(), table["n"].to_numpy(), depth, shared)
        order = np.argsort(mixed["context"].to_numpy() << 8 | mixed["node"].to_numpy())  # the order of the level's ids
        one, rest = mixed["one"].to_numpy()[order], mixed["rest"].to_numpy()[order]
        for level in levels[-2::-1]:
            seen = level.zeros + level.ones
            one, rest, own = one[level.parent], rest[level.parent], np.where(seen > 0, level.own, 0.0)
            one, rest = one + rest * own * (level.ones + 0.5) / (seen + 1), rest * (1 - own)
        known = 1 - rest
        one = np.where(known > 0, one / np.where(known > 0, known, 1), 0.5).clip(1e-12, 1 - 1e-12)[at]  # rounding must not reach 0 or 1
        return pa.table({"key": table["key"], "cost": np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=1)})

    return cost


def byte_costs(contexts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``cost``, the log10 probability, of every byte in its context.

    ``contexts`` has ``key``, the last ``depth`` bytes and the byte itself in
    one number, and ``n``, how often training has it; 0 asks for a byte that
    training lacks. Contexts that training lacks leave the decision to the
    shorter ones.

    Contexts with the same last bytes form a branch of the tree. Branches are
    worked out in groups; what they add up to, the contexts of up to
    ``SHARED`` bytes, are small tables.
    """
    shared = min(SHARED, depth)
    groups = contexts.count() // GROUP_KEYS + 1
    group = lambda context: F.pmod(F.xxhash64(context), F.lit(groups)).alias("group")
    last_bytes = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * shared) - 1))
    branch = contexts.select("key", "n", group(last_bytes))
    nodes = "context bigint, node bigint, zeros double, ones double, block double, own double"
    levels = [stored(branch.groupBy("group").applyInArrow(grower(depth, shared), nodes))]
    for d in range(shared - 1, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * d) - 1)).alias("context")
        sums = [F.sum(x).alias(y) for x, y in (("zeros", "zeros"), ("ones", "ones"), ("block", "below"))]
        levels.append(stored(weighted(levels[-1].groupBy(shorter, "node").agg(*sums))))
    seen = F.col("zeros") + F.col("ones") > 0
    one = F.when(seen, F.col("own") * (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)).otherwise(0.0)
    rest = F.when(seen, 1 - F.col("own")).otherwise(1.0)
    mixed = levels.pop().select("context", "node", one.alias("one"), rest.alias("rest"))
    for d in range(1, shared + 1):
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * (d - 1)) - 1))
        level = levels.pop().select("context", "node", one.alias("here"), rest.alias("deeper"), shorter.alias("parent"))
        above = mixed.select(F.col("context").alias("parent"), "node", "one", "rest")
        mixed = level.join(above, ["parent", "node"]).select(
            "context", "node", (F.col("one") + F.col("rest") * F.col("here")).alias("one"), (F.col("rest") * F.col("deeper")).alias("rest")
        )
    mixed = mixed.withColumn("group", group(F.col("context")))
    return branch.groupBy("group").cogroup(mixed.groupBy("group")).applyInArrow(coster(depth, shared), "key bigint, cost double")


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of every word in turn, and where each text's words begin and end. The end is the last word."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = words.flatten().dictionary_encode()
    codes, limits = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
    filled = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
    kept = filled[codes] if len(codes) else np.zeros(0, bool)
    limits = np.concatenate([[0], np.cumsum(kept)])[limits]
    codes = np.insert(codes[kept], limits[1:], len(filled))
    return pa.concat_arrays([coded.dictionary, pa.array([END], coded.dictionary.type)]), codes, limits + np.arange(len(limits))


def last_bytes(words: pa.Array) -> np.ndarray:
    """The last eight bytes of each word as a number."""
    ends = pc.binary_slice(pc.binary_join_element_wise(bytes(8), words.cast(pa.binary()), b""), -8).cast(pa.binary(8))
    return np.frombuffer(ends.buffers()[1], ">i8", len(words), ends.offset * 8).astype(np.int64)


def placed_words(words: pa.Array, codes: np.ndarray, limits: np.ndarray, depth: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct words with the context that they start in, as bytes, and the number of every word in turn among them."""
    binary = words.cast(pa.binary())
    ends = last_bytes(words)[codes]
    shift = 8 * np.minimum(pc.binary_length(binary).to_numpy().astype(np.int64), 5)[codes]
    # the last five bytes before each word, at first as if spaces stood before the word before; each turn adds a word
    before = np.full(len(codes), SPACES)
    for _ in range(3):
        after = before << shift + 8 | 32 << shift | ends & (1 << shift) - 1
        before = np.append(SPACES, after[:-1] & (1 << 40) - 1)
        before[limits[:-1]] = SPACES  # nothing stands before a text
    tails, at = numbered(before)
    distinct, place = numbered(at.astype(np.int64) * len(words) + codes)
    start = (tails << 8 | 32)[distinct // len(words)].astype(">i8").view(np.uint8).reshape(-1, 8)[:, 8 - depth :]
    start = pa.Array.from_buffers(pa.binary(depth), len(start), [None, pa.py_buffer(start.tobytes())]).cast(pa.binary())
    return pc.binary_join_element_wise(start, binary.take(pa.array(distinct % len(words))), b" ", b""), place


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and the number of every key in turn among them."""
    coded = pa.array(keys).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def packed(column: np.ndarray) -> bytes:
    """A compressed column of numbers, byte by byte: all first bytes, then all second ones. Compression finds these alike."""
    return pa.compress(column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(rows: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    columns = (pa.CompressedInputStream(pa.BufferReader(row.as_buffer()), "zstd").read() for row in rows)
    return [np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel() for x in columns]


def part_of(key, parts: int):
    """The part that a context belongs to, of columns or arrays."""
    return (key - key % NEIGHBOURS) % PRIME % parts


def dealt(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """The places of each part's members, in order."""
    return np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1])


def added(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of ordered lists, in order, and the sum of their counts."""
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")  # merges what is in order
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(np.concatenate(n)[order], starts)


def byte_keys(words: pa.Array, codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of every byte of some texts in turn, and where each text's keys begin. A space follows each word."""
    spaced = pc.binary_join_element_wise(words.cast(pa.binary()), b" ", b"")
    spaced = pa.concat_arrays([spaced[:-1], pa.array([END.encode() + b" " * depth])])  # the next text starts after spaces
    stream = pc.binary_join(pa.ListArray.from_arrays([0, len(codes)], spaced.take(pa.array(codes))), b"")
    data = np.frombuffer(b" " * depth + stream[0].as_py(), np.uint8)
    keys = np.zeros(len(data) - depth, np.int64)
    for i in range(depth + 1):
        keys <<= 8
        keys |= data[i : len(data) - depth + i]
    ends = np.flatnonzero(data[depth:] == ord(END))
    own = np.ones(len(keys), bool)
    own[ends[:, None] + np.arange(2, depth + 1)] = False
    return keys[own], np.append(0, ends[:-1] + 2 - (depth - 1) * np.arange(len(ends) - 1))


def counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how many of each are ``learned``."""
    keys = np.sort(keys << 1 | learned)
    starts = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
    return keys[starts] >> 1, np.add.reduceat(keys & 1, starts)


def lookup(keys: np.ndarray, values: np.ndarray):
    """A function that gives the values of many keys. Keys are hashed, since a search in order takes longer."""
    bits = len(keys).bit_length() + 2
    slot = lambda x: (x * 0x1E3779B97F4A7C15).view(np.uint64) >> np.uint64(64 - bits)
    order = np.argsort(slot(keys))
    keys, values = keys[order], values[order]
    first = np.zeros(1 << bits, np.int32)
    first[slot(keys)[::-1]] = np.arange(len(keys))[::-1]

    def find(wanted: np.ndarray) -> np.ndarray:
        at = first[slot(wanted)]
        left = np.flatnonzero(keys[at] != wanted)
        while len(left):
            at[left] += 1
            left = left[keys[at[left]] != wanted[left]]
        return values[at]

    return find


def pieces(texts: pa.ChunkedArray, depth: int) -> Iterator[tuple]:
    """Texts in turn with about ``PIECE_BYTES``, a longer one alone or last: their place, tokens, keys and where each one's begin."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        words, codes, limits = tokens(pa.concat_arrays(texts[start:end].chunks))
        yield slice(start, end), words, codes, limits, *byte_keys(words, codes, depth)


def word_counts(words: pa.Array, n: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and the sum of their counts."""
    coded = words.dictionary_encode()
    return coded.dictionary, np.bincount(coded.indices.to_numpy(), n, len(coded.dictionary)).astype(np.int64)


COUNTED = "chunk bigint, part bigint, words string, times binary, keys binary, counts binary"


def counter(depth: int, parts: int):
    def count(table: pa.Table) -> pa.Table:
        """What a chunk has: its words, its contexts, and how often training has them."""
        learned = ~table["held_out"].to_numpy()
        found, times = [], []
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for place, words, codes, limits, every, starts in pieces(table["text"], depth):
            own, n = counted(every, np.repeat(learned[place], np.diff(starts, append=len(every))))
            keys, sums = added([keys, own], [sums, n])
            used = np.bincount(codes, minlength=len(words)) > 0
            found.append(words.filter(pa.array(used)))
            times.append(np.bincount(codes[np.repeat(learned[place], np.diff(limits))], minlength=len(words))[used])
        words, times = word_counts(pa.concat_arrays(found), np.concatenate(times))
        rows = []
        for part, (mine, own) in enumerate(zip(dealt(last_bytes(words) % PRIME % parts, parts), dealt(part_of(keys, parts), parts))):
            text = " ".join(words.take(pa.array(mine)).to_pylist())
            rows.append((table["chunk"][0].as_py(), part, text, packed(times[mine]), packed(keys[own]), packed(sums[own])))
        return pa.table([pa.array(x) for x in zip(*rows)], ["chunk", "part", "words", "times", "keys", "counts"])

    return count


def word_lists(rows: pa.ChunkedArray) -> pa.ChunkedArray:
    """The words of each row; a row without text has none."""
    return pc.split_pattern(rows.filter(pc.not_equal(rows, "")), " ")


TALLIED = "chunk bigint, words string, times binary, total bigint, vocabulary bigint"


def tally_words(table: pa.Table) -> pa.Table:
    """For each chunk how often training has its words of a part; the first row also has the sums of the part."""
    coded = word_lists(table["words"]).combine_chunks().flatten().dictionary_encode()
    codes, times = coded.indices.to_numpy(), unpacked(table["times"], np.int64)
    n = np.bincount(codes, np.concatenate(times), len(coded.dictionary)).astype(np.int64)
    times = [packed(x) for x in np.split(n[codes], np.cumsum([len(x) for x in times])[:-1])]
    once = np.arange(len(table)) == 0
    columns = [table["chunk"], table["words"], pa.array(times, pa.binary()), once * n.sum(), once * np.count_nonzero(n)]
    return pa.table(columns, ["chunk", "words", "times", "total", "vocabulary"])


def add_counts(table: pa.Table) -> pa.Table:
    """The contexts of a part, and how often training has them in all chunks."""
    return pa.table(added(unpacked(table["keys"], np.int64), unpacked(table["counts"], np.int64)), ["key", "n"])


ANSWERED = "chunk bigint, keys binary, costs binary"


def answer(asked: pa.Table, costs: pa.Table) -> pa.Table:
    """For each chunk the costs of its contexts in a part, to seven digits."""
    costs = costs.sort_by("key")
    key, cost = costs["key"].to_numpy(), costs["cost"].to_numpy()
    found = [packed(cost[np.searchsorted(key, keys)].astype(np.float32)) for keys in unpacked(asked["keys"], np.int64)]
    return pa.table({"chunk": asked["chunk"], "keys": asked["keys"], "costs": pa.array(found, pa.binary())})


def scorer(depth: int, total: int, vocabulary: int):
    def score(table: pa.Table, values: pa.Table) -> pa.Table:
        """The scores of a chunk's texts, from the values of its words and contexts."""
        of_words = values.filter(pc.is_valid(values["words"]))
        word, times = word_lists(of_words["words"]).combine_chunks().flatten(), np.concatenate(unpacked(of_words["times"], np.int64))
        of_keys = values.filter(pc.is_valid(values["keys"]))
        cost = lookup(np.concatenate(unpacked(of_keys["keys"], np.int64)), np.concatenate(unpacked(of_keys["costs"], np.float32)))
        scores, found, tokens_of, sizes, past = [], [], [], [], 0
        for _, words, codes, limits, keys, starts in pieces(table["text"], depth):
            scores.append(np.add.reduceat(cost(keys), starts, dtype=np.float64))
            found.append(words.cast(pa.string()))
            tokens_of.append(codes + past)
            sizes.append(np.diff(limits))
            past += len(words)
        count = times[pc.index_in(pa.concat_arrays(found), word).fill_null(0).to_numpy()]  # of unused words any will do
        codes, n_tokens = np.concatenate(tokens_of), np.concatenate(sizes)
        sums = lambda x: np.add.reduceat(x[codes], np.cumsum(n_tokens) - n_tokens)
        columns = {
            "doc_id": table["doc_id"],
            "held_out": table["held_out"],
            "n_tokens": n_tokens,
            "n_known": sums((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(table), total),
            "base_score": sums(np.log10((count + 1) / (total + vocabulary + 1))),
            "score": np.concatenate(scores),
        }
        return pa.table(columns)

    return score


SCORED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def text_scores(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The log10 probability of every text, by the texts that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. ``base_score`` is that
    of single words, each counted once more than it occurs. Null texts are
    empty and consist of the end. Without training texts every decision is
    even.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out")
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    counts = stored(docs.groupBy("chunk").applyInArrow(counter(depth, chunks), COUNTED))
    words = stored(counts.select("part", "chunk", "words", "times").groupBy("part").applyInArrow(tally_words, TALLIED))
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first()
    keys = stored(counts.select("part", "keys", "counts").groupBy("part").applyInArrow(add_counts, "key bigint, n bigint"))
    costs = byte_costs(keys, depth).withColumn("part", part_of(F.col("key"), chunks))
    answers = counts.select("part", "chunk", "keys").groupBy("part").cogroup(costs.groupBy("part")).applyInArrow(answer, ANSWERED)
    values = words.select("chunk", "words", "times").unionByName(answers, allowMissingColumns=True)
    return docs.groupBy("chunk").cogroup(values.groupBy("chunk")).applyInArrow(scorer(depth, total, distinct), SCORED)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return text_scores(read_table(spark, folder, "documents").withColumn("held_out", held_out))
