"""Grouping spelling variants: words one typing error apart, led to their most frequent form.

Words stand in a frequency-vector trie: each level branches by how often
one group of letters occurs in the word. One wrong letter takes one from a
group and gives one to another, a missing or added letter does half of it.
So a search from the root goes depth first, with a surplus of one and a
deficit of one to spend on the way, and only words of the leaves that it
reaches are compared with the word itself.

The trie is cut into subtrees by its first levels, as many as it takes to
keep every subtree small, and each subtree is searched in a task of its
own. A word is sent to its own subtree and to those after it that its
budget reaches, so each pair of words meets once. A task returns one row
per word, however many others are near it.

Defined results: null words are left out, counts of repeated words are
added up, a null count is 0, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Letters that are counted together, level by level; all other characters make the last group.
GROUPS = ("e", "n", "a", "t", "i", "o", "r", "h", "s", "l", "uü", "d", "cç", "bfgmpw")
GROUP_OF = np.full(0x110000, len(GROUPS), np.uint8)
for group, letters in enumerate(GROUPS):
    GROUP_OF[[ord(c) for c in letters]] = group
LEVELS = len(GROUPS) + 1
#: Levels that can cut the trie, and bits for a count in a path; greater counts are taken for the greatest that fits.
CUTS, BITS = 10, 6
MOST = (1 << BITS) - 1
#: Words of a subtree, if it can be cut any further.
SUBTREE = 20_000
#: Searches or pairs of words at work at once.
BLOCK = 1 << 20
#: Characters at each end of a word that are compared first. One error leaves those of one end alone if there are twice as many.
END = 3
#: Longest words that are compared side by side; longer ones are compared one by one.
WIDE = 48


def word_counts(docs: DataFrame, text: str = "text", letters: str = "A-Za-zÀ-ÿ", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` of all runs of letters, lower-cased in A-Z, that are long and frequent enough."""
    runs = re.compile(f"[{letters}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(runs.findall((value.as_py() or "").encode().lower().decode()))
                if len(counts) > BLOCK:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Words:
    """Words as code points, and how often each has the letters of each group."""

    def __init__(self, words: pa.Array):
        self.texts = words.to_pylist()
        codes = np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        row = np.repeat(np.arange(len(self.texts)), self.lengths)
        cells = row * LEVELS + GROUP_OF[codes]
        self.vectors = np.bincount(cells, minlength=len(self.texts) * LEVELS).reshape(-1, LEVELS)
        # characters from the front and from the back, with zeros after the word's end
        place = np.arange(len(codes)) - self.starts[row]
        width = min(WIDE, max(self.lengths.max(initial=0), END))
        self.front = np.zeros((len(self.texts), width), np.uint32)
        self.back = np.zeros_like(self.front)
        short = place < width
        self.front[row[short], place[short]] = codes[short]
        place = self.lengths[row] - 1 - place
        short = place < width
        self.back[row[short], place[short]] = codes[short]
        self.first, self.last = packed_end(self.front), packed_end(self.back)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs differ by exactly one inserted, deleted or replaced character."""
        out = np.zeros(len(a), bool)
        likely = np.flatnonzero(
            (np.abs(self.lengths[a] - self.lengths[b]) <= 1)
            & ((self.first[a] == self.first[b]) | (self.last[a] == self.last[b]) | (np.minimum(self.lengths[a], self.lengths[b]) < 2 * END))
        )
        a, b = a[likely], b[likely]
        longest = np.maximum(self.lengths[a], self.lengths[b])
        same_front, same_back = equal_run(self.front[a], self.front[b]), equal_run(self.back[a], self.back[b])
        found = (same_front < longest) & (same_front + same_back >= longest - 1)
        for i in np.flatnonzero(longest > self.front.shape[1]):
            found[i] = one_error(self.texts[a[i]], self.texts[b[i]])
        out[likely] = found
        return out


def packed_end(codes: np.ndarray) -> np.ndarray:
    return codes[:, 0].astype(np.int64) << 42 | codes[:, 1].astype(np.int64) << 21 | codes[:, 2]


def equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first on are equal, row by row."""
    different = np.concatenate([a != b, np.ones((len(a), 1), bool)], axis=1)
    return different.argmax(axis=1)


def one_error(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


class VectorTrie:
    """Distinct vectors, level by level; a node's number on a level is that of its prefix in order."""

    def __init__(self, vectors: np.ndarray):
        order = np.lexsort(vectors.T[::-1])
        self.order = order
        vectors = vectors[order]
        self.size = int(vectors.max(initial=0)) + 3
        node = np.zeros(len(vectors), np.int64)
        #: For each level its nodes: the parent's number and the count, as one sorted number each.
        self.nodes = []
        for level in range(LEVELS):
            keys = node * self.size + vectors[:, level] + 1
            distinct, node = np.unique(keys, return_inverse=True)
            self.nodes.append(distinct)
        #: Words of each leaf: a range of ``order``.
        self.limits = np.append(np.searchsorted(node, np.arange(len(self.nodes[-1]))), len(node))

    def reached(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of vectors, each with a leaf within its budget of one surplus and one deficit."""
        stack = []
        for start in range(0, len(vectors), BLOCK // 16):
            some = np.arange(start, min(start + BLOCK // 16, len(vectors)))
            stack.append((0, some, np.zeros(len(some), np.int64), np.zeros(len(some), bool), np.zeros(len(some), bool)))
        while stack:
            level, query, node, surplus, deficit = stack.pop()
            if level == LEVELS:
                yield query, node
                continue
            keys, found = node * self.size + np.minimum(vectors[query, level], self.size - 2) + 1, []
            for step, free in ((0, None), (1, ~surplus), (-1, ~deficit)):
                some = np.arange(len(query)) if free is None else np.flatnonzero(free)
                wanted = keys[some] + step
                place = np.minimum(np.searchsorted(self.nodes[level], wanted), len(self.nodes[level]) - 1)
                there = self.nodes[level][place] == wanted
                some, place = some[there], place[there]
                found.append((query[some], place, surplus[some] | (step > 0), deficit[some] | (step < 0)))
            parts = [np.concatenate(x) for x in zip(*found, strict=True)]
            for start in range(0, len(parts[0]), BLOCK):
                stack.append((level + 1, *(x[start : start + BLOCK] for x in parts)))


def word_pairs(queries: VectorTrie, tree: VectorTrie, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of words, in blocks, of which one is in leaf ``a`` of the first trie and the other in leaf ``b`` of the second."""
    height, width = np.diff(queries.limits)[a], np.diff(tree.limits)[b]
    ends = np.cumsum(height * width)
    for start in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        flat = np.arange(start, min(start + BLOCK, int(ends[-1])))
        pair = np.searchsorted(ends, flat, "right")
        row, column = np.divmod(flat - ends[pair] + height[pair] * width[pair], width[pair])
        yield queries.order[queries.limits[a[pair]] + row], tree.order[tree.limits[b[pair]] + column]


def near_words(table: pa.Table) -> pa.Table:
    """Search one subtree for near words: ``word, n, member``, where only members belong to the subtree.

    Returns each word that has any with their number and the most frequent of them.
    """
    members = np.flatnonzero(table["member"].to_numpy())
    order = pc.sort_indices(table, sort_keys=[("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    number, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
    if len(members):
        words = Words(table["word"].combine_chunks())
        queries, tree = VectorTrie(words.vectors), VectorTrie(words.vectors[members])
        leaves = words.vectors[queries.order[queries.limits[:-1]]]
        member = np.zeros(len(order), bool)
        member[members] = True
        for leaf, node in tree.reached(leaves):
            for a, b in word_pairs(queries, tree, leaf, node):
                b = members[b]
                once = ~member[a] | (a < b)
                a, b = a[once], b[once]
                near = words.near(a, b)
                a, b = a[near], b[near]
                number += np.bincount(np.concatenate([a, b]), minlength=len(order))
                np.minimum.at(best, a, rank[b])
                np.minimum.at(best, b, rank[a])
    some = np.flatnonzero(number)
    other = table.take(order[best[some]])
    return pa.table(
        {"word": table["word"].take(some), "n_near": pa.array(number[some]), "near": other["word"], "near_n": other["n"]},
    )


def with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's way through the first levels of the trie, as one number."""
    for batch in batches:
        vectors = np.minimum(Words(batch["word"]).vectors[:, :CUTS], MOST)
        path = vectors @ (1 << BITS * np.arange(CUTS - 1, -1, -1, dtype=np.int64))
        yield pa.record_batch([*batch.columns, pa.array(path, pa.int64())], [*batch.schema.names, "path"])


def reachable_after(path: Column, levels: int) -> Column:
    """The subtrees after a word's own, of this many levels, that its budget reaches; null where there is none."""

    def count(level: int) -> Column:
        return F.shiftright(path, BITS * (levels - 1 - level)).bitwiseAND(MOST)

    steps = [1 << BITS * (levels - 1 - i) for i in range(levels)]
    more = [F.when(count(i) < MOST, path + steps[i]) for i in range(levels)]
    moved = [F.when((count(i) < MOST) & (count(j) > 0), path + steps[i] - steps[j]) for i in range(levels) for j in range(i + 1, levels)]
    return F.array(*more, *moved)


def levels_needed(words: DataFrame) -> int:
    """How many levels cut the trie into small subtrees."""
    for levels in range(3, CUTS):
        subtree = F.shiftright("path", BITS * (CUTS - levels))
        if (words.groupBy(subtree).count().agg(F.max("count")).first()[0] or 0) <= SUBTREE:
            return levels
    return CUTS


def nearest_forms(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for the words with others near them: how many, and the most frequent one."""
    placed = stored(words.select("word", "n").mapInArrow(with_paths, "word string, n long, path long"))
    levels = levels_needed(placed)
    own = placed.withColumn("subtree", F.shiftright("path", BITS * (CUTS - levels)))
    guests = own.withColumn("subtree", F.explode(reachable_after(F.col("subtree"), levels))).where("subtree IS NOT NULL")
    both = own.withColumn("member", F.lit(True)).union(guests.withColumn("member", F.lit(False))).drop("path")
    found = both.groupBy("subtree").applyInArrow(near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    sums = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return sums.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of words and their counts ``n``.

    A word's form is the most frequent word near it, the first in order of
    code points among equals, if it is at least ``ratio`` times as
    frequent. Its root is where going from form to form ends.
    """
    words = words.where("word IS NOT NULL").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    words = stored(words)
    joined = words.join(nearest_forms(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    known = stored(
        joined.select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
        )
    )
    return known.join(roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all words with a form. Each step doubles the way gone, and forms get more frequent on it, so few steps do."""
    found, going = stored(forms.select("word", F.col("form").alias("root"))), True
    while going:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        going = not moved.where("moved").isEmpty()
        found = moved.drop("moved")
    return found
