"""Spelling groups against a comparison of all words, on small tables with odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import spelling


def one_error(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``, by trying."""
    if a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, ratio=10):
    form, rows = {}, {}
    for a, n in counts.items():
        near = [b for b in counts if one_error(a, b)]
        best = min(near, key=lambda b: (-counts[b], b), default=None)
        if best is not None and counts[best] >= ratio * n:
            form[a] = best
        rows[a] = [form.get(a), n, len(near), counts.get(form.get(a))]
    for a, row in rows.items():
        root = a
        while root in form:
            root = form[root]
        row.insert(1, root)
    return {a: tuple(row) for a, row in rows.items()}


def made_up_words(seed, size):
    """Words of few syllables with random errors, so that many are near each other, and some odd ones."""
    r = random.Random(seed)
    counts = {"": 4, "a": 3, "ab": 70, "é": 900, "日本語の文章です": 5, "日本語の文章でし": 50, "x" * 400: 7, "x" * 399 + "y": 80, "x" * 401: 8, "e" * 70: 1, "e" * 71: 10}
    while len(counts) < size:
        word = "".join(r.choice(["the", "in", "er", "an", "ü", "on", "re"]) for _ in range(r.randrange(2, 5)))
        if r.random() < 0.5:
            i = r.randrange(len(word))
            word = word[:i] + r.choice(["", "x", "e", word[i] * 2]) + word[i + 1 :]
        counts[word] = int(10 ** (r.random() * 5))
    return counts


@pytest.mark.parametrize("subtree", [20_000, 5])
def test_same_groups_as_comparing_all_words(spark, monkeypatch, subtree):
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    counts = made_up_words(5, 900)
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").withColumns({"near": F.lit(1), "path": F.lit("")})
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(words).collect()}
    expected = plain(counts)
    assert got == expected
    assert sum(1 for w, r in expected.items() if r[0] and r[0] != r[1]) > 3


def test_search_in_small_blocks(monkeypatch):
    counts = made_up_words(6, 400)
    table = pa.table({"word": list(counts), "n": list(counts.values()), "member": [i % 3 > 0 for i in range(len(counts))]})
    whole = spelling.near_words(table)
    monkeypatch.setattr(spelling, "BLOCK", 64)
    assert spelling.near_words(table).equals(whole)
    members = {w for w, m in zip(counts, table["member"].to_pylist()) if m}
    near = {a: sum(one_error(a, b) and (a in members or b in members) for b in counts) for a in counts}
    assert {r["word"]: r["n_near"] for r in whole.to_pylist()} == {a: n for a, n in near.items() if n}


def test_one_error():
    cases = [("abcdefg", "abcdefg"), ("abcdefg", "abcdef"), ("abcdefg", "xabcdefg"), ("abcdefg", "abxdefg"), ("abcdefg", "badcefg"), ("aab", "ab"), ("ab", "aab"), ("abc", "ad")]
    assert [spelling.one_error(a, b) for a, b in cases] == [one_error(a, b) for a, b in cases]
    words = spelling.Words(pa.array([x for pair in cases for x in pair]))
    places = np.arange(0, 2 * len(cases), 2)
    assert words.near(places, places + 1).tolist() == [one_error(a, b) for a, b in cases]


def test_word_counts(spark):
    # made-up texts
    docs = spark.createDataFrame([("Garden GARDENS, gardens", ), (None,), ("",), ("École9École9écoles1 gardens",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs, shortest=5).collect()} == {("gardens", 3), ("École", 2)}


def test_empty_tables(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.word_counts(spark.createDataFrame([], "text string")).count() == 0
