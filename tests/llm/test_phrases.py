"""Collocation mining against a plain Python version on small tables with odd rows."""

import os
import random
import re
from collections import Counter
from types import SimpleNamespace

from pyspark.sql import functions as F

from strata.llm import collocations

PIECES, WORDS = re.compile(r"[.,;:!?\x0A-\x0D]"), re.compile(r"[^\x20\x09]+")


def phrases_of(text, longest=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    for piece in PIECES.split(text):
        words = WORDS.findall(piece)
        for i in range(len(words)):
            for k in range(1, min(longest, len(words) - i) + 1):
                yield tuple(words[i : i + k])


def inside(short, long):
    return any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))


def plain(rows, least, top):
    """The rule itself, with all phrases of all languages in memory."""
    counts = {}
    for lang, text in rows:
        counts.setdefault(lang or "und", Counter()).update(phrases_of(text))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = [p for p in candidates if len(p) > 2]
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * f[q] >= 80 * a and inside(p, q) for q in longer):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def rows_of_words(seed, size):
    """Made-up texts with common pairs and passages, odd characters, and a null language."""
    r = random.Random(seed)
    words = ["Of", "the", "É", "x\x1cy", "日本", "new", "york", "city", "a", "b c"]
    rows = [("en", None), ("en", ""), (None, " \t. , "), ("fr", "one two one two one two" * 40)]
    for _ in range(size):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(r.randrange(60)))
        rows.append((r.choice(["en", "en", "fr", None, "und"]), text + r.choice(["", "New York City hall", "of the New York"])))
    return rows


def test_same_phrases_as_the_plain_version(spark):
    rows = rows_of_words(3, 300)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit(1), "n": F.lit(2)})
    got = collocations.collocations(docs, least=12, top=25).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 12, 25)


def test_bursting_and_spilling_change_no_count(monkeypatch):
    rows = rows_of_words(4, 200)
    batch = collocations.pa.record_batch({"lang": ["en"] * len(rows), "text": [t or "" for _, t in rows]})
    expected = Counter(" ".join(p) for _, t in rows for p in phrases_of(t, 2))
    for burst, spill, vocabulary in ((4096, 500_000, 500_000), (2, 10, 500_000), (2, 10, 5)):
        monkeypatch.setattr(collocations, "BURST", burst)
        monkeypatch.setattr(collocations, "SPILL", spill)
        monkeypatch.setattr(collocations, "VOCABULARY", vocabulary)
        monkeypatch.setattr(collocations, "PIECE", 500)
        got = Counter()
        for run in collocations.count_phrases(iter([batch])):
            for r in run.to_pylist():
                got[r["phrase"]] += r["n"] * (r["words"] > 0)
        assert +got == expected


def test_pairs_under_the_threshold_are_left_out_before_they_are_spelt(spark, monkeypatch):
    rows = [("en", f"often seen here {i} only{i}") for i in range(40)]
    batch = collocations.pa.record_batch({"lang": ["en"] * len(rows), "text": [t for _, t in rows]})
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    table = SimpleNamespace(value=collocations.frequent_places(texts, 30))
    found = {phrase for run in collocations.count_phrases(iter([batch]), table) for phrase in run["phrase"].to_pylist() if " " in phrase}
    assert found == {"often seen", "seen here", "often seen here"}
    # with a table that lets all pairs through, all phrases are counted, however often runs are spilled
    everything = SimpleNamespace(value=collocations.np.full(len(table.value), 255, collocations.np.uint8))
    rows = rows_of_words(4, 200)
    batch = collocations.pa.record_batch({"lang": ["en"] * len(rows), "text": [t or "" for _, t in rows]})
    expected = Counter(" ".join(p) for _, t in rows for p in phrases_of(t, 4))
    for burst, spill, vocabulary in ((4096, 500_000, 500_000), (2, 10, 500_000), (2, 10, 5)):
        for name, value in (("BURST", burst), ("SPILL", spill), ("VOCABULARY", vocabulary), ("PIECE", 500)):
            monkeypatch.setattr(collocations, name, value)
        got = Counter()
        for run in collocations.count_phrases(iter([batch]), everything):
            for phrase, words, n in zip(*(run[x].to_pylist() for x in ("phrase", "words", "n")), strict=True):
                got[phrase] += n if words else 0
        assert +got == expected


def test_rare_runs_of_frequent_pairs_are_left_out(spark):
    rows = [("en", "red green. green blue. blue white. pink grey black. grey black gold")] * 30 + [("en", "red green blue white. pink grey black gold")]
    batch = collocations.pa.record_batch({"lang": ["en"] * len(rows), "text": [t for _, t in rows]})
    table = SimpleNamespace(value=collocations.frequent_places(spark.createDataFrame(rows, "lang string, text string").repartition(3), 30))
    found = [x for run in collocations.count_phrases(iter([batch]), table) for x in zip(run["phrase"].to_pylist(), run["n"].to_pylist(), strict=True)]
    # a run of four words is counted where both of its runs of three are frequent
    assert {(phrase, n) for phrase, n in found if phrase.count(" ") > 1} == {("pink grey black", 31), ("grey black gold", 31), ("pink grey black gold", 1)}


def test_containers_burst_between_words(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 8)
    trie, r, expected = collocations.PhraseTrie(), collocations.np.random.default_rng(1), Counter()
    for _ in range(5):
        keys = r.integers(1, 4, 500) << 42 | r.integers(1, 4, 500) << 21 | r.integers(0, 30, 500)
        expected.update(keys.tolist())
        trie.add(keys)
    assert len(trie) == len(expected) and max(map(len, trie.containers)) <= 8
    some = dict(pair for keys, n in trie.spilled(50) for pair in zip(keys.tolist(), n.tolist(), strict=True))
    assert len(trie) <= 50
    rest = dict(pair for keys, n in trie.spilled(0) for pair in zip(keys.tolist(), n.tolist(), strict=True))
    assert some | rest == expected and not some.keys() & rest.keys() and len(trie) == 0


def test_exact_beyond_64_bits(spark):
    rows = [("en", "a b", 2, 4 * 10**15), ("en", "a", 1, 4 * 10**15 + 1), ("en", "b", 1, 4 * 10**15)]
    found = collocations.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert found.score == 2000000 * rows[0][3] // (rows[1][3] + rows[2][3])


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_documents_equal_the_plain_version(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in collocations.document_collocations(spark, folder).collect()) == plain(rows, 30, 2000)
