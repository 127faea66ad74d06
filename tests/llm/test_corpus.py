"""Corpus operators against plain Python on small tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    context_tree,
    credentials,
    curriculum,
    fingerprints,
    main_text,
    near_duplicates,
    nearest,
    packing,
    sharding,
)
from strata.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 997} and{i % 31}" for i in range(6000))
# Made-up texts: nulls, empty ones, repeated rows and ids, a near copy, other scripts and one long text.
ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, "One  two", "b"), (5, "One  two", "b"),
    (6, LONG, "a"), (7, LONG + " tail", "b"), (8, "é à\n日本語 text  here", None), (None, "no id here at all", "c"),
    (9, "the quick brown fox jumps over the lazy dog", "c"), (10, "The quick brown fox jumps over the lazy dog", "c"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("size_note", F.lit(1))


@pytest.fixture
def empty(docs):
    return docs.where("false")


def lowered(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_shards_are_a_permutation(docs, empty):
    placed = sharding.assign_shards(docs.select("doc_id", "text"), ["doc_id", "text"], 5).collect()
    assert sorted((r.slot, r.shard) for r in placed) == [(i // 5, i % 5) for i in range(len(ROWS))]
    assert sharding.assign_shards(empty, ["doc_id", "text"], 5).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000])
def test_permutation_is_one_to_one(spark, size):
    moved = spark.range(size).select(sharding.permuted(F.col("id"), size, 7).alias("to")).collect()
    assert sorted(r.to for r in moved) == list(range(size))


def test_mix_meets_targets(docs, empty):
    rows = curriculum.document_rows(docs)
    mix = curriculum.mixed(rows, ["doc_id", "text_hash"]).collect()
    taken, target = Counter(), {}
    for r in mix:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and all(0 <= x <= 1 for x in r.positions)
        assert r.target <= 3 * r.source_size
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in mix))
    assert curriculum.mixed_documents(docs).columns == docs.columns
    assert curriculum.mixed_documents(empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = []
    for i, text, _ in ROWS:
        w = lowered(text)
        sets.append((i, frozenset(zip(w, w[1:], w[2:], strict=False)) if len(w) > 2 else frozenset([tuple(w)] if w else [])))
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((i, len(s)) for i, s in sets)
    component = {r.doc_id: r.component_id for r in found}
    assert component[7] == 6 and component[10] == 9 and component[1] == 1 and component[2] == 2
    assert near_duplicates.without_near_duplicates(docs, 3, 85).count() == len(ROWS) - 3
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_copies_without_id_link_their_near_copies(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(None, text), (None, text.upper()), (1, text + " one more"), (2, text + " and two"), (None, "something else")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert Counter(r.component_id for r in found) == {1: 4, None: 1}
    assert len({r.component for r in found}) == 2


def test_odd_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size, changed in ((1, 1), (40, 3), (150, 30), (5000, 900)):
        common = rng.integers(0, 1 << 64, size, np.uint64)
        one, other = (np.union1d(common, rng.integers(0, 1 << 64, changed, np.uint64)) for _ in range(2))
        bits = near_duplicates.parities(one) ^ near_duplicates.parities(other)
        different = np.bitwise_count(bits.view(np.uint64)).sum()  # of signed numbers it would count the absolute value
        assert different <= len(np.setxor1d(one, other))


def test_components_of_a_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 20")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert {roots[i] for i in range(21)} == {roots[0]} and {roots[i] for i in range(21, 41)} == {roots[30]} != {roots[0]}


def test_packing_round_trip(docs, empty):
    definition = packing.tokenizer_definition()
    encode = packing.tokenizer(definition).encode
    texts = ["", " a", "a  b", "a   b", "a \n b", "don't", "x\n\ny z", "  "]
    assert [x.tolist() for x in packing.text_ids(packing.pa.array(texts), definition)] == [
        encode(t, add_special_tokens=False).ids for t in texts
    ]
    rows, filled = packing.packed(docs, definition).collect(), Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024
    ids = np.array([*encode(LONG, add_special_tokens=False).ids, 0], "<u4")
    for r in rows:
        if r.doc_id == 6:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert packing.packed(empty, definition).count() == 0


def test_secrets_need_their_complement():
    # made-up credentials
    strong = 'token = "' + "0a1b" * 10 + '"'
    assert {k for _, _, k in credentials.find_secrets(strong)} == {"assign", "hex"}
    assert credentials.find_secrets("password: hunter2") == []
    linked = credentials.find_secrets("user: alice password: hunter2 at ssh://host.example")
    assert {k for _, _, k in linked} == {"login", "password", "endpoint"}


def test_long_keys_are_secrets():
    # a made-up storage key of 88 characters beside a made-up endpoint
    key = "Zq3/" * 21 + "Zg=="
    text = f"BlobEndpoint=https://store.example/ AccountKey={key} and more"
    found = credentials.find_secrets(text)
    assert [(text[start:end], kind) for start, end, kind in found if kind == "random"] == [(key, "random")]
    assert key not in credentials.blanked(text, found)
    assert credentials.find_secrets("https://store.example/ " + "abcdefgh" * 12 + " A1") == []


def test_redaction_keeps_everything_else(docs):
    assert sorted(map(str, credentials.redacted(docs).collect())) == sorted(map(str, docs.collect()))


def test_fingerprints_locate_edits():
    lines = [f"Line {i} says something of its own." for i in range(200)]
    a, b = "\n".join(lines), "\n".join([*lines[:100], "Changed.", *lines[101:]])
    one, other = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert fingerprints.likeness(one, one) == 1 > fingerprints.likeness(one, other) > 0.95
    # the changed line may have ended its section, which then runs on into the next
    assert 1 <= len(fingerprints.differing_sections(one, other)) <= 2
    assert fingerprints.likeness(fingerprints.fingerprint(""), one) == 0


def test_each_document_meets_the_next(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * i) for i in range(1, 60)], "doc_id long, text string")
    found = fingerprints.with_next_row(docs, 7).mapInArrow(fingerprints.compare_neighbours, fingerprints.COMPARED)
    texts = {r.doc_id: r.text for r in docs.collect()}
    wanted = {i: hashlib.sha256(fingerprints.edited(t, texts[i - 1 or 59]).encode()).hexdigest() for i, t in texts.items()}
    assert {r.doc_id: r.edited_sha256 for r in found.collect()} == wanted


def test_nearest_equals_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (300, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, None)], "vec_id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.highest_products(table, 50, 5).collect()}
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]


def test_nearest_meets_in_blocks_without_a_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "SHARD_SIZE", 400)
    monkeypatch.setattr(nearest, "BLOCK_SIZE", 80)
    vectors = np.random.default_rng(2).integers(-3, 3, (300, 4))
    vectors[100:200] = vectors[0]  # many copies, so that ids decide
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    result = nearest.highest_products(table, 5, 7)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in result.collect()}
    for q in range(0, 300, 5):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        assert [found[q, k + 1] for k in range(7)] == [(i, scores[i]) for i in best]
    result.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_text_scores(docs, empty):
    held = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    counts = Counter(w for i, t, _ in ROWS if i is None or i % 4 != 1 for w in [*lowered(t), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for r in context_tree.text_scores(docs.withColumn("held_out", held)).where("doc_id = 9").collect():
        words = [*lowered(ROWS[10][1]), "\n"]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(words), total, sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0
    assert context_tree.text_scores(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_text_scores_do_not_depend_on_chunks(spark, docs, monkeypatch):
    held = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False)))
    whole = sorted(context_tree.text_scores(held).collect(), key=str)
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 1 + sum(len((t or "").encode()) for _, t, _ in ROWS) // 3)
    for one, other in zip(whole, sorted(context_tree.text_scores(held).collect(), key=str), strict=True):
        assert one.doc_id == other.doc_id and list(one[1:]) == pytest.approx(list(other[1:]), rel=1e-6)


def test_contexts_of_a_chunk_are_packed(monkeypatch):
    words = ["".join(w) for w in np.random.default_rng(3).choice(list("abcdefgh"), (400, 5))]  # made up for the test
    texts = [" ".join(words[i : i + 40]) for i in range(0, 400, 20)] + [""]
    held = [i % 3 == 0 for i in range(len(texts))]
    wanted = Counter()
    for text, out in zip(texts, held, strict=True):
        stream = b" " * 6 + "".join(w + " " for w in [*text.split(), "\n"]).encode()
        for i in range(len(stream) - 6):
            wanted[int.from_bytes(stream[i : i + 7])] += not out
    table = context_tree.pa.table({"chunk": [0] * len(texts), "text": texts, "held_out": held})
    for size in (context_tree.PIECE_BYTES, 500):
        monkeypatch.setattr(context_tree, "PIECE_BYTES", size)
        found = context_tree.counter(6, 3)(table)
        keys, n = (np.concatenate(context_tree.unpacked(found[x], np.int64)).tolist() for x in ("keys", "counts"))
        assert found.num_rows == 3 and dict(zip(keys, n, strict=True)) == wanted
        assert sum(len(x) for name in ("keys", "counts") for x in found[name].to_pylist()) < 6 * len(keys)  # of 16 bytes


def texts_of_pages(spark, html):
    pages = spark.createDataFrame([(i, None if i % 2 else "", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    return [r.text for r in sorted(main_text.main_texts(pages).collect())]


def test_words_start_in_the_bytes_before_them():
    words, codes, limits = context_tree.tokens(context_tree.pa.array(["a b c longer x", "", "é z"]))
    framed, place = context_tree.placed_words(words, codes, limits, context_tree.DEPTH)
    wanted = ["      a ", "    a b ", "  a b c ", "a b c longer ", "onger x ", "ger x \n ", "      \n ", "      é ", "   é z ", " é z \n "]
    wanted = [x.encode() for x in wanted]
    assert [framed[i].as_py()[-len(x):] for i, x in zip(place, wanted, strict=True)] == wanted
    assert all(framed[i].as_py()[6:] == words[c].as_py().encode() + b" " for i, c in zip(place, codes, strict=True))


def test_repeated_text_outside_articles_goes(spark):
    html = ["<div>Same old line that every page of the host repeats</div><p>Own words</p>", "<div>Same old line that every page of the host repeats</div>"]
    html.append("<nav>Menu</nav><article><h1>A &amp; B</h1><p>x  y</p><form>no</form></article><footer>f</footer>")
    assert texts_of_pages(spark, html) == ["Own words", "", "A & B\n\nx y"]


def test_pages_without_text_outside_articles_are_not_shuffled(spark, monkeypatch):
    worked_on, plain = spark.sparkContext.accumulator(0), main_text.own_text

    def own_text(pages, shared):
        worked_on.add(len(pages))
        return plain(pages, shared)

    monkeypatch.setattr(main_text, "own_text", own_text)
    html = ["<article><p>A</p><p>B</p></article>", "<nav>x</nav>", "<p>C</p><article>D</article>"]
    assert texts_of_pages(spark, html) == ["A\n\nB", "", "C\n\nD"]
    assert worked_on.value == 1


def test_names_of_wrappers_hide_no_text(spark):
    html = [
        '<div class="wrap has-sidebar no-menu"><article><h2 id="related-work">A</h2><p class="share-price">B</p></article></div>',
        '<p class="ad">Buy<article>C</article><div class="sidebar-left">x</div><div class="site-footer wide">y</div>',
        '<div class="col ad">x</div><p>D<p>E<div>F</div>',
    ]
    assert texts_of_pages(spark, html) == ["A\n\nB", "C", "D\n\nE\n\nF"]


def test_own_text_beside_an_article_stays(spark):
    frame = "<div>One line that all pages of this host have in common</div>"
    html = [f"<h1>Headline {i}</h1>{frame}<article><p>Story {i}</p></article>" for i in range(3)]
    assert texts_of_pages(spark, html) == [f"Headline {i}\n\nStory {i}" for i in range(3)]


def test_repeats_are_found_on_hosts_of_any_size(spark):
    shared = "<div>A notice of eight words on two pages</div>"
    own = [f"Page {i} has words {i} of its own {i}" for i in range(1000)]
    html = [f"<p>{x}</p>{shared if i in (0, 999) else ''}" for i, x in enumerate(own)]
    assert texts_of_pages(spark, html) == own


def test_copies_of_a_page_keep_their_text(spark):
    text = "The same long text stands on two pages of this host"
    assert texts_of_pages(spark, [f"<p>{text}</p>", f"<div>{text}</div>", "<p>Other</p>"]) == [text, text, "Other"]


def test_remembered_words_give_the_same_ids(monkeypatch):
    definition = packing.tokenizer_definition()
    texts = [t or "" for _, t, _ in ROWS] + [" leading space", "a  b", "trailing ", "one two", "two one\nthree"] * 3
    whole = [packing.encoded([t], definition)[0].tolist() for t in texts]
    for remembered in (250_000, 3):
        monkeypatch.setattr(packing, "REMEMBERED", remembered)
        monkeypatch.setattr(packing, "PIECE", 40)
        assert [x.tolist() for x in packing.text_ids(packing.pa.array(texts), definition)] == whole


def test_cut_words_give_the_ids_of_whole_texts():
    parts = ["a", "é", "×", "The", "word", "'s", "'", "-", "_", ".", "23", "日", " ", "　", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\0", "😀"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(5000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    wanted = packing.tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in packing.text_ids(packing.pa.array(texts), definition)] == [x.ids for x in wanted]
