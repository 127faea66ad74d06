"""Near-duplicate documents by HyperMinHash, with every link confirmed on the full shingle sets.

A document's shingles fall into 256 buckets, and a bucket keeps its least
hash as a register of 16 bits: the number of leading zeros and the ten bits
after them. Documents that agree in a band of eight registers are
candidates. The registers estimate their similarity, corrected for chance
collisions, and those near the threshold or above are compared in full.

Documents with equal sets count as one from the start. Within a band, the
documents are first compared with a few common partners, which joins a
group of copies without comparing all its pairs. What is still apart then
is compared pair by pair inside a join, which gives out only pairs that an
odd sketch lets pass. Such a sketch has a bit for the parity of each of
1024 parts of a set, so two sets differ in at least as many shingles as
their sketches in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.shingles import U64, shingle_sets
from strata.llm.storage import stored
from strata.session import read_table

BUCKETS, BAND, MANTISSA = 256, 8, 10
#: Bits of an odd sketch.
PARITIES = 1024
#: Expected equal registers of two large disjoint sets of one size, as a share of 2 ** (-MANTISSA) of the registers.
CHANCE = 0.169919487
#: Standard errors below the threshold at which an estimate still leads to a full comparison.
MARGIN = 5
#: Pairs left per document, counted in every band they share, at which all of them are compared.
FEW = 8


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set of hashes; an empty bucket has the highest value."""
    least = np.full(BUCKETS, np.iinfo(U64).max, U64)
    bucket = (shingles >> U64(56)).astype(np.intp)
    np.minimum.at(least, bucket, shingles & U64((1 << 56) - 1))
    filled = least < U64(1 << 56)
    bits = np.frexp(least.astype(np.float64))[1]  # position of the highest bit
    zeros = 56 - bits
    mantissa = (least << U64(8) << zeros.clip(0, 55).astype(U64) << U64(1)) >> U64(64 - MANTISSA)
    return np.where(filled, (zeros.clip(0, 62).astype(np.uint16) << MANTISSA) | mantissa.astype(np.uint16), 0xFFFF).astype(np.uint16)


def parities(shingles: np.ndarray) -> np.ndarray:
    """The odd sketch of a set of hashes, as 64-bit numbers."""
    sizes = np.bincount((shingles % U64(PARITIES)).astype(np.intp), minlength=PARITIES)
    return np.packbits((sizes & 1).astype(np.uint8)).view(np.int64)


SIGNED = "doc_id bigint, text_hash bigint, n_shingles bigint, node binary, registers binary, bits array<bigint>, odd array<bigint>"


def signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signed, bits, odd = [], [], [], [], []
            for found in shingle_sets(batch[2], words):
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                values = registers(found)
                signed.append(values.tobytes() if len(found) else None)
                bits.append(np.packbits(values & 1).view(np.int64).tolist())
                odd.append(parities(found).tolist())
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(signed, pa.binary())]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in (bits, odd)]
            names = ["doc_id", "text_hash", "n_shingles", "node", "registers", "bits", "odd"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names)

    return sign


def node_sets(words: int):
    """The shingle set of each text that belongs to the node asked for."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, found in zip(batch[0].to_pylist(), shingle_sets(batch[1], words), strict=True):
                data = found.tobytes()
                if xxhash.xxh3_128_digest(data) == node:
                    rows.append((node, data))
            columns = list(zip(*rows, strict=True)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in columns], ["node", "shingles"])

    return collect


def probable(threshold: float):
    """Keeps the pairs whose registers don't rule out a similarity of ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in batch.columns[2:4])
            sizes = [x.to_numpy().astype(float) for x in batch.columns[4:6]]
            used = ((left != 0xFFFF) | (right != 0xFFFF)).sum(axis=1)
            equal = ((left == right) & (left != 0xFFFF)).sum(axis=1)
            by_chance = CHANCE * 2.0**-MANTISSA * used * 4 * sizes[0] * sizes[1] / (sizes[0] + sizes[1]) ** 2
            estimate = (equal - by_chance) / used
            near = estimate >= threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / used)
            possible = np.minimum(*sizes) >= threshold * np.maximum(*sizes) * 0.999
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(near & possible))

    return keep


def confirmed(percent: int):
    """Keeps the pairs whose sets share at least ``percent`` of their union."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch[2].to_pylist(), batch[3].to_pylist(), strict=True):
                x, y = np.frombuffer(left, U64), np.frombuffer(right, U64)
                at = np.searchsorted(x, y)
                shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def both_sides(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with the given columns of both nodes, left and right in turn."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs.select("a", "b", *[f"{c}_{side}" for c in columns for side in "ab"])


def differing(left: list[Column], right: list[Column]) -> Column:
    """The number of bits in which two sketches differ."""
    return sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(left, right, strict=True))


def alike(different: Column, sizes: tuple[Column, Column], percent: int) -> Column:
    """Whether two documents can be similar enough by their sizes and by one bit of every register.

    A register that differs has another last bit half of the time. Joins
    evaluate this before they give out a pair.
    """
    share = (1 - percent / 100) / 2
    most = BUCKETS * share + MARGIN * (BUCKETS * share * (1 - share)) ** 0.5
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (different <= most)


def close(different: Column, sizes: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets can share ``percent`` of their union by their odd sketches; never wrong for those that do."""
    return (100 + percent) * different <= (100 - percent) * (sizes[0] + sizes[1])


def bands() -> Column:
    """A key for each band that has a filled register."""
    size = BAND * 2
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)),
        lambda i: F.struct(i.alias("i"), F.substring("registers", i * size + 1, F.lit(size)).alias("part")),
    )
    filled = F.filter(parts, lambda x: x["part"] != F.lit(b"\xff" * size))
    return F.transform(filled, lambda x: F.xxhash64(x["i"], x["part"]))


def linked_nodes(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of the nodes that have a near duplicate."""
    every = nodes.select("node", F.struct("bits", "n_shingles").alias("sketch"), F.explode(bands()).alias("key"))
    shared = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    found = stored(every.join(shared, "key"))
    # copies of one text share most bands with the text itself, which makes it their best common partner
    popular = found.groupBy("node").agg(F.sum("n").alias("popularity"))
    members = stored(found.drop("n").join(popular, "node"))
    wanted = stored(nodes.join(members.select("node").distinct(), "node", "left_semi").select("doc_id", "text_hash", "node"))
    same_row = docs["text_hash"].eqNullSafe(wanted["text_hash"]) & docs["doc_id"].eqNullSafe(wanted["doc_id"])
    texts = docs.join(wanted, same_row).select("node", "text")
    # rows that repeat a document give their set more than once
    sets = stored(texts.mapInArrow(node_sets(words), "node binary, shingles binary").dropDuplicates(["node"]))
    count = wanted.count()

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        near = both_sides(pairs, nodes, ["registers", "n_shingles"])
        near = near.mapInArrow(probable(percent / 100), "a binary, b binary")
        return both_sides(near, sets, ["shingles"]).mapInArrow(confirmed(percent), "a binary, b binary")

    edges, turn, before = None, 0, float("inf")
    labelled = members.withColumn("root", F.col("node"))
    while True:
        per_root = labelled.groupBy("key", "root").agg(F.count("*").cast("double").alias("n"))
        apart = per_root.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.count("*").alias("roots"))
        left = apart.where("roots > 1").agg(F.sum((F.col("n") * F.col("n") - F.col("squares")) / 2)).first()[0]
        if not left:
            break
        # common partners have done their work when a turn leaves over half of the pairs
        few = turn > 0 and (left <= FEW * count or left > before / 2)
        before = left
        open_keys = apart.where("roots > 1").select("key")
        remaining = labelled.join(open_keys, "key", "left_semi")
        if few:
            # the join reads single numbers many times faster than elements of arrays
            bits, odd = ({f"{x}{i}": F.col(x)[i] for i in range(n // 64)} for x, n in (("bits", BUCKETS), ("odd", PARITIES)))
            sketches = nodes.select("node", "n_shingles", *[x.alias(name) for name, x in (bits | odd).items()])
            remaining = stored(remaining.select("key", "node", "root").join(sketches, "node"))
            other = remaining.select(*[F.col(x).alias(f"other_{x}") for x in remaining.columns])
            sizes = F.col("n_shingles"), F.col("other_n_shingles")
            odd_bits, last_bits = (differing([F.col(x) for x in names], [F.col(f"other_{x}") for x in names]) for names in (odd, bits))
            possible = close(odd_bits, sizes, percent) & alike(last_bits, sizes, percent)
            pairs = remaining.join(other, (F.col("key") == F.col("other_key")) & (F.col("root") < F.col("other_root")) & possible)
            pairs = pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        else:
            place = F.xxhash64("node", F.lit(turn)) if turn else F.struct("popularity", "node")
            partner = F.max_by(F.struct("node", "root", "sketch"), place).alias("partner")
            partners = remaining.groupBy("key").agg(partner)
            bits = ([F.col(f"{x}.bits")[i] for i in range(BUCKETS // 64)] for x in ("sketch", "partner.sketch"))
            sizes = F.col("sketch.n_shingles"), F.col("partner.sketch.n_shingles")
            beside = remaining.join(partners, "key").where("root <> partner.root")
            pairs = beside.where(alike(differing(*bits), sizes, percent)).select(F.col("node").alias("a"), F.col("partner.node").alias("b"))
        found = links(pairs)
        edges = stored(found if edges is None else edges.union(found))
        roots = components(edges)
        if few:
            return roots
        known = members.join(roots, "node", "left")
        labelled = stored(known.select("key", "node", "sketch", "popularity", F.coalesce("root", "node").alias("root")))
        turn += 1
    return components(edges) if edges is not None else nodes.limit(0).select("node", F.col("node").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when they share at least ``percent`` of the union
    of their shingles. ``component`` is equal for documents that links
    connect and null for texts without words, which are linked with
    nothing; null texts are such texts. ``component_id`` is the component's
    least ``doc_id``, and that document is ``kept``. ``text_hash`` is the
    text's ``xxhash64`` and tells rows with one id apart. Rows with a null
    id take part.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    signed = stored(docs.mapInArrow(signatures(words), SIGNED))
    nodes = signed.where("n_shingles > 0").dropDuplicates(["node"])
    roots = linked_nodes(docs, nodes, words, percent)
    ids = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    placed = stored(ids.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("component")))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = signed.join(placed.join(named, "component").drop("least"), "node", "left")
    least = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        least.alias("component_id"),
        F.col("doc_id").eqNullSafe(least).alias("kept"),
        "component",
        "text_hash",
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component: the one with the least id.

    Texts without words all stay, but for repeated rows.
    """
    found = near_duplicates(docs, words, percent)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    linked = found.where("component is not null").groupBy("component").agg(F.min(place).alias("row"))
    chosen = linked.select("row").union(found.where("component is null").select(place.alias("row"))).distinct()
    chosen = chosen.select(
        F.coalesce("row.doc_id", F.lit(0)).alias("__id"), F.col("row.no_id").alias("__no_id"), F.col("row.text_hash").alias("__hash")
    )
    keyed = docs.withColumns(
        {
            "__id": F.coalesce("doc_id", F.lit(0)),
            "__no_id": F.col("doc_id").isNull(),
            "__hash": F.xxhash64(F.coalesce("text", F.lit(""))),
        }
    )
    keys = ["__id", "__no_id", "__hash"]
    return keyed.join(chosen, keys).dropDuplicates(keys).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the component of those that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
