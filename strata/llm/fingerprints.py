"""Merkle fingerprints of documents: equal roots mean equal texts, unequal branches show where texts differ.

The leaves are short stretches of a sentence, the branches are paragraphs
(lines) and sections (runs of paragraphs). Leaves start anew with every
sentence and the end of a section is read off its last paragraph, so an
edit changes the leaves near it and leaves the rest of the tree alone.

A fingerprint is text: the root, then ``|`` and a section each, whose
paragraphs are joined by commas and made of six characters per leaf.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

LEAF = re.compile(r"[^.!?]{1,24}[.!?]*|[.!?]+")
LEAF_CHARACTERS = 6


def fingerprint(text: str) -> str:
    """The fingerprint of a text; an empty text has a root and no branches."""
    root, sections, section, digests = xxhash.xxh3_128(), [], [], b""
    lines = text.splitlines(keepends=True)
    for i, line in enumerate(lines):
        leaves = [xxhash.xxh3_64_digest(x) for x in LEAF.findall(line)]
        digests += xxhash.xxh3_64_digest(b"".join(leaves))
        section.append("".join([x.hex()[:LEAF_CHARACTERS] for x in leaves]))
        if digests[-1] % 4 == 0 or i == len(lines) - 1:
            root.update(xxhash.xxh3_64_digest(digests))
            sections.append(",".join(section))
            section, digests = [], b""
    return "|".join([root.hexdigest(), *sections])


def likeness(a: str, b: str) -> float:
    """The share of leaves (0 to 1) that two fingerprints have in common, going down only where branches differ."""
    if a.partition("|")[0] == b.partition("|")[0]:
        return 1.0
    left, right = Counter(a.split("|")[1:]), Counter(b.split("|")[1:])
    leaves = lambda branches: sum(len(x.replace(",", "")) * n for x, n in branches.items()) // LEAF_CHARACTERS
    total, shared = leaves(left) + leaves(right), 0
    for split in (lambda x: x.split(","), lambda x: [x[i : i + LEAF_CHARACTERS] for i in range(0, len(x), LEAF_CHARACTERS)], None):
        same = left & right
        shared += leaves(same)
        left, right = left - same, right - same
        if split:
            left, right = (Counter(y for x in side.elements() for y in split(x)) for side in (left, right))
    return 2 * shared / total if total else 0.0


def differing_sections(a: str, b: str) -> list[int]:
    """The numbers, from 0, of the sections of ``a`` that ``b`` lacks: where an edit lies."""
    known = set(b.split("|")[1:])
    return [i for i, x in enumerate(a.split("|")[1:]) if x not in known]


def with_next_row(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``text``, dealt so that a partition holds a range of ids, largest first, and what follows it.

    The last row of a partition, marked ``beyond``, is a copy of the first
    row of the next range (after the last range, of the first). Rows with
    equal ids are ordered by their text's hash; null ids come last.
    """
    limits = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)), reverse=True)
    above = F.filter(F.array(*map(F.lit, limits)) if limits else F.array().cast("array<double>"), lambda x: F.col("doc_id") < x)
    part = F.when(F.col("doc_id").isNull(), len(limits)).otherwise(F.size(above))
    firsts = docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("first")).sort("part").collect()  # a row per part
    before = {row["first"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    starts = docs.sparkSession.createDataFrame(list(before.items()), "first bigint, before int")
    docs = docs.join(F.broadcast(starts), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("beyond")), F.struct(F.col("before").alias("part"), F.lit(True).alias("beyond")))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places).alias("place"))
    return (
        dealt.where("place.part is not null")
        .select("doc_id", "text", "place.beyond", F.col("place.part").alias("part"))
        .repartitionById(len(limits) + 1, F.col("part"))
        .sortWithinPartitions("beyond", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
        .select("doc_id", "text", "beyond")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document: itself against its edited text and against the document after it."""
    last = None
    for batch in batches:
        out = []
        for doc_id, text, beyond in zip(*(batch[i].to_pylist() for i in range(3)), strict=True):
            print_ = fingerprint(text)
            if last:
                changed = edited(last[1], text)
                changed_print = fingerprint(changed)
                out.append(
                    (last[0], len(last[1]), sha256(changed.encode()).hexdigest(), last[2], changed_print)
                    + (likeness(last[2], changed_print), likeness(last[2], print_))
                )
            last = None if beyond else (doc_id, text, print_)
        names = [x.split()[0] for x in COMPARED.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and how alike they are.

    A document's edited version ends in the beginning of the next document.
    Texts pass from task to task once; null texts are empty.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_next_row(docs, parts).mapInArrow(compare_neighbours, COMPARED)
