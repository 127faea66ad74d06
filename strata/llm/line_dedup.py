"""Removing lines that many documents share, all but the first copy.

Every line is brought to a key, keys are hashed, and the documents of each
hash are counted. A document then loses the lines whose hash too many
documents hold, and what remains of it is put together by position.

Only hashes, ids and positions are shuffled until the very end, where the
positions to drop meet their texts. Documents are counted per hash after a
partial aggregation, so a line that a third of all documents hold is no
hot group there; the join that hands the verdict back to the lines has one
row per hash on one side, and adaptive execution splits its other side.

Defined results: a null text counts as one empty line and stays null. Rows
with equal id and text are one document. Where ids repeat with other
texts, all rows with the smallest id keep the line. Null ids come last. An
empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import configure, read_table

WHITE_SPACE = "\t\n\x0b\x0c\r "
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str) -> Column:
    """The lines of a text column; a null text has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: neither white space at their ends nor the case of A-Z counts."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, SMALL)


def hashed(*values: Column) -> Column:
    """128 bits of hash, so that even trillions of values have their own."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def repeated_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """``document`` (a hash of id and text) and ``positions``: which of its lines go, counted from 0, in order.

    Lines go whose key has at least ``min_length`` characters and occurs in
    at least ``min_documents`` documents, except in the smallest of these
    ids. Documents that keep all of their lines have no row.
    """
    # The hash of a document is worked out before its lines are taken apart, once and not for every line.
    split = docs.select(F.col(doc_id).alias("id"), hashed(F.col(doc_id), F.col(text)).alias("document"), lines_of(text).alias("lines"))
    lines = split.select("id", "document", F.posexplode("lines").alias("position", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length)
    keyed = keyed.select("id", "document", "position", hashed(F.col("key")).alias("hash"))
    shared = (
        keyed.groupBy("hash")
        .agg(F.count_distinct("document").alias("documents"), F.min("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "keeper")
    )
    dropped = keyed.join(shared, "hash").where(~F.col("id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("document").agg(F.sort_array(F.collect_set("position")).alias("positions"))


def with_kept_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, its number of lines, how many of them go, and the text of the others."""
    found = repeated_lines(docs, text, doc_id, min_length, min_documents)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), hashed(F.col(doc_id), F.col(text)).alias("document"))
    placed = rows.join(found, "document", "left").select(
        "row", F.coalesce("positions", F.array().cast("array<int>")).alias("positions"), lines_of(f"row.{text}").alias("lines")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("positions"))
    joined = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return placed.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("positions").cast("long").alias("n_dropped"),
        F.when(F.size("positions") == 0, F.col(f"row.{text}")).otherwise(joined).alias("kept"),
    )


def without_repeated_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the lines that other documents hold taken out of its text; all other columns stay as they are."""
    kept = with_kept_lines(docs, text, **options)
    return kept.select(*[F.col("kept").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 of the text that stays."""
    configure(spark)
    kept = with_kept_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("kept", F.lit("")), 256)
    return kept.select("row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, i, lines[i] AS line,
         translate(trim(lines[i], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT *, UNNEST(range(1, len(lines) + 1)) AS i
        FROM (SELECT doc_id, string_split(COALESCE(text, ''), chr(10)) AS lines FROM documents))),
s AS (SELECT key, MIN(doc_id) AS keeper FROM l WHERE length(key) >= 10 GROUP BY key HAVING COUNT(DISTINCT doc_id) >= 2),
k AS (SELECT l.*, COALESCE(s.keeper <> l.doc_id, FALSE) AS dropped FROM l LEFT JOIN s USING (key))
SELECT doc_id, COUNT(*) AS n_lines, COUNT(*) FILTER (dropped) AS n_dropped,
       sha256(COALESCE(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM k GROUP BY doc_id
"""
