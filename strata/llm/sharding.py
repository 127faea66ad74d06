"""A reproducible shuffle whose shard and slot are computed, not looked up.

Rows are numbered over the whole table, the numbers go through a keyed
permutation of 0..n-1 (a Feistel network with cycle walking), and the
permuted number gives shard and slot by division. Nothing is sorted
globally, and the same rows and seed always give the same places.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ordering import with_running_total
from strata.llm.storage import stored
from strata.session import read_table

#: Parts in which rows are numbered. It belongs to the numbering, so it does not depend on the cluster.
NUMBERING_PARTS = 4096
ROUNDS = 6
#: Steps of cycle walking. The domain exceeds n by less than its square root, so one step is rare and 24 never happen.
WALK = 24


def permuted(number: Column, size: int, seed: int) -> Column:
    """Where a keyed permutation of 0..size-1 sends ``number``."""
    left = isqrt(max(size - 1, 0)) + 1
    right = max(-(-size // left), 1)

    def one_round(state: Column, k: Column) -> Column:
        add_left = F.pmod(F.xxhash64(state["r"], k, F.lit(seed)), F.lit(left))
        add_right = F.pmod(F.xxhash64(state["l"], k, F.lit(seed)), F.lit(right))
        return F.struct(
            F.when(k % 2 == 0, (state["l"] + add_left) % left).otherwise(state["l"]).alias("l"),
            F.when(k % 2 == 1, (state["r"] + add_right) % right).otherwise(state["r"]).alias("r"),
        )

    def network(x: Column) -> Column:
        halves = F.struct(((x - x % right) / right).cast("long").alias("l"), (x % right).alias("r"))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, one_round, lambda s: s["l"] * right + s["r"]
        )

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), network(number), lambda x, _: F.when(x < size, x).otherwise(network(x))
    )
    return F.when(walked < size, walked).otherwise(F.raise_error(F.lit("the permutation left its range")).cast("long"))


def assign_shards(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` plus ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in its shard).

    Shards differ by at most one row. ``order`` names the columns that
    identify a row; rows equal in all of them share a set of places between
    them. Nulls are values like any other. An empty table stays empty.
    """
    rows = stored(rows)
    size = rows.count()
    part = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS))
    numbered = with_running_total(rows, "__number", F.lit(1).cast("long"), [], part, order)
    placed = numbered.withColumn("__place", permuted(F.col("__number"), size, seed))
    return placed.select(
        *rows.columns,
        (F.col("__place") % shards).cast("int").alias("shard"),
        ((F.col("__place") - F.col("__place") % shards) / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, in a reproducible random order.

    A document's size is its text's UTF-8 bytes and eight more; a null text
    has none. Only ids, sizes and checksums are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(rows, ["doc_id", "text_crc32", "size"], 24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
