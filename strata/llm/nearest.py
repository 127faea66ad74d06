"""Exact search for the vectors with the highest inner products, by one KD-tree per shard.

A tree splits its shard at medians and keeps the tight bounding box of
every node. The largest product that a query can have with anything in a
box is a bound; a node is left out for all queries whose bound falls under
the score of their k-th result so far. That score is propagated: a query
searches its own shard first and takes it along to all others.

Shards meet the queries in blocks of bounded size, one of each in a task.
How often a vector is sent grows with the number of blocks on the other
side, not with the number of vectors there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import read_table

#: Numbers in the vectors of a shard and of a block of queries, and rows in a leaf.
SHARD_SIZE, BLOCK_SIZE, LEAF_ROWS = 1 << 20, 1 << 19, 128


class Tree:
    """A KD-tree; node i has the children 2i+1 and 2i+2, and its rows are a stretch of ``order``."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.arange(len(vectors))
        self.spans: dict[int, tuple[int, int]] = {}
        self.boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.split(0, 0, len(vectors))

    def split(self, node: int, start: int, stop: int) -> None:
        rows = self.order[start:stop]
        low, high = self.vectors[rows].min(axis=0), self.vectors[rows].max(axis=0)
        self.spans[node], self.boxes[node] = (start, stop), (low, high)
        if stop - start > LEAF_ROWS:
            middle = (stop - start) // 2
            values = self.vectors[rows, np.argmax(high - low)]
            self.order[start:stop] = rows[np.argpartition(values, middle)]
            self.split(2 * node + 1, start, start + middle)
            self.split(2 * node + 2, start + middle, stop)

    def best(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``k`` rows with the highest scores, and these, among rows that score at least its floor.

        Of equal scores the first row counts. ``own`` is a row to leave out,
        or -1. Where there are fewer rows, the row after the last one stands.
        """
        scores, rows = np.repeat(floors[:, None], k, axis=1), np.full((len(queries), k), len(self.vectors))
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asked = waiting.pop()
            low, high = self.boxes[node]
            # a positive part meets the upper side of the box, a negative one the lower
            asked = asked[positive[asked] @ high + negative[asked] @ low >= scores[asked, -1]]
            if not len(asked):
                continue
            if 2 * node + 1 in self.spans:
                waiting += [(2 * node + 1, asked), (2 * node + 2, asked)]
                continue
            found = np.sort(self.order[slice(*self.spans[node])])
            products = queries[asked] @ self.vectors[found].T
            last_score, last_row = scores[asked, -1:], rows[asked, -1:]
            better = (products > last_score) | (products == last_score) & (found < last_row)
            better &= found != own[asked, None]
            hit = better.any(axis=1)
            asked, products = asked[hit], np.where(better[hit], products[hit], -np.inf)
            places = np.where(better[hit], found, len(self.vectors))
            products, places = np.hstack([scores[asked], products]), np.hstack([rows[asked], places])
            first = np.lexsort((places, -products))[:, :k]
            scores[asked], rows[asked] = np.take_along_axis(products, first, 1), np.take_along_axis(places, first, 1)
        return rows, scores


def matrix(table: pa.Table, width: int) -> np.ndarray:
    """The column ``vector`` as rows of equal width; shorter vectors end in zeros."""
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    result = np.zeros((len(vectors), width))
    result[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return result


def highest_products(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``, the ``k`` other rows with the highest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Ties
    go to the smaller id. Rows with a null in either column take no part,
    and repeated ids are rows of their own. Products stay exact up to 2**53.
    """
    known = vectors.where("vec_id is not null and vector is not null")
    rows = stored(known.select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.monotonically_increasing_id().alias("row")))
    is_query = F.col("vec_id") % every == 0
    count, asking, width = rows.agg(F.count("*"), F.count_if(is_query), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards, blocks = max(-(-count * width // SHARD_SIZE), 1), max(-(-asking * width // BLOCK_SIZE), 1)

    def in_order(table: pa.Table) -> pa.Table:
        return table.sort_by([("vec_id", "ascending"), ("row", "ascending")])

    def with_floors(table: pa.Table) -> pa.Table:
        """The queries of a shard with the score that their k-th result has at least."""
        table = in_order(table)
        tree, own = Tree(matrix(table, width)), np.flatnonzero(table["vec_id"].to_numpy() % every == 0)
        _, scores = tree.best(tree.vectors[own], own, np.full(len(own), -np.inf), k)
        asked = table.take(pa.array(own))
        return pa.table([asked["row"], asked["vec_id"], asked["vector"], scores[:, -1]], ["query", "query_id", "vector", "floor"])

    def answers(shard: pa.Table, block: pa.Table) -> pa.Table:
        """The best rows of a shard for a block of queries."""
        names = ["query", "query_id", "vec_id", "score"]
        if not len(shard) or not len(block):
            return pa.table([pa.array([], pa.int64())] * 4, names)
        shard = in_order(shard)
        ids, asked, asked_ids = shard["vec_id"].to_numpy(), block["query"].to_numpy(), block["query_id"].to_numpy()
        places = {x: i for i, x in enumerate(shard["row"].to_pylist())}
        own = np.array([places.get(x, -1) for x in asked.tolist()])
        found, scores = Tree(matrix(shard, width)).best(matrix(block, width), own, block["floor"].to_numpy(), k)
        at, rank = np.nonzero(found < len(ids))
        return pa.table([asked[at], asked_ids[at], ids[found[at, rank]], scores[at, rank].astype(np.int64)], names)

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    queries = stored(dealt.groupBy("shard").applyInArrow(with_floors, "query long, query_id long, vector array<long>, floor double"))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))
    everything = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    everywhere = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    pairs = everything.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block"))
    found = pairs.applyInArrow(answers, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in steps of 1/64."""
    table = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return highest_products(table.where(finite).select("vec_id", steps.alias("vector")), 20, 20)
