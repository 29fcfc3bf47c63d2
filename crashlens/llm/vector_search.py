"""Exact search for the vectors with the highest inner products, by one k-d tree per shard.

Vectors are dealt over shards of bounded size.  In each shard median splits
build a tree whose nodes keep a tight bounding box.  A query first searches the
shard that it lies in.  Its kth score there goes with it to all other shards,
where only boxes that can reach it are opened, the most promising first.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.rows import KEY, saved, with_row_key

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 64

#: Most rows in a leaf of a tree.
LEAF = 256

#: Components in a shard (32 MB as doubles), and queries that search a shard at once.
SHARD_VALUES = 1 << 22
QUERY_BLOCK = 4096

#: Sums below this are exact in double precision, whatever their order.
EXACT = 2.0**52
LIMIT = np.iinfo(np.int64).max

FOUND = "row_file__ bigint, row_index__ bigint, query_id bigint, vec_id bigint, score bigint"


class BoxTree:
    """A k-d tree over the rows of a matrix of whole numbers."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.order = np.arange(len(rows))
        self.spans, self.children, boxes = [], [], []

        def grow(a: int, b: int) -> int:
            part = rows[self.order[a:b]]
            boxes.append((part.min(0), part.max(0)))
            self.spans.append((a, b))
            self.children.append(())
            node = len(self.spans) - 1
            if b - a > LEAF:
                middle = (b - a) // 2
                widest = np.argmax(boxes[node][1] - boxes[node][0]) if rows.shape[1] else None
                if widest is not None:
                    self.order[a:b] = self.order[a:b][np.argpartition(part[:, widest], middle)]
                self.children[node] = grow(a, a + middle), grow(a + middle, b)
            return node

        grow(0, len(rows))
        self.low, self.high = (np.array(side) for side in zip(*boxes))
        self.rows, self.ids = rows[self.order], ids[self.order]

    def search(self, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its k best rows that score ``least`` or more, without row ``own``."""
        width = min(queries.shape[1], self.rows.shape[1])
        queries, low, high, rows = queries[:, :width], self.low[:, :width], self.high[:, :width], self.rows[:, :width]
        most = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        exact = np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T < EXACT
        most[~exact] = np.inf
        own = np.append(np.argsort(self.order), -1)[own]
        found = []
        for query, bounds, is_exact, skipped, floor in zip(queries, most.tolist(), exact, own.tolist(), least.tolist()):
            ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
            queue = [(-bounds[0], 0)]
            while queue and -queue[0][0] >= floor:
                _, node = heappop(queue)
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heappush(queue, (-bounds[child], child))
                if self.children[node]:
                    continue
                a, b = self.spans[node]
                new = products(rows[a:b], query, is_exact[node])
                wanted = new >= floor
                if a <= skipped < b:
                    wanted[skipped - a] = False
                if wanted.any():
                    ids, scores = np.append(ids, self.ids[a:b][wanted]), np.append(scores, new[wanted])
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(scores) == k:
                        floor = int(scores[-1])
            found.append((ids, scores))
        return found


def products(rows: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """The inner product of every row with the query; beyond 64 bits it is the largest or smallest number that fits."""
    if exact:
        return (rows @ query).astype(np.int64)
    wanted = [int(x) for x in query]
    sums = (sum(int(x) * y for x, y in zip(row, wanted)) for row in rows)
    return np.array([max(-LIMIT, min(LIMIT, s)) for s in sums], np.int64)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Scaled vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return rows


def as_rows(queries: pa.Table, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """One row for each match of each query."""
    ids, scores = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found)) if found else ([], [])
    which = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
    named = queries.select([*KEY, "id__"]).take(pa.array(which, pa.int64()))
    return pa.table([*named.columns, pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], FOUND.replace(" bigint", "").split(", "))


def best_matches(table: DataFrame, is_query: Column, k: int, name: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for every row that ``is_query`` selects, as (query_id, rank, vec_id, score).

    Equal scores rank by id.  A query never finds its own row, but may find a
    copy of it.  Rows without an id take no part, nor do vectors that are null
    or hold null or non-finite components.  Missing components of a shorter
    vector count as zeros.  An empty table gives an empty result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < float("inf")))
    keyed = with_row_key(table).where(F.col(name).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = keyed.select(*KEY, F.col(name).cast("bigint").alias("id__"), F.col(vector).alias("vector__"), F.coalesce(is_query, F.lit(False)).alias("asks__"))
    values, n_queries = rows.agg(F.sum(F.size("vector__")), F.count_if("asks__")).first()
    shards = max(table.sparkSession.sparkContext.defaultParallelism, -(-(values or 0) // SHARD_VALUES))
    blocks = max(1, -(-n_queries // QUERY_BLOCK))
    rows = rows.withColumn("shard__", F.pmod(F.xxhash64(*KEY), F.lit(shards)).cast("int"))

    def search_own_shard(shard: pa.Table) -> pa.Table:
        points = matrix(shard["vector__"])
        own = np.flatnonzero(shard["asks__"].to_numpy())
        tree = BoxTree(points, shard["id__"].to_numpy())
        return as_rows(shard.take(own), tree.search(points[own], own, np.full(len(own), -LIMIT), k))

    def search_other_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return as_rows(queries, [])
        tree = BoxTree(matrix(shard["held__"]), shard["held_id__"].to_numpy())
        nobody = np.full(len(queries), -1)
        return as_rows(queries, tree.search(matrix(queries["vector__"]), nobody, queries["least__"].to_numpy(), k))

    near = saved(rows.groupBy("shard__").applyInArrow(search_own_shard, FOUND))
    kth = near.groupBy(*KEY).agg(F.when(F.count("*") >= k, F.min("score")).otherwise(-LIMIT).alias("least__"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("shard__"))
    queries = (
        rows.where("asks__")
        .join(kth, list(KEY), "left")
        .fillna(-LIMIT, ["least__"])
        .withColumn("block__", F.pmod(F.xxhash64(*KEY, F.lit(1)), F.lit(blocks)).cast("int"))
        .withColumn("shard__", F.explode(others))
    )
    held = rows.select("shard__", F.col("id__").alias("held_id__"), F.col("vector__").alias("held__"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block__"))
    by = ["shard__", "block__"]
    far = queries.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(search_other_shard, FOUND)
    ranked = Window.partitionBy(*KEY).orderBy(F.desc("score"), "vec_id")
    return (
        near.unionByName(far)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
