"""Exact nearest neighbours by int8 matrix tiles with error bounds.

Queries and candidates are dealt into blocks, and every pair of blocks is one tile of
work. A tile multiplies vectors rounded to int8; the lengths of what rounding cut off
bound each product's error. Only pairs that could still be among a query's best are
recomputed from the original vectors, and heaps keep each query's best so far.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally.sources.tables import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
STRIP = 1024


class Rounded:
    """Vectors rounded to int8 steps of their own scale, with the length of the remainders."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        steps = np.rint(vectors / self.scale[:, None])
        self.steps = steps.astype(np.int8)
        self.length = np.linalg.norm(steps, axis=1) * self.scale
        self.lost = np.linalg.norm(vectors - steps * self.scale[:, None], axis=1)

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products of all pairs and the most by which each can be off."""
        # Sums of int8 products are exact in single precision up to this many dimensions.
        exact = np.float32 if self.steps.shape[1] <= 2 ** 24 // 127 ** 2 else np.float64
        tile = (self.steps.astype(exact) @ other.steps.astype(exact).T).astype(np.float64)
        tile *= self.scale[:, None] * other.scale
        error = (np.outer(self.length + self.lost, other.lost) + np.outer(self.lost, other.length)
                 + 1e-12 * np.outer(self.length, other.length))
        return tile, error


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[list[tuple[float, int]]]:
    """For each query its k best candidates as (score, -id), its own id left out."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    rounded = Rounded(queries)
    for start in range(0, len(ids), STRIP):
        part, names = vectors[start:start + STRIP], ids[start:start + STRIP]
        tile, error = rounded.products(Rounded(part))
        own = query_ids[:, None] == names
        surely = np.where(own, -np.inf, tile - error)
        least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
        if len(names) >= k:
            least = np.maximum(least, np.partition(surely, -k, axis=1)[:, -k])
        row, column = np.nonzero((tile + error >= least[:, None]) & ~own)
        for first in range(0, len(row), 1 << 16):
            r, c = row[first:first + (1 << 16)], column[first:first + (1 << 16)]
            scores = np.einsum("ij,ij->i", queries[r], part[c])
            for i, score, name in zip(r.tolist(), scores.tolist(), names[c].tolist()):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (score, -name))
                else:
                    heapq.heappushpop(heaps[i], (score, -name))
    return heaps


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part, each id once.

    Null ids, null or zero vectors and vectors with null or non-finite components are left
    out. Of rows that repeat an id, the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .withColumn("width", F.size("embedding")))


def nearest(vectors: DataFrame, is_query: str, k: int = 20, query_block: int = QUERY_BLOCK,
            candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The k candidates with the largest inner product for every query.

    ``is_query`` is an SQL condition on vec_id; candidates are all rows but the query's own.
    Returns query_id, rank (from 1; ties go to the smaller vec_id), vec_id and score in double
    precision. Vectors are compared with those of their own width only. A query without
    candidates has no rows.
    """
    vectors = usable(vectors)
    counts = vectors.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    candidate_blocks = -(-max(counts[0], 1) // candidate_block)
    query_blocks = -(-max(counts[1], 1) // query_block)
    deal = lambda n, other: vectors.withColumn("own", F.expr(f"cast(pmod(xxhash64(vec_id), {n}) as int)")).withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
    queries = deal(query_blocks, candidate_blocks).where(is_query).withColumnsRenamed({"own": "q", "met": "c"})
    candidates = deal(candidate_blocks, query_blocks).withColumnsRenamed({"own": "c", "met": "q"})
    result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return result.empty_table()
        (query_ids, a), (ids, b) = ((t.column("vec_id").to_numpy(), np.concatenate(
            [x.flatten().to_numpy() for x in t.column("embedding").chunks]).reshape(t.num_rows, -1))
            for t in (left, right))
        heaps = best_in_tile(query_ids, a, ids, b, k)
        return pa.table([np.repeat(query_ids, [len(h) for h in heaps]),
                         pa.array([-name for h in heaps for _, name in h], pa.int64()),
                         pa.array([score for h in heaps for score, _ in h], pa.float64())], schema=result)

    found = (queries.groupBy("width", "q", "c").cogroup(candidates.groupBy("width", "q", "c"))
             .applyInArrow(tile, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all vectors."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
