"""Exact search for the nearest vectors by inner product.

Queries and candidates are dealt into blocks.  Every pair of a query block and
a candidate block is a tile: one matrix product, of which each query keeps its
best few.  The short lists of all tiles are merged in rounds of ``FAN_IN``
until one list for each query is left.  Memory of a task is bounded by the
size of two blocks and their product, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 2048
FAN_IN = 64

TILE_SCHEMA = "query_id long, vec_id long, score long, part int"


def integer_vectors(vectors: DataFrame, scale: int = 1024, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component, computed in double precision.

    The columns in ``keep`` pass through.  Vectors that are NULL, empty, or hold a NULL or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    return rows.select(F.col("vec_id").cast("long"), *keep, whole.alias("vector"))


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of whole numbers held as doubles, exactly, as 64-bit integers.

    Products that could exceed what doubles hold exactly are computed with
    Python's integers and end at the largest 64-bit number.
    """
    most = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = np.dot(whole(queries), whole(candidates).T)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_tile(tile: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best candidates in the tile, ties to the smaller id, itself left out."""
    is_query = np.asarray(tile["is_query"])
    ids = np.asarray(tile["vec_id"])
    vectors = np.asarray(tile["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
    query_ids, order = ids[is_query], np.argsort(ids[~is_query], kind="stable")
    candidate_ids = ids[~is_query][order]
    part = tile["part"][0].as_py()
    if not len(query_ids) or not len(candidate_ids):
        rows = cols = scores = np.zeros(0, np.int64)
    else:
        candidates = vectors[~is_query][order]
        found = []
        for first in range(0, len(query_ids), 512):
            own = query_ids[first : first + 512]
            scores = inner_products(vectors[is_query][first : first + 512], candidates)
            allowed = own[:, None] != candidate_ids[None, :]
            ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
            if len(candidate_ids) > k:
                least = -np.partition(-np.maximum(ranked, -(2**63) + 1), k - 1, axis=1)[:, k - 1 : k]
                allowed &= ranked >= least
                surely = ranked > least
                ties = allowed & ~surely
                allowed &= surely | (np.cumsum(ties, axis=1) <= k - surely.sum(axis=1, keepdims=True))
            r, c = np.nonzero(allowed)
            found.append((r + first, c, scores[r, c]))
        rows, cols, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({
        "query_id": query_ids[rows], "vec_id": candidate_ids[cols], "score": scores.astype(np.int64),
        "part": pa.array(np.full(len(rows), part), pa.int32()),
    })


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` candidates with the highest inner product (all, if fewer).

    Both sides have vec_id and ``vector`` as from ``integer_vectors``.  A query
    is not its own candidate.  A query given twice is used once, as its smallest
    row; a candidate given twice is two candidates.  Equal scores rank by the smaller vec_id.  Vectors
    of different lengths are never compared.  Returns query_id, rank from 1,
    vec_id and score.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(side: DataFrame, blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return side.select("vec_id", "vector", F.size("vector").alias("length"), block.alias("block"))

    one = dealt(queries, query_blocks).select(
        "*", F.lit(True).alias("is_query"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )
    other = dealt(candidates, parts).select(
        "vec_id", "vector", "length", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
        F.lit(False).alias("is_query"), F.col("block").alias("part"),
    )
    tiles = one.unionByName(other).groupBy("length", "block", "part")
    lists = tiles.applyInArrow(lambda tile: best_of_tile(tile, k), TILE_SCHEMA)
    entry = F.struct((-F.col("score")).alias("order"), "vec_id", "score")
    while True:
        parts = -(-parts // FAN_IN)
        merged = lists.groupBy("query_id", (F.col("part") % parts).alias("part")).agg(
            F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("best")
        )
        if parts == 1:
            break
        lists = merged.select("query_id", "part", F.explode("best").alias("e")).select("query_id", "e.vec_id", "e.score", "part")
    ranked = merged.select("query_id", F.posexplode("best").alias("at", "e"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "e.vec_id", "e.score")
