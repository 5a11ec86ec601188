"""Exact top-k search by integer inner product with block-at-a-time pruning.

Vectors are cut into blocks of neighbouring ids.  A block's largest and
smallest value in each dimension bound every score in it.  Each query visits
its blocks from the highest bound down, scores a whole block at once, and
stops when the next bound is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 512

#: Vectors and queries that one task holds.
SHARD_ROWS = 8192
QUERY_ROWS = 4096

def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components, sorted by id; exact repeats of a row count once."""
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    rows = np.unique(np.column_stack([ids, vectors]), axis=0)
    return rows[:, 0], rows[:, 1:]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, cut to 64 bits."""
    wide_a, wide_b = a.astype(np.float64), b.astype(np.float64)
    if np.abs(wide_a).max() * np.abs(wide_b).max() * a.shape[1] < 1 << 53:  # doubles are exact
        return (wide_a @ wide_b.T).astype(np.int64)
    most = np.iinfo(np.int64).max
    return np.clip(a.astype(object) @ b.astype(object).T, -most, most).astype(np.int64)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors for each query, and how many it has."""
    best, names = np.zeros((2, len(queries), k), dtype=np.int64)
    full = np.zeros(len(queries), dtype=np.int64)
    cuts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = (f.reduceat(vectors, cuts, axis=0).astype(np.float64) for f in (np.maximum, np.minimum))
    wide = queries.astype(np.float64)
    bounds = np.maximum(wide, 0) @ high.T + np.minimum(wide, 0) @ low.T
    bounds += np.abs(wide) @ np.maximum(np.abs(high), np.abs(low)).T * 1e-12  # rounding of very large values
    order = np.argsort(-bounds, axis=1, kind="stable")
    for place in range(len(cuts)):
        block = order[:, place]
        open_ = (full < k) | (bounds[np.arange(len(queries)), block] >= best[:, -1])
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            rows = np.flatnonzero(open_ & (block == b))
            part = slice(cuts[b], cuts[b] + BLOCK_ROWS)
            scores = _products(queries[rows], vectors[part])
            own = ids[part][None, :] == query_ids[rows, None]
            useful = ~own & ((scores >= best[rows, -1:]) | (full[rows, None] < k))
            for i in np.flatnonzero(useful.any(1)):
                row, new = rows[i], np.flatnonzero(useful[i])
                s = np.concatenate([best[row, : full[row]], scores[i, new]])
                n = np.concatenate([names[row, : full[row]], ids[part][new]])
                top = np.lexsort((n, -s))[:k]
                full[row] = len(top)
                best[row, : len(top)], names[row, : len(top)] = s[top], n[top]
    return names, best, full


def nearest(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query vector the ``k`` others with the highest inner product.

    Components become floor(scale * x).  ``is_query`` is a condition that
    marks the queries among the rows of ``vectors`` (vec_id, embedding).
    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors are compared only with others of their length.  Ties go to
    the smaller vec_id, exact repeats of a row count once, and scores beyond
    64 bits are cut to them.  Returns query_id, rank, vec_id and score.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where("vec_id IS NOT NULL").where(sound & (F.size("embedding") > 0)).select("vec_id", whole.alias("vector"), F.size("embedding").alias("size"), F.expr(is_query).alias("is_query"))
    count = vectors.select(F.count("*"), F.count_if(F.expr(is_query))).first()
    shards, groups = (max(1, -(-n // most)) for n, most in zip(count, (SHARD_ROWS, QUERY_ROWS), strict=True))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    stored = rows.select("vec_id", "vector", "size", dealt(shards).alias("shard"), spread(groups).alias("query_group"))
    asked = rows.where("is_query").select("vec_id", "vector", "size", spread(shards).alias("shard"), dealt(groups).alias("query_group"))

    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        if not stored.num_rows or not asked.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        query_ids, queries = _matrix(asked)
        names, scores, full = search(*_matrix(stored), query_ids, queries, k)
        there = np.arange(k) < full[:, None]
        return pa.table({"query_id": np.repeat(query_ids, full), "vec_id": names[there], "score": scores[there]})

    keys = ["size", "shard", "query_group"]
    found = stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
