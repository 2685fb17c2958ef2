"""Exact search for the vectors with the largest inner products.

Vectors are cut into segments. From each segment's mean and deviation follows
an upper limit of the inner product, checked with a few coarse segments first
and finer ones after; exact products are computed only for pairs that may still
enter a query's best. Queries and candidates meet in a grid of blocks of bounded
size, and each block sends on at most k rows for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
SEGMENTS = (4, 16)
_EXACT = 2.0**53
_TOP = 2**63 - 1


def _outline(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a product of two outlines limits the vectors' product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    return np.column_stack([p.mean(axis=1) * s for p, s in zip(parts, scale)] + [p.std(axis=1) * s for p, s in zip(parts, scale)])


def best_in_block(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best rows of the block, as (query_id, vec_id, score); ties go to the smaller id."""
    exact = max(np.abs(queries).max(), 1) * max(np.abs(vectors).max(), 1) * queries.shape[1] < _EXACT
    found = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64 if exact else object),)
    least = np.full(len(queries), -np.inf)
    outlines = [(_outline(queries, s), _outline(vectors, s)) for s in SEGMENTS] if exact else []
    for at in range(0, len(ids), 1024):
        part = slice(at, at + 1024)
        q, c = np.nonzero(query_ids[:, None] != ids[None, part])
        for left, right in outlines:
            if at == 0:
                break
            if len(q) * 4 > len(queries) * 1024:
                limit = (left @ right[part].T)[q, c]
            else:
                limit = np.einsum("ij,ij->i", left[q], right[part][c])
            may = limit * (1 + 1e-9) + 1 >= least[q]
            q, c = q[may], c[may]
        if not exact:
            score = np.array([max(-_TOP, min(_TOP, sum(int(x) * int(y) for x, y in zip(queries[i], vectors[at + j])))) for i, j in zip(q, c)], object)
        elif len(q) * 8 > len(queries) * 1024:
            score = (queries @ vectors[part].T)[q, c].astype(np.int64)
        else:
            score = np.einsum("ij,ij->i", queries[q], vectors[part][c]).astype(np.int64)
        may = score >= least[q]
        q, c, score = (np.concatenate(pair) for pair in zip(found, (q[may], ids[part][c[may]], score[may])))
        order = np.lexsort((c, -score, q)) if exact else np.array(sorted(range(len(q)), key=lambda i: (q[i], -score[i], c[i])), int)
        q, c, score = q[order], c[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        full = rank == k - 1
        least[q[full]] = score[full].astype(float)
        found = (q[rank < k], c[rank < k], score[rank < k])
    return query_ids[found[0]], found[1], found[2]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both frames have vec_id and ``vector`` (array of long). A query never finds its own id. Only
    vectors of equal length meet; NULL and empty ones meet nobody. Products beyond 64 bits
    count as the nearest 64-bit value.
    """
    known = lambda df: df.select("vec_id", "vector", F.size("vector").alias("length")).where("vec_id is not null and size(vector) > 0")
    vectors, queries = known(vectors), known(queries)
    columns, rows = max(1, -(-vectors.count() // candidate_block)), max(1, -(-queries.count() // query_block))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    left = queries.select("vec_id", "vector", "length", own(rows, "row"), every(columns, "column"))
    right = vectors.select("vec_id", "vector", "length", own(columns, "column"), every(rows, "row"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        stack = lambda frame: np.stack(frame["vector"].to_numpy()).astype(float)
        q, v, s = best_in_block(asked["vec_id"].to_numpy(), stack(asked), there["vec_id"].to_numpy(), stack(there), k)
        return pd.DataFrame({"query_id": q, "vec_id": v, "score": s.astype("int64")})

    keys = ["length", "row", "column"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors, in 1/1024 units."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = rows.where(sound).select("vec_id", F.transform("x", lambda v: F.floor(v * 1024.0)).alias("vector"))
    return nearest(whole, whole.where("vec_id % 100 = 0"))
