"""Exact nearest neighbours by a block matrix join.

Queries and vectors are cut into blocks of bounded size, and every block of
queries meets every block of vectors once. A tile of 8-bit codes gives all
inner products of the two blocks with an error bound; only pairs that can still
be among the nearest are computed again in double precision. Each tile returns
its few best per query, which are merged by heaps.

The work is queries times vectors by definition; what moves between machines is
one copy of each block per partner block and k rows per query and block.

Defined results: vectors that are null, all zero, or hold a null or non-finite
number take no part; vectors of another length are never neighbours; ties go to
the smaller id; repeated ids count once; with fewer than k candidates all are
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 1000
VECTOR_BLOCK = 4000
RESULT = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and one that is not zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, the length of the coded vector and the length
    of what coding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    near = codes * scale[:, None]
    return codes, scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """The k best (query id, id, score) of one block pair, nearest first."""
    q, q_scale, q_size, q_lost = coded(queries)
    v, v_scale, v_size, v_lost = coded(vectors)
    # Sums of products of 8-bit codes are exact in 32-bit floats up to 1,000
    # dimensions, and their matrix product is fast; beyond that doubles are.
    kind = np.float32 if q.shape[1] <= 1000 else np.float64
    about = (q.astype(kind) @ v.astype(kind).T) * q_scale[:, None] * v_scale
    slack = q_size[:, None] * v_lost + q_lost[:, None] * (v_size + v_lost)
    slack += 1e-6 * (q_size[:, None] + q_lost[:, None]) * (v_size + v_lost)
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, about - slack)
    need = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
    found = []
    for i in range(len(queries)):
        at = np.flatnonzero((about[i] + slack[i] >= need[i]) & ~own[i])
        exact = (vectors[at] * queries[i]).sum(axis=1)
        order = np.lexsort((ids[at], -exact))[:k]
        found += zip([query_ids[i]] * len(order), ids[at][order], exact[order], strict=True)
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row with `is_query`, the `k` other rows of largest inner
    product: `query_id`, `rank` from 1, `vec_id` and `score`."""
    rows = vectors.where(is_query.isNotNull()).select(
        F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{embedding}`").cast("array<double>").alias("v"), is_query.alias("q")
    )
    rows = rows.where(usable(F.col("v")) & F.col("vec_id").isNotNull()).withColumn("size", F.size("v"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    across, down = -(-n // VECTOR_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Each side has columns of its own, as both come from one table.
    queries = rows.where("q").select(
        F.col("size").alias("a"), block(down).alias("b"), every(across).alias("c"), F.col("vec_id").alias("query_id"), F.col("v").alias("query")
    )
    others = rows.select("size", every(down).alias("i"), block(across).alias("j"), "vec_id", "v")

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame([], columns=["query_id", "vec_id", "score"])
        left, right = left.drop_duplicates("query_id"), right.drop_duplicates("vec_id")
        queries, vectors = np.stack(left["query"].to_list()), np.stack(right["v"].to_list())
        found = best_of_tile(queries, left["query_id"].to_numpy(), vectors, right["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(-frame["score"], frame["vec_id"], strict=True))
        return pd.DataFrame(
            [(frame["query_id"].iloc[0], rank, i, -s) for rank, (s, i) in enumerate(best, 1)], columns=["query_id", "rank", "vec_id", "score"]
        )

    tiles = queries.groupBy("a", "b", "c").cogroup(others.groupBy("size", "i", "j")).applyInPandas(tile, RESULT)
    return tiles.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
