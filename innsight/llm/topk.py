"""Exact top-k search by inner product over whole-number vectors.

Vectors are packed into blocks of consecutive ids. A block keeps, besides its
vectors, the largest and smallest value of every dimension; for a query these
sum to a bound that no vector of the block can exceed. Each query takes its
blocks in descending order of that bound, scores all vectors of a block at
once, and stops when the bound of the next block falls below its k-th score so
far. Nothing is approximated: a block is skipped only if it can't matter.

Queries and vectors both come in groups of bounded size and every pair of
groups meets in a task of its own, which returns k rows per query; the rows of
a query are then merged by rank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64
GROUP = 8192
"""About as many vectors, and at most about as many queries, as one task compares."""


def quantised(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, taken as double. Null for a null
    vector and for one with a null or non-finite component."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * F.lit(float(scale)))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _exact(q: np.ndarray, v: np.ndarray) -> bool:
    """Whether products of these matrices are whole in double precision."""
    peak = lambda m: float(np.abs(m.astype(np.float64)).max(initial=0))
    return peak(q) * peak(v) * max(1, q.shape[1]) < 2.0**52


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each query, ties to the smaller id, a query's
    own id left out. Rows of ``vectors`` are in order of ``ids``."""
    if _exact(queries, vectors):
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    zero = vectors.dtype.type(0)
    bounds = np.maximum(queries, zero) @ high.T + np.minimum(queries, zero) @ low.T
    out = []
    for query_id, query, bound in zip(query_ids.tolist(), queries, bounds, strict=True):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            block = slice(b * BLOCK, (b + 1) * BLOCK)
            others = ids[block] != query_id
            scores = np.concatenate((best, (vectors[block] @ query)[others]))
            found = np.concatenate((best_ids, ids[block][others]))
            top = np.lexsort((found, -scores))[:k]
            best_ids, best = found[top], scores[top]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_k(
    vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 256, group: int = GROUP,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row where ``is_query``
    holds, the ``k`` other rows of highest inner product.

    Vectors that are null, or hold a null or non-finite component, and rows
    without an id take no part. Shorter vectors count as padded with zeros;
    products beyond 64 bits wrap. A row that repeats counts once. Fewer than
    ``k`` others: all of them. Other columns are not read."""
    usable = (
        vectors.select(F.col(id_col).cast("bigint").alias("id"), quantised(vector_col, scale).alias("v"), is_query.alias("q"))
        .filter(F.col("id").isNotNull() & F.col("v").isNotNull())
        .dropDuplicates(["id", "v"])
    )
    size = usable.agg(F.count("*"), F.count(F.when(F.col("q"), 1)), F.max(F.size("v"))).first()
    width = size[2] or 0
    rows, columns = max(1, -(-size[1] // group)), max(1, -(-size[0] // group))

    def dealt(frame: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    asked = dealt(usable.filter("q").select("id", "v"), "i", rows, "j", columns).groupBy("i", "j")
    stored = dealt(usable.select("id", "v"), "j", columns, "i", rows).groupBy("i", "j")

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        right = right.sort_values("id", kind="stable")
        return search(left["id"].to_numpy(), _matrix(left["v"], width), right["id"].to_numpy(), _matrix(right["v"], width), k)

    found = asked.cogroup(stored).applyInPandas(compared, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
