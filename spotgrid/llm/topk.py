"""Exact top-k inner-product search over an impact-ordered index.

Vectors lie in blocks.  Within a block the components are postings, cut into
segments of falling absolute value (their quantised impact) across all
dimensions.  A query adds up whole segments, largest impact first.  What is
still missing from any score is at most the next segment's impact times the
query's absolute sum, so the search of a block stops once that proves that few
vectors can be members; these are scored exactly.  Results are exact at any
block size.

Queries come in blocks as well; each pair of blocks is one group of bounded
size and returns at most ``k`` rows per query.

Edge cases: a vector that is null or holds a null or non-finite component takes
no part; shorter vectors count as padded with zeros; a vector with no other
vectors gives no rows; an id used twice is never its own neighbour; an empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK = 4096
QUERY_BLOCK = 1024
SEGMENTS = 8
FOUND = "query_id long, vec_id long, score long"


def whole_components(embedding: Column) -> Column:
    """Components times 1,024, rounded down; null unless all are finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_numpy()).astype(np.int64)
    return np.stack([np.pad(np.asarray(r, np.int64), (0, width - len(r))) for r in rows])


def impact_segments(vectors: np.ndarray, segments: int) -> list[tuple[np.ndarray, float]]:
    """Postings by falling impact: each segment's values (0 elsewhere) and the largest impact after it."""
    impact = np.abs(vectors)
    limits = np.unique(np.quantile(impact, np.linspace(0, 1, segments + 1)[:-1], method="lower"))[::-1]
    found, above = [], np.inf
    for limit in [*limits[:-1], -1]:
        inside = (impact > limit) & (impact <= above)
        found.append((np.where(inside, vectors, 0).astype(np.float64), max(float(limit), 0.0)))
        above = limit
    return found


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """Per query, all vectors that can be among its ``k`` best; ``own`` marks pairs to leave out."""
    sums = np.zeros((len(queries), len(vectors)))
    sums[own] = -np.inf
    weight = np.abs(queries).sum(axis=1).astype(np.float64)
    members: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    active = np.arange(len(queries))
    for postings, rest in impact_segments(vectors, SEGMENTS):
        sums[active] += queries[active].astype(np.float64) @ postings.T
        missing = rest * weight[active] * (1 + 1e-9)
        kth = min(k, len(vectors)) - 1
        lowest = -np.partition(-sums[active], kth, axis=1)[:, kth] - missing
        possible = (sums[active] + missing[:, None] >= lowest[:, None] - 1) & ~own[active]
        done = (possible.sum(axis=1) <= 4 * k) | (rest == 0)
        for row in np.flatnonzero(done):
            members[active[row]] = np.flatnonzero(possible[row])
        active = active[~done]
        if not len(active):
            break
    return members


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` best vectors of each query by inner product, ties to the smaller id.

    Both tables have ``vec_id`` and ``values``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors, queries = vectors.where("values is not null"), queries.where("values is not null")
    sizes = vectors.agg(F.count("*"), F.max(F.size("values"))).first()
    asked = queries.agg(F.count("*"), F.max(F.size("values"))).first()
    blocks, query_blocks = 1 + sizes[0] // block, 1 + asked[0] // QUERY_BLOCK
    width = max(sizes[1] or 0, asked[1] or 0)

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.select(
            "vec_id", "values", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, rows = vectors["vec_id"].to_numpy(), matrix(vectors["values"], width)
        asked, sought = queries["vec_id"].to_numpy(), matrix(queries["values"], width)
        found = []
        for query, row, members in zip(asked, sought, search_block(sought, rows, asked[:, None] == ids, k)):
            scores = rows[members] @ row
            best = np.lexsort((ids[members], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[members[best]], "score": scores[best]}))
        return pd.concat(found)

    keys = ["query_block", "vector_block"]
    pairs = dealt(queries, "query_block", query_blocks, "vector_block", blocks).groupBy(*keys).cogroup(
        dealt(vectors, "vector_block", blocks, "query_block", query_blocks).groupBy(*keys))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.applyInPandas(search, FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
