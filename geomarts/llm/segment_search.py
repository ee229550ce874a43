"""Exact search for the largest inner products, pruned by segment statistics.

For a vector cut into segments, means and deviations bound its distance to another
from below: the squared distance is at least the sum over segments of length times
(difference of means squared plus difference of deviations squared). With the
lengths of both vectors known, that bounds their inner product from above. Coarse
segments are tried first, then finer ones; vectors that could still reach a query's
best matches so far are compared in full.

Queries and vectors are both dealt into blocks of bounded size, and every block of
queries meets every block of vectors in a task, which returns the best matches there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.vectors import best, matrix, one_per_id, top_ranks, usable

#: Segments per vector, coarse to fine.
LEVELS = (4, 16)
#: Queries and vectors of a block, on average, and vectors compared at once. Small tables have smaller blocks, down to LEAST vectors, for all cores to take part.
QUERIES, VECTORS, LEAST, SLAB = 16_384, 262_144, 4096, 512


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their inner product bounds that of the vectors."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    columns = [f(part, axis=1) * np.sqrt(part.shape[1]) for part in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


class Search:
    """Best matches of a block of queries among the vectors shown so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        self.ids, self.vectors, self.most = ids, vectors, most
        self.levels = [summary(vectors, n) for n in LEVELS]
        self.length = np.sqrt((vectors**2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)  # a match must reach it
        self.found = tuple(np.zeros(0, kind) for kind in ("i8", "i8", "f8"))  # query, item, score

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        slack = 1e-9 * self.length.max(initial=0) * np.sqrt((vectors**2).sum(axis=1)).max(initial=0)
        asked, left = np.arange(len(self.ids)), np.arange(len(ids))
        for own, level in zip(self.levels, LEVELS):
            bound = own[asked] @ summary(vectors[left], level).T >= (self.least[asked] - slack)[:, None]
            asked, left = asked[bound.any(axis=1)], left[bound.any(axis=0)]
            if not len(left):
                return
        scores = self.vectors[asked] @ vectors[left].T
        query, item = np.nonzero((scores >= self.least[asked][:, None]) & (self.ids[asked][:, None] != ids[left]))
        new = asked[query], ids[left[item]], scores[query, item]
        query, item, score = (np.concatenate(x) for x in zip(self.found, new))
        keep = best(query, item, -score, self.most)
        self.found = query, item, score = query[keep], item[keep], score[keep]
        count = np.bincount(query, minlength=len(self.ids))
        full = count >= self.most
        self.least[full] = score[np.cumsum(count)[full] - 1]


def largest_products(rows: DataFrame, key: str, vector: str, asked: Column, scale: float, most: int) -> DataFrame:
    """query_id, rank, vec_id and score of the `most` vectors with the largest inner product to each query.

    Every component x counts as floor(scale * x), so scores are whole numbers, exact
    up to 2**53. Queries are the rows for which `asked` holds; a query is no match of
    its own. Ties go to the smaller key. Vectors that are null, of an unusual length
    or hold null or non-finite components take no part, nor do those without a key. Of
    rows with one key, the smallest vector counts.
    """
    whole = one_per_id(rows.where(usable(rows, vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), asked.alias("asked")))
    size = whole.agg(F.count(F.lit(1)).alias("vectors"), F.count_if("asked").alias("queries")).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    vector_blocks = max(1, -(-size["vectors"] // VECTORS), min(cores, size["vectors"] // LEAST))
    query_blocks = max(1, -(-size["queries"] // QUERIES))

    def search(queries: pa.Table, items: pa.Table) -> pa.Table:
        state = Search(queries["id"].to_numpy(), np.floor(scale * matrix(queries["vector"])), most)
        for at in range(0, items.num_rows if queries.num_rows else 0, SLAB):
            part = items.slice(at, SLAB)
            state.show(part["id"].to_numpy(), np.floor(scale * matrix(part["vector"])))
        query, item, score = state.found
        return pa.table({"query_id": state.ids[query], "vec_id": item, "score": score.astype("i8")})

    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    queries = whole.where("asked").select(own(query_blocks).alias("q"), every(vector_blocks).alias("v"), "id", "vector")
    items = whole.select(every(query_blocks).alias("q"), own(vector_blocks).alias("v"), "id", "vector")
    found = queries.groupBy("q", "v").cogroup(items.groupBy("q", "v")).applyInArrow(search, "query_id long, vec_id long, score long")
    return top_ranks(found, most, F.desc("score"))
