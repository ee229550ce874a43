"""Helpers for vector searches: reading vectors from Arrow batches and keeping the best matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F


def usable(rows: DataFrame, vector: str) -> Column:
    """Whether a vector has the table's most common length and only finite components."""
    sizes = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce((F.size(x) == (first["size"] if first else -1)) & finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of doubles for each vector; all have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def best(query: np.ndarray, item: np.ndarray, cost: np.ndarray, most: int) -> np.ndarray:
    """Positions of each query's `most` cheapest items, ties to the smaller item, sorted by query."""
    order = np.lexsort((item, cost, query))
    query = query[order]
    starts = np.concatenate([[0], np.flatnonzero(query[1:] != query[:-1]) + 1]) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff([*starts, len(query)]))
    return order[rank < most]


def top_ranks(found: DataFrame, most: int, order: Column) -> DataFrame:
    """Rows (query_id, vec_id, score) numbered by rank, up to `most` for each query."""
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def one_per_id(rows: DataFrame) -> DataFrame:
    """Rows (id, vector, asked) with a single one for each id: the smallest vector, asked if any is. Null ids leave.

    Vectors are only shuffled if some id repeats.
    """
    rows = rows.where("id IS NOT NULL")
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
