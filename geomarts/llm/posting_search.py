"""Approximate nearest neighbours from balanced posting lists.

Centres fitted on a bounded sample split the space into lists of like size. Every
vector is listed under its nearest centre, and under each other centre that is nearly
as close, so that neighbours across a border are found on either side. Centres are
found through a graph that links each to its neighbours, kept in memory by every task.
A query reads the lists whose centres are at most a certain ratio farther than its
nearest one. The ratio is measured: a bounded set of queries is compared with the whole
table, and the ratio is the one that finds nearly all their neighbours. A query whose
lists hold too few vectors reads further ones. Lists are dealt out in blocks of bounded
size, so a list that holds a large group of equal vectors is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F

from geomarts.llm.vectors import best, matrix, one_per_id, top_ranks, usable


@dataclass(frozen=True)
class Settings:
    """per_list: vectors a list should hold. centres: at most; larger tables have longer lists. sample: rows that fit the centres, or eight for each if that is more.

    copies and border: a vector is listed at most so often, while a centre is at most `border` times as far as the nearest.
    recall: share of the neighbours of up to `trials` queries that the lists read must hold. block: vectors, and queries, that one task compares.
    """

    per_list: int = 200
    centres: int = 16_384
    sample: int = 20_000
    copies: int = 3
    border: float = 1.1
    recall: float = 0.96
    trials: int = 200
    block: int = 4096


class CentreGraph:
    """Centres linked to their nearest neighbours, searched from the closest of a few entries by a widening beam."""

    def __init__(self, centres: np.ndarray, links: int = 24):
        self.centres = centres.astype("f4")
        self.square = (self.centres**2).sum(axis=1)
        count = len(centres)
        near = np.concatenate([self.all_distances(self.centres[at : at + 512]).argsort(axis=1)[:, 1 : links + 1] for at in range(0, count, 512)])
        # A ring through all centres keeps the graph connected.
        self.links = np.concatenate([near, (np.arange(count)[:, None] + [1, -1]) % count], axis=1)
        self.entries = np.unique(np.linspace(0, count - 1, min(count, 8 + 2 * int(count**0.5))).astype(int))

    def all_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to every centre."""
        return self._root(vectors, self.square - 2 * vectors.astype("f4") @ self.centres.T)

    @staticmethod
    def _root(vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(rest + (vectors.astype("f4") ** 2).sum(axis=1)[:, None], 0))

    def search(self, vectors: np.ndarray, most: int, opened_at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """`most` near centres of each vector, or all if there are fewer, with their distances, nearest first.

        Each vector keeps only the best centres met so far, its beam, and goes on from those it hasn't opened.
        """
        vectors = vectors.astype("f4")
        most = min(most, len(self.centres))
        width = min(len(self.centres), most + 16)
        first = self._root(vectors, self.square[self.entries] - 2 * vectors @ self.centres[self.entries].T)
        beam, cost = np.full((len(vectors), width), -1), np.full((len(vectors), width), np.float32(np.inf))
        start = first.argsort(axis=1)[:, :width]
        beam[:, : start.shape[1]], cost[:, : start.shape[1]] = self.entries[start], np.take_along_axis(first, start, axis=1)
        opened = beam < 0
        active = np.arange(len(vectors))
        while len(active):
            active = active[~opened[active].all(axis=1)]
            # The beam is sorted, so the first that aren't opened are the nearest.
            pick = np.argsort(opened[active], axis=1, kind="stable")[:, :opened_at_once]
            opened[active[:, None], pick] = True
            new = self.links[beam[active[:, None], pick]].reshape(len(active), pick.shape[1] * self.links.shape[1])
            own = vectors[active]
            far = self._root(own, self.square[new] - 2 * np.matmul(self.centres[new], own[:, :, None])[:, :, 0])
            nodes = np.concatenate([beam[active], new], axis=1)
            costs, done = np.concatenate([cost[active], far], axis=1), np.concatenate([opened[active], np.zeros(new.shape, bool)], axis=1)
            # Of a centre met again, the first place counts: that in the beam. Numbers hold centre and place, and sort faster than pairs.
            ranked = np.sort(nodes * nodes.shape[1] + np.arange(nodes.shape[1]), axis=1)
            row, at = np.nonzero(ranked[:, 1:] // nodes.shape[1] == ranked[:, :-1] // nodes.shape[1])
            again = row, ranked[row, at + 1] % nodes.shape[1]
            costs[again], done[again], nodes[again] = np.inf, True, -1
            keep = np.argsort(costs, axis=1)[:, :width]
            beam[active], cost[active], opened[active] = (np.take_along_axis(x, keep, axis=1) for x in (nodes, costs, done))
        return beam[:, :most], cost[:, :most]


def halved(sample: np.ndarray, count: int, rounds: int = 4) -> np.ndarray:
    """Means of `count` groups of like size, made by cutting the sample again and again along its widest direction."""
    random = np.random.default_rng(3)
    waiting, means = [(np.arange(len(sample)), count)], []
    while waiting:
        own, parts = waiting.pop()
        values = sample[own]
        if parts == 1:
            means.append(values.mean(axis=0))
            continue
        cut = len(own) * (parts // 2) // parts
        one = values[random.integers(len(values))]
        direction = values[((values - one) ** 2).sum(axis=1).argmax()] - one
        for _ in range(rounds):
            order = np.argpartition(values @ direction, cut)
            direction = values[order[cut:]].mean(axis=0) - values[order[:cut]].mean(axis=0)
        waiting += [(own[order[:cut]], parts // 2), (own[order[cut:]], parts - parts // 2)]
    return np.stack(means)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 4) -> np.ndarray:
    """Centres of up to `count` clusters of the distinct sample vectors.

    They start from groups of equal size and move to the means of the vectors nearest to
    them, while crowded centres cost more than empty ones, which keeps the sizes alike.
    """
    sample = np.unique(sample.astype("f4"), axis=0)
    centres = halved(sample, min(count, len(sample)))
    price = np.zeros(len(centres), "f4")
    for _ in range(rounds):
        square = (centres**2).sum(axis=1) + price
        own = np.concatenate([(square - 2 * (sample[at : at + 1024] @ centres.T)).argmin(axis=1) for at in range(0, len(sample), 1024)])
        size = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(size)
        sums = np.add.reduceat(sample[order], (np.cumsum(size) - size)[filled], axis=0)
        centres[filled] = sums / size[filled][:, None]
        spread = ((sample - centres[own]) ** 2).sum(axis=1).mean()
        price += 0.02 * spread * (size / size.mean() - 1)
    return centres


@dataclass(frozen=True)
class Reach:
    """Which lists a query reads: those within `ratio` times its distance to the nearest centre, or times the usual such distance if that is more.

    lists: most lists that a query is expected to read.
    """

    ratio: float
    usual: float
    lists: int

    def within(self, distance: np.ndarray) -> np.ndarray:
        return distance <= self.ratio * np.maximum(distance.min(axis=1, initial=np.inf), self.usual)[:, None]


def measured_reach(whole: DataFrame, distances, lists, most: int, settings: Settings) -> Reach:
    """The reach that finds the wanted share of the true neighbours of some queries, which are compared with all rows.

    distances(vectors) gives the distance to every centre, lists(vectors) the lists that hold each vector.
    """
    trials = whole.where("asked").orderBy(F.xxhash64("id"), "id").limit(settings.trials).select("id", "vector").toArrow()
    if not trials.num_rows:
        return Reach(1.0, 0.0, 1)
    asked, queries = trials["id"].to_numpy(), matrix(trials["vector"])
    centres = distances(queries).astype("f8")
    usual = float(np.median(centres.min(axis=1)))
    ratios = centres / np.maximum(np.maximum(centres.min(axis=1), usual), 1e-12)[:, None]

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest vectors of a task to each query, and how far the query must reach to meet them."""
        cost, ids = np.full((len(asked), most), np.inf), np.full((len(asked), most), -1)
        vectors = np.zeros((len(asked), most, queries.shape[1]))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                own, values = part.column(0).to_numpy(), matrix(part.column(1))
                distance = (queries**2).sum(axis=1)[:, None] + (values**2).sum(axis=1) - 2 * queries @ values.T
                distance[asked[:, None] == own] = np.inf
                first = distance.argsort(axis=1)[:, :most]
                both = np.concatenate([cost, np.take_along_axis(distance, first, axis=1)], axis=1)
                keep = both.argsort(axis=1, kind="stable")[:, :most]
                cost = np.take_along_axis(both, keep, axis=1)
                ids = np.take_along_axis(np.concatenate([ids, own[first]], axis=1), keep, axis=1)
                vectors = np.take_along_axis(np.concatenate([vectors, values[first]], axis=1), keep[:, :, None], axis=1)
        query, rank = np.nonzero(np.isfinite(cost))
        if len(query):
            near = lists(vectors[query, rank])
            reach = np.where(near >= 0, ratios[query[:, None], near], np.inf).min(axis=1)
            columns = [asked[query], ids[query, rank], cost[query, rank], reach]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score", "reach"])

    found = whole.select("id", "vector").mapInArrow(closest, "query_id long, vec_id long, score double, reach double")
    window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    true = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= most).select("reach").toArrow()
    needed = np.sort(true["reach"].to_numpy())
    ratio = max(1.0, float(needed[int(np.ceil(settings.recall * len(needed))) - 1])) * (1 + 1e-6) if len(needed) else 1.0
    return Reach(ratio, usual, int((ratios <= ratio).sum(axis=1).max()))


def nearest(rows: DataFrame, key: str, vector: str, asked: Column, most: int, settings: Settings = Settings()) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's `most` nearest vectors found.

    Queries are the rows for which `asked` holds; a query is no neighbour of its own.
    Ties go to the smaller key. Vectors that are null, zero, of an unusual length or
    hold null or non-finite components take no part, nor do those without a key. Of rows
    with one key, the smallest vector counts. A query gets fewer than `most` only if
    there are no more vectors.
    """
    spark = rows.sparkSession
    nonzero = F.exists(F.col(vector), lambda v: v != 0)
    whole = one_per_id(rows.where(usable(rows, vector)).where(nonzero).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), asked.alias("asked")))
    total = whole.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count = max(1, min(settings.centres, total // settings.per_list))
    taken = max(settings.sample, 8 * count)
    chosen = whole.where(F.pmod(F.xxhash64("id"), F.lit(total)) < 1.1 * taken)
    graph = CentreGraph(fit_centres(matrix(chosen.orderBy(F.xxhash64("id"), "id").limit(taken).select("vector").toArrow()["vector"]), count))
    shared = spark.sparkContext.broadcast(graph)

    def lists(vectors: np.ndarray) -> np.ndarray:
        """Lists that hold each vector, its nearest first; -1 fills up."""
        near, distance = shared.value.search(vectors, settings.copies)
        return np.where(distance <= settings.border * distance[:, :1] + 1e-6, near, -1)

    def enlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                near = lists(matrix(part.column(1)))
                row, place = np.nonzero(near >= 0)
                taken = part.take(pa.array(row))
                columns = [pa.array(near[row, place].astype("i4")), taken.column(0), taken.column(1), pa.array((place == 0).astype("i4"))]
                yield pa.RecordBatch.from_arrays(columns, ["list", "id", "vector", "nearest"])

    kind = "list int, id long, vector array<" + rows.schema[vector].dataType.elementType.simpleString() + ">"
    listed = whole.select("id", "vector").mapInArrow(enlist, kind + ", nearest int")
    # One row per centre at most.
    held = listed.groupBy("list").agg(F.count(F.lit(1)).alias("items"), F.sum("nearest").alias("own")).toArrow()
    reach = measured_reach(whole, graph.all_distances, lists, most, settings)
    # Queries look among the lists that are some vector's nearest, so that `most` + 1 lists always hold enough vectors.
    names, own = (held.filter(pa.compute.greater(held["own"], 0))[x].to_numpy() for x in ("list", "own"))
    filled = spark.sparkContext.broadcast((CentreGraph(graph.centres[names]), names, own))
    width = max(most + 1, reach.lists + reach.lists // 4)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, names, own = filled.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                near, distance = centres.search(matrix(part.column(1)), width, opened_at_once=8)
                # Every vector counts in its nearest list only, and the query itself is among them.
                before = np.cumsum(own[near], axis=1) - own[near]
                row, place = np.nonzero(reach.within(distance) | (before <= most))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(names[near[row, place]].astype("i4")), taken.column(0), taken.column(1)], ["list", "id", "vector"])

    probes = whole.where("asked").select("id", "vector").mapInArrow(probe, kind)
    blocks = lambda rows_of_list: F.ceil(rows_of_list / settings.block)
    size = F.broadcast(
        spark.createDataFrame(held)
        .select("list", blocks(F.col("items")).alias("item_blocks"))
        .join(probes.groupBy("list").agg(blocks(F.count(F.lit(1))).alias("query_blocks")), "list")
    )
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    item_block, query_block = (F.pmod(F.xxhash64("id"), F.col(f"{x}_blocks")) for x in ("item", "query"))
    items = listed.join(size, "list").select("list", item_block.alias("i"), every("query_blocks").alias("q"), "id", "vector")
    wanted = probes.join(size, "list").select("list", query_block.alias("q"), every("item_blocks").alias("i"), "id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not left.num_rows or not right.num_rows:
            return kind.empty_table()
        ids, vectors = left["id"].to_numpy(), matrix(left["vector"])
        found = []
        for query, value in zip(right["id"].to_numpy(), matrix(right["vector"])):
            distance = np.sqrt(((vectors - value) ** 2).sum(axis=1))
            other = np.flatnonzero(ids != query)
            if len(other) > most:
                other = other[distance[other] <= np.partition(distance[other], most - 1)[most - 1]]
            keep = other[best(np.zeros(len(other), int), ids[other], distance[other], most)]
            found.append((np.full(len(keep), query), ids[keep], distance[keep]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], schema=kind)

    keys = ["list", "i", "q"]
    met = items.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return top_ranks(met.distinct(), most, F.asc("score"))
