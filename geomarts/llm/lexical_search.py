"""Ranked lexical search: the best documents for every item of a query table.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower
case. Documents are indexed in segments, each a single row that holds the posting
lists of a bounded number of terms, so any number of segments can be searched at once.

Within a segment, term-at-a-time and document-at-a-time search share the work. An
item's short lists are summed into accumulators first. These then count as one list
whose largest value in every window of documents is known, like those of the long
lists. The search goes through the documents window by window and skips all windows
whose bounds add up to less than the item's last rank has so far.

Scores are whole numbers. With N documents that have a term, L terms in all, n terms
in a document, and a term found tf times in it and in df documents, a term adds
w * (10^9 tf div (1000 tf + 8 m)), where w = floor(1000 ln((2N + 2) / (2 df + 1)))
and m = 25 + 75 n N div L.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from geomarts.llm.words import chunks
from geomarts.sources.sinks import fresh_path

#: Terms and documents of a segment, at most; a longer document is a segment of its own.
SEGMENT_TERMS, SEGMENT_ROWS = 1_000_000, 1 << 16
#: Items that a segment is searched for at once, on average.
BLOCK_ITEMS = 1000
#: Documents of a window.
WINDOW = 64
#: A list is long if it holds more than one in this many documents.
LONG = 16
#: Windows read before the bound is raised again.
STRIDE = 16

#: What each byte of a UTF-8 text becomes before it is split.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: The same terms for Spark, in a text whose A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "".join(map(chr, range(65, 91)))

INDEX = "documents long, terms long, ids binary, lengths binary, words binary, sizes binary, places binary, counts binary"


class SegmentBuilder:
    """Gathers documents and turns them into a row of the index."""

    def __init__(self):
        self.names: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.found, self.terms = [], [], 0

    def add(self, key: int, terms: list[bytes]) -> None:
        self.ids.append(key)
        self.found.append(np.fromiter(map(self.names.__getitem__, terms), np.int64, len(terms)))
        self.terms += len(terms)

    def takes(self, terms: int) -> bool:
        return not self.ids or (self.terms + terms <= SEGMENT_TERMS and len(self.ids) < SEGMENT_ROWS)

    def row(self) -> pa.RecordBatch:
        """Documents are numbered by id, lists sorted by term and document."""
        ids = np.array(self.ids, "i8")
        order = np.argsort(ids, kind="stable")
        lengths = np.array([len(self.found[i]) for i in order])
        pairs = np.concatenate([self.found[i] for i in order]) * SEGMENT_ROWS + np.repeat(np.arange(len(ids)), lengths)
        pairs, counts = np.unique(pairs, return_counts=True)
        sizes = np.bincount(pairs // SEGMENT_ROWS, minlength=len(self.names))
        cells = (ids[order], lengths.astype("u4"), b"\n".join(self.names), sizes.astype("u4"), (pairs % SEGMENT_ROWS).astype("u2"), counts.astype("u4"))
        values = [pa.array([len(ids)], pa.int64()), pa.array([self.terms], pa.int64())]
        values += [pa.array([x if isinstance(x, bytes) else x.tobytes()], pa.binary()) for x in cells]
        return pa.RecordBatch.from_arrays(values, [field.split()[0] for field in INDEX.split(", ")])


def build_index(rows: DataFrame, key: str, text: str) -> DataFrame:
    """The segments of a table with whole-number ids; rows without an id or a term are left out."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = SegmentBuilder()
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in chunks(batch.column(1).cast(pa.binary())):
                for value in texts:
                    own, terms = next(keys), value.translate(FOLDED).split() if value else []
                    if not terms:
                        continue
                    if not segment.takes(len(terms)):
                        yield segment.row()
                        segment = SegmentBuilder()
                    segment.add(own, terms)
        if segment.ids:
            yield segment.row()

    return rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text)).mapInArrow(index, INDEX)


def document_frequencies(index: DataFrame) -> DataFrame:
    """(term, documents) of every segment."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                terms = pa.array(words.split(b"\n"), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([terms, pa.array(np.frombuffer(sizes, "u4").astype("i8"))], ["term", "documents"])

    return index.select("words", "sizes").mapInArrow(read, "term string, documents long")


class Segment:
    """A segment opened for search; posting lists are weighed when first asked for."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids = np.frombuffer(row["ids"], "i8")
        self.norms = 25 + 75 * np.frombuffer(row["lengths"], "u4").astype("i8") * documents // terms
        self.first = np.flatnonzero(np.concatenate([[True], self.ids[1:] != self.ids[:-1]]))
        self.windows = -(-len(self.ids) // WINDOW)
        self.number = {word: i for i, word in enumerate(row["words"].split(b"\n"))}
        self.ends = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], "u4"), dtype="i8")])
        self.places, self.counts = np.frombuffer(row["places"], "u2"), np.frombuffer(row["counts"], "u4")
        self.lists: dict[bytes, tuple | None] = {}

    def _list(self, term: bytes) -> tuple | None:
        """Places and gains of a short list; gains by window and their largest for a long one."""
        if (at := self.number.get(term)) is None:
            return None
        own = slice(self.ends[at], self.ends[at + 1])
        places, counts = self.places[own], self.counts[own].astype("i8")
        gains = 10**9 * counts // (1000 * counts + 8 * self.norms[places])
        if len(places) * LONG <= len(self.ids):
            return places, gains
        whole = np.zeros(self.windows * WINDOW, "i4")
        whole[places] = gains
        whole = whole.reshape(self.windows, WINDOW)
        return None, whole, whole.max(axis=1).astype("i8")

    def search(self, terms: list[bytes], weights: list[int], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores above 0 of the best documents, best first; an id counts once, by its best row."""
        sums, long = np.zeros(self.windows * WINDOW, "i8"), []
        for term, weight in zip(terms, weights):
            if term not in self.lists:
                self.lists[term] = self._list(term)
            if found := self.lists[term]:
                if found[0] is None:
                    long.append((weight, *found[1:]))
                else:
                    sums[found[0]] += weight * found[1]
        # Gains are never negative, so the sums alone already bound the last rank from below.
        least = max(1, np.partition(sums[self.first], -most)[-most]) if len(self.first) >= most else 1
        sums = sums.reshape(self.windows, WINDOW)
        bound = sums.max(axis=1)
        for weight, _, tops in long:
            bound += weight * tops
        ids, scores = np.zeros(0, "i8"), np.zeros(0, "i8")
        left = np.flatnonzero(bound >= least)
        while len(left):
            now, left = left[:STRIDE], left[STRIDE:]
            whole = sums[now]
            for weight, gains, _ in long:
                whole += weight * gains[now].astype("i8")
            window, place = np.nonzero(whole >= least)
            ids, scores = np.concatenate([ids, self.ids[now[window] * WINDOW + place]]), np.concatenate([scores, whole[window, place]])
            order = np.lexsort((ids, -scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:most]
            ids, scores = ids[order], scores[order]
            if len(ids) == most:
                least = max(least, scores[-1])
                left = left[bound[left] >= least]
        return ids, scores


def rank_documents(rows: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, most: int) -> DataFrame:
    """Each item's `most` highest-scoring documents with a score above 0: item_id, rank, doc_id, score.

    Ids are whole numbers, and rows without one take no part. Equal scores go by
    ascending document id. A document id that repeats is ranked once, by its best row,
    but each row counts in N, L and df. Equal rows of an item count once; texts that
    share an item id are one item. A null or empty text has no terms, and an item
    without a known term no rows.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "lexical-index")
    build_index(rows, key, text).write.parquet(path)
    index = spark.read.parquet(path)
    documents, terms = index.agg(F.sum("documents"), F.sum("terms")).first()
    lowered = F.translate(F.col(item_text), UPPER, UPPER.lower())
    asked = (
        items.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item_id"), lowered.alias("text")).distinct()
        .select("item_id", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    )
    known = document_frequencies(index).join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * (documents or 0) + 2) / (2.0 * F.col("df") + 1)))
    blocks = asked.select("item_id").distinct().count() // BLOCK_ITEMS + 1
    queries = (
        asked.join(known, "term").select(F.struct("item_id", "term", (weight * F.col("repeats")).alias("weight")).alias("entry"))
        .groupBy(F.pmod(F.xxhash64("entry.item_id"), F.lit(blocks)).alias("block")).agg(F.collect_list("entry").alias("entries"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("ids", "lengths", "words", "sizes", "places", "counts")}
                segment, entries = Segment(row, documents, terms), defaultdict(lambda: ([], []))
                for entry in batch.column("entries")[i].as_py():
                    own = entries[entry["item_id"]]
                    own[0].append(entry["term"].encode())
                    own[1].append(entry["weight"])
                found = [(own, *segment.search(*entry, most)) for own, entry in entries.items()]
                cells = np.repeat([own for own, *_ in found], [len(ids) for _, ids, _ in found]), *(np.concatenate(x) for x in list(zip(*found))[1:])
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()) for cell in cells], ["item_id", "doc_id", "score"])

    # Every block of items meets every segment; both are single rows.
    found = index.drop("documents", "terms").crossJoin(queries.select("entries")).mapInArrow(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
