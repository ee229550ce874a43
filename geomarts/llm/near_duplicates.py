"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles. Equal sets form one class,
and one member stands for it. Each set gets a signature of min-hashes, its symbols.
Two sets of similarity s differ in a symbol with probability 1 - s. The signature
is split into chunks, and a pair may differ in fewer than two symbols a chunk on
average. By the pigeonhole principle such a pair has a chunk with at most one error,
so both sets give the same key if each symbol of each chunk is left out in turn.
The number and size of the chunks follow from the threshold, so that a pair exactly
at it has more errors with a chance of at most MISS.

Sets that share a key and differ in no more symbols than allowed are joined into
families. Only within a family are the full sets compared, each in full. Neither
step lists pairs: a search from set to set visits each member once and returns the
links that hold the group together. Groups too large for one task are compared as
pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.words import MEMO_ENTRIES, chunks, split_words, text_function
from geomarts.operators.graph import component_labels

#: Chance that the signatures of a pair exactly at the threshold differ too much for it to be compared, at most.
MISS = 1e-4
#: Symbols of a signature, at most, where chunks of more than two symbols do.
MOST_SYMBOLS = 72
#: Symbols of a chunk and the type of each; with one symbol left out, a chunk has 32 bits or more.
CHUNK_KINDS = ((6, "u1"), (5, "u1"), (4, "u2"), (3, "u2"), (2, "u4"))
#: Sets of a block, and shingles of a block, at most on average.
BLOCK_SETS, BLOCK_SHINGLES = 400, 500_000
#: Members of a block when signatures are compared.
BLOCK_SIGNATURES = 20_000

#: Odd multipliers that give a shingle's words their places.
PLACES = np.random.default_rng(20).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Sets of 64-bit shingle hashes of whole texts, remembering the hashes of words."""

    def __init__(self, words: int):
        self.words = words
        self.memo: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingles; a text with fewer words is one shingle, one without words has none."""
        words = split_words(text)
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.memo) > MEMO_ENTRIES:
            self.memo.clear()
        memo = self.memo
        for word in set(words).difference(memo):
            memo[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for place in range(size):
            total += hashes[place : place + len(total)] * PLACES[place]
        total ^= total >> np.uint64(29)
        return np.unique(total * PLACES[-1])


def miss_chance(percent: int, size: int, count: int) -> float:
    """Chance that sets of a similarity of `percent` differ in two symbols or more for each of `count` chunks of `size`."""
    same, symbols = percent / 100, size * count
    if size == 2:
        return (1 - same) ** symbols
    return sum(math.comb(symbols, errors) * (1 - same) ** errors * same ** (symbols - errors) for errors in range(2 * count, symbols + 1))


class Signer:
    """Signatures for a threshold in percent, and the keys under which similar ones meet."""

    def __init__(self, percent: int):
        if not 1 <= percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {percent}")
        for self.size, self.kind in CHUNK_KINDS:
            self.chunks = 1
            while miss_chance(percent, self.size, self.chunks) > MISS and (self.size == 2 or self.size * self.chunks <= MOST_SYMBOLS):
                self.chunks += 1
            self.symbols = self.size * self.chunks
            if self.size == 2 or self.symbols <= MOST_SYMBOLS:
                break
        #: Not all chunks can have two errors or more if there are at most so many.
        self.errors = 2 * self.chunks - 1
        # Odd multipliers and offsets of the min-hash functions.
        seeds = np.random.default_rng(21)
        self.multiply = seeds.integers(0, 1 << 31, self.symbols, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.add = seeds.integers(0, 1 << 32, self.symbols, dtype=np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The low bits of each min-hash of a set."""
        low = np.full(self.symbols, 0xFFFFFFFF, np.uint32)
        narrow = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(narrow), 2048):
            low = np.minimum(low, (narrow[at : at + 2048, None] * self.multiply + self.add).min(axis=0))
        return (low ^ (low >> np.uint32(11)) ^ (low >> np.uint32(19))).astype(self.kind)

    def read(self, signatures: list[bytes]) -> np.ndarray:
        """A row of symbols for each signature."""
        return np.frombuffer(b"".join(signatures), self.kind).reshape(-1, self.symbols)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Keys of each signature: every chunk with each of its symbols left out."""
        size, bits = self.size, 8 * signatures.itemsize
        parts = signatures.reshape(len(signatures), self.chunks, size).astype(np.int64)
        keys = np.zeros((len(signatures), self.chunks, size), np.int64)
        for out in range(size):
            key = np.arange(self.chunks, dtype=np.int64)[None, :] * size + out
            for place in range(size):
                if place != out:
                    key = (key << bits) | parts[:, :, place]
            keys[:, :, out] = key
        return keys.reshape(len(signatures), -1)

    def link(self, group: pa.Table) -> Iterator[tuple[int, int]]:
        """Links between members whose signatures differ in no more symbols than allowed."""
        ids = group["id"].to_numpy()
        marks = self.read(group["signature"].to_pylist())
        for a, b in forest(len(ids), lambda at, rest: (marks[rest] != marks[at]).sum(axis=1) <= self.errors):
            yield int(ids[a]), int(ids[b])


def describe(text: Column, words: int, signer: Signer) -> Column:
    """Struct of a text's set size, a 128-bit digest of the set, and its signature; no digest without words."""

    def make():
        shingler = Shingler(words)

        def apply(texts: list) -> pa.Array:
            sets = [shingler.shingles(value) for value in texts]
            return pa.StructArray.from_arrays(
                [
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                    pa.array([signer.signature(x).tobytes() if len(x) else None for x in sets], pa.binary()),
                ],
                ["n", "digest", "signature"],
            )

        return apply

    return text_function(make, "n long, digest binary, signature binary")(text)


def forest(count: int, near) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among `count` members.

    near(i, rest) tells which members of the index array `rest` link with member i.
    Each member is compared only with those not yet reached.
    """
    rest = np.arange(count)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            hit = near(at, rest)
            for other in rest[hit].tolist():
                yield at, other
                queue.append(other)
            rest = rest[~hit]


def in_blocks(rows: DataFrame, key: str, member: str, blocks: Column) -> DataFrame:
    """Rows repeated so that any two of a key meet in a group (key, left, right), whatever block they are in.

    blocks: number of blocks of the row's key; 1 repeats nothing.
    """
    own = F.pmod(F.xxhash64(member), F.greatest(blocks, F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)).cast("long") - 1))
    return rows.withColumn("own", own).withColumn("other", other).select(
        *rows.columns, F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")
    )


def by_group(rows: DataFrame, keys: list[str], link) -> DataFrame:
    """src and dst of the links that link(table) finds in each group of rows with equal keys.

    Rows are dealt and sorted by the keys and read as a stream, so a task holds one group at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if sum(p.num_rows for p in parts) > 1:
                found = list(link(pa.Table.from_batches(parts)))
                if found:
                    src, dst = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            change = np.any([v[1:] != v[:-1] for v in values], axis=0)
            starts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            if last is not None and last != tuple(v[0] for v in values):
                yield from close(held)
                held = []
            for start, end in zip(starts, starts[1:]):
                if start:
                    yield from close(held)
                    held = []
                held.append(batch.slice(start, end - start))
            last = tuple(v[-1] for v in values)
        yield from close(held)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src long, dst long")


def link_sets(percent: int):
    """Links between members whose full sets are similar enough: 100 * intersection >= percent * union."""

    def link(group: pa.Table) -> Iterator[tuple[int, int]]:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        # Only shingles of two sets or more can meet; number those and list their holders.
        values, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(code, kind="stable")
        holders, starts = owner[order], np.concatenate([[0], np.cumsum(held)])
        ends = np.cumsum(sizes)
        reached = np.zeros(len(sets), bool)

        def near(at: int, rest: np.ndarray) -> np.ndarray:
            own = code[ends[at] - sizes[at] : ends[at]]
            own = own[held[own] > 1]
            if not len(own):
                return np.zeros(len(rest), bool)
            lengths = held[own]
            places = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            common = np.bincount(holders[places], minlength=len(sets))[rest]
            return 100 * common >= percent * (sizes[rest] + sizes[at] - common)

        for a, b in forest(len(ids), near):
            yield int(ids[a]), int(ids[b])

    return link


def near_duplicates(rows: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles, component_id and kept for every row, by its integer key.

    Rows link if their sets of `words`-word shingles have a Jaccard similarity of at
    least `percent` in 100 (1 to 100); component_id is the smallest key reachable over links,
    and kept marks that row. A null text, or one without words, has 0 shingles and
    links with nothing. Keys must be unique; other columns are not carried.
    """
    signer = Signer(percent)
    described = rows.select(F.col(key).cast("long").alias("id"), describe(F.col(text), words, signer).alias("d")).select("id", "d.*").checkpoint()
    classes = described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    stands = described.join(classes.select("id"), "id", "left_semi").select("id", "n", "signature")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = signer.keys(signer.read(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), found.shape[1])), pa.array(found.ravel())], ["id", "key"])

    listed = stands.select("id", "signature").mapInArrow(keys, "id long, key long")
    sizes = listed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = listed.join(sizes, "key").join(stands.select("id", "signature"), "id")
    met = in_blocks(shared, "key", "id", F.ceil(F.col("members") / BLOCK_SIGNATURES))
    families = component_labels(by_group(met.select("id", "key", "left", "right", "signature"), ["key", "left", "right"], signer.link).distinct())

    members = families.withColumnRenamed("node", "id").join(stands.select("id", "n"), "id").checkpoint()
    extent = members.groupBy("component_id").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))

    def make():
        shingler = Shingler(words)
        return lambda texts: pa.array([shingler.shingles(value).tobytes() for value in texts], pa.binary())

    whole = rows.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(members.join(extent, "component_id"), "id")
    sets = whole.select("id", "component_id", "blocks", text_function(make, "binary")(F.col("text")).alias("shingles"))
    groups = in_blocks(sets, "component_id", "id", F.col("blocks")).select("id", "component_id", "left", "right", "shingles")
    linked = component_labels(by_group(groups, ["component_id", "left", "right"], link_sets(percent)))

    # From a class to its component, then from every row to its class.
    reach = classes.join(linked.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    found = described.select("id", "n", "digest").join(reach, "digest", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
