"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut by the vocabulary's split pattern. A piece that is itself a
vocabulary entry is resolved by a minimal perfect hash: one slot per entry, no
empty slots, one comparison. Other pieces are merged from single bytes: a heap
holds the ranks of neighbouring pairs in a linked list of parts, and the lowest
rank, leftmost first, is merged until none is left.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession

from geomarts.llm.words import MEMO_ENTRIES, text_function

#: Split pattern that belongs to the rank files of this kind of vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

MASK = (1 << 64) - 1
#: Odd multipliers that spread a hash over the slots.
SPREAD, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 entry and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash from byte strings to their ranks.

    Keys fall into buckets; each bucket stores the displacement that sends its
    keys to free slots. Buckets of one key name their slot directly, as -1 - slot.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.buckets = max(1, self.size // 2)
        self.shift = [0] * self.buckets
        self.keys: list[bytes] = [b""] * self.size
        self.ranks = [-1] * self.size
        groups: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in ranks:
            h = xxhash.xxh3_64_intdigest(key)
            groups[h % self.buckets].append((h, key))
        for bucket in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            group = groups[bucket]
            if len(group) < 2:
                break
            shift = 0
            while True:
                slots = [self._slot(h, shift) for h, _ in group]
                if len(set(slots)) == len(slots) and all(self.ranks[s] < 0 for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for slot, (_, key) in zip(slots, group):
                self.keys[slot], self.ranks[slot] = key, ranks[key]
        free = (slot for slot in range(self.size) if self.ranks[slot] < 0)
        for bucket, group in enumerate(groups):
            if len(group) == 1:
                slot, key = next(free), group[0][1]
                self.shift[bucket] = -1 - slot
                self.keys[slot], self.ranks[slot] = key, ranks[key]

    def _slot(self, h: int, shift: int) -> int:
        return ((((h ^ (shift * SPREAD & MASK)) * MIX) & MASK) >> 20) % self.size

    def get(self, key: bytes) -> int:
        """Rank of a key, or -1 if it isn't an entry."""
        if not self.size:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = -1 - shift if shift < 0 else self._slot(h, shift)
        return self.ranks[slot] if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder for one vocabulary; ids are packed as little-endian unsigned 32-bit."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.whole = PerfectHash(ranks)
        self.pattern = pattern
        self.top = max(ranks.values(), default=-1)

    def __getstate__(self):
        return self.whole, self.pattern, self.top

    def __setstate__(self, state):
        self.whole, self.pattern, self.top = state
        self.ranks = dict(zip(self.whole.keys, self.whole.ranks))
        self.bytes_of: list[bytes] = [b""] * (self.top + 1)
        for token, rank in self.ranks.items():
            self.bytes_of[rank] = token
        self.packed = [np.uint32(i).astype("<u4").tobytes() for i in range(self.top + 1)]
        self.find = regex.compile(self.pattern).findall
        self.memo: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed ids of one piece of the split pattern."""
        rank = self.whole.get(piece)
        return self.packed[rank] if rank >= 0 else self._merge(piece)

    def _merge(self, piece: bytes) -> bytes:
        n, ranks = len(piece), self.ranks
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, length = heapq.heappop(heap)
            left = parts[i]
            if left is None or (j := after[i]) >= n or len(left) + len(parts[j]) != length:
                continue  # one of the two has been merged since
            joined = parts[i] = left + parts[j]
            parts[j] = None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(joined + parts[k])) is not None:
                    heapq.heappush(heap, (rank, i, length + len(parts[k])))
            if (h := before[i]) >= 0 and (rank := ranks.get(parts[h] + joined)) is not None:
                heapq.heappush(heap, (rank, h, length + len(parts[h])))
        return b"".join(self.packed[ranks[part]] for part in parts if part is not None)

    def _fresh(self, text: str) -> bytes:
        done, pieces = [], self.pieces
        for piece in self.find(text):
            if (ids := pieces.get(piece)) is None:
                if len(pieces) > MEMO_ENTRIES:
                    pieces.clear()
                ids = pieces[piece] = self.encode_piece(piece.encode("utf-8", "replace"))
            done.append(ids)
        return b"".join(done)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; empty for null.

        The pattern always cuts before a space that a non-space follows, so such
        stretches are encoded one by one and remembered.
        """
        if not text:
            return b""
        first, *rest = text.split(" ")
        memo = self.memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        for word in set(rest).difference(memo):
            if not word or word[0].isspace():  # a longer run of white space, which the pattern cuts as a whole
                return self._fresh(text)
            memo[word] = self._fresh(" " + word)
        return self._fresh(first) + b"".join(map(memo.__getitem__, rest))

    def decode(self, packed: bytes) -> bytes:
        """Bytes that packed ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_digest(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct of a text's token count and the SHA-256 of its packed ids and of the bytes they decode to.

    Null counts as the empty text. The vocabulary is of fixed size and broadcast once.
    """
    model = spark.sparkContext.broadcast(ByteBpe(ranks))

    def make():
        bpe = model.value

        def apply(texts: Iterable[str | None]) -> pa.Array:
            ids = [bpe.encode(text) for text in texts]
            return pa.StructArray.from_arrays(
                [
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string()),
                ],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return apply

    return text_function(make, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def encode_ids(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text as an array of int; an empty array for null."""
    model = spark.sparkContext.broadcast(ByteBpe(ranks))

    def make():
        bpe = model.value
        kind = pa.list_(pa.int32())
        return lambda texts: pa.array([np.frombuffer(bpe.encode(text), "<u4").astype("i4") for text in texts], kind)

    return text_function(make, "array<int>")(text)
