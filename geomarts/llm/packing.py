"""Pack tokenized examples into training sequences under several limits at once.

Each example is a vector: its tokens, one segment, and the tokens that bear loss
(prompt tokens don't). A sequence has a limit for each. Sequences are filled one
at a time: of the waiting examples that still fit, the one with the largest dot
product with the room left goes in, so that no limit is used up early while
another has much room. Text may be cut; instruction examples may be kept whole.

Every task packs the rows that it reads, with a bounded number waiting, so no row
is shuffled and no group forms, however often a source or a text repeats.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from geomarts.llm.words import MEMO_ENTRIES, chunks


@dataclass(frozen=True)
class Limits:
    """Limits of a sequence, and how examples may be cut.

    least_piece: shortest piece that a cut may make to fill a sequence; 0 keeps
    examples whole unless they exceed a limit by themselves.
    """

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    least_piece: int = 8


#: Any number of texts may share a sequence.
PLAIN_TEXT = Limits(segments=2048)


class LetterMerges:
    """Ids of lower-case Latin words by the vocabulary's merges, without its normalizer and splitter.

    The vocabulary marks the last byte of a word. Latin words use so few byte values that
    their last bytes can take unused ones, which lets a plain byte-pair encoder do the work.
    """

    #: Letters that are the same in lower case everywhere and never join a neighbour.
    WORD = re.compile("[a-zß-öø-įı-ſ]+")
    LAST = bytes([*range(97, 123), *range(128, 192)])
    BYTES = frozenset([*LAST, 0xC3, 0xC4, 0xC5])
    #: The byte that stands for each last byte.
    END = {byte: bytes([i]) for i, byte in enumerate(LAST)}

    def __init__(self, vocabulary: str, mark: str = "</w>"):
        import tiktoken

        # Such files show each byte as a character: printable ones as themselves, the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {}
        for token, number in json.loads(vocabulary)["model"]["vocab"].items():
            ended = token.endswith(mark)
            own = bytes(map(byte_of.__getitem__, token.removesuffix(mark)))
            if own and self.BYTES.issuperset(own) and (not ended or own[-1] in self.END):
                ranks[own[:-1] + self.END[own[-1]] if ended else own] = number
        self.merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def ids(self, word: bytes) -> list[int]:
        return self.merge(word[:-1] + self.END[word[-1]])


class WordEncoder(dict):
    """Token ids of whole texts from a vocabulary that drops white space, remembering words.

    White space always ends a piece of such a vocabulary, so each word's ids stand alone.
    Maps a word, with A-Z in lower case, to its packed little-endian unsigned 32-bit ids.
    Sent as a broadcast variable, an encoder serves all tasks of a worker, and so does its memory.
    """

    #: Lead bytes of combining marks, which might join an ASCII letter only in lower case.
    MARKS = re.compile(rb"[\xcc\xcd]")
    #: ASCII signs.
    SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
    #: Words remembered before a worker starts afresh; about 200 MB.
    MOST_WORDS = 2 * MEMO_ENTRIES

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.model = self.letters = None

    def __reduce__(self):
        return WordEncoder, (self.vocabulary,)

    def _encode(self, text: str) -> bytes:
        """Ids of any text by the vocabulary's own steps."""
        if self.model is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_str(self.vocabulary)
            self.model.encode_special_tokens = True  # their names in a text are ordinary text
        return array("I", self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(self.SIGNS)
        if word.isalpha():
            ids = self._letters(word)
        elif core != word and (core[-1:].isalnum() or LetterMerges.WORD.fullmatch(core.decode()[-1:].lower())):
            # Signs after such a letter or digit are a piece of their own.
            ids = self[core] + self[word[len(core) :]]
        elif LetterMerges.WORD.fullmatch(lower := word.decode().lower()):
            ids = self._letters(lower.encode())
        else:
            ids = self._encode(word.decode()) if word else b""
        self[word] = ids
        return ids

    def _letters(self, word: bytes) -> bytes:
        self.letters = self.letters or LetterMerges(self.vocabulary)
        return array("I", self.letters.ids(word)).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; null counts as empty."""
        if len(self) > self.MOST_WORDS:
            self.clear()
        out = []
        for text in texts:
            # The vocabulary lower-cases, so A-Z can go first.
            raw = text.encode("utf-8", "replace").lower().replace(b"\n", b" ") if text else b""
            marked = not raw.isascii() and self.MARKS.search(raw)
            out.append(self._encode(text.encode("utf-8", "replace").decode()) if marked else b"".join(map(self.__getitem__, raw.split(b" "))))
        return out


class Packer:
    """Sequences of one task; take() and finish() yield the pieces of each closed sequence.

    A piece is (id, start, length, sequence, offset, ids, document tokens).
    """

    #: Examples that wait for a place before sequences are filled.
    WAITING = 512

    def __init__(self, limits: Limits, task: int):
        self.limits, self.sequence = limits, task << 32
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.items: list[tuple] = []  # id, packed ids, start, length, prompt tokens of the whole example

    @staticmethod
    def _loss(start: int, length: int, prompt: int) -> int:
        return max(0, start + length - max(start, prompt))

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, ids, start, length, _ in pieces:
            yield key, start, length, self.sequence, offset, ids[4 * start : 4 * (start + length)], len(ids) // 4
            offset += length
        self.sequence += 1

    def take(self, key, ids: bytes, prompt: int) -> Iterator[tuple]:
        """Add an example; what exceeds a sequence by itself fills sequences of its own."""
        start, total = 0, len(ids) // 4
        while total - start > self.limits.tokens or self._loss(start, total - start, prompt) > self.limits.loss_tokens:
            length = min(total - start, self.limits.tokens)
            length -= max(0, self._loss(start, length, prompt) - self.limits.loss_tokens)
            yield from self._close([(key, ids, start, length, prompt)])
            start += length
        if total > start:
            self.items.append((key, ids, start, total - start, prompt))
        if len(self.items) >= 2 * self.WAITING:
            yield from self._fill(self.WAITING)

    def finish(self) -> Iterator[tuple]:
        """Place everything that still waits."""
        yield from self._fill(0)

    def _fill(self, leave: int) -> Iterator[tuple]:
        """Fill sequences until at most `leave` examples wait."""
        items, limits, caps = self.items, self.limits, self.caps
        size = np.array([(x[3], 1, self._loss(*x[2:])) for x in items], float).reshape(-1, 3)
        waiting, left = np.ones(len(items), bool), len(items)
        while left > leave:
            room, chosen = caps.copy(), []
            while left:
                fits = waiting & (size <= room).all(axis=1)
                if not fits.any():
                    break
                pick = int(np.where(fits, (size / caps) @ (room / caps), -1.0).argmax())
                chosen.append(items[pick])
                room -= size[pick]
                waiting[pick], left = False, left - 1
            if left and limits.least_piece and room[1] >= 1 and (cut := int(min(room[0], room[2]))) >= limits.least_piece:
                pick = int(np.where(waiting, size[:, 0], -1.0).argmax())  # the longest keeps long pieces
                key, ids, start, length, prompt = items[pick]
                chosen.append((key, ids, start, cut, prompt))
                items[pick] = (key, ids, start + cut, length - cut, prompt)
                size[pick] = (length - cut, 1, self._loss(start + cut, length - cut, prompt))
            if not left and limits.least_piece:
                yield from self._tail(chosen)
            else:
                yield from self._close(chosen)
        self.items = [x for x, w in zip(items, waiting) if w]

    def _tail(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Cut the last sequence at powers of two, which need no padding."""
        total = sum(x[3] for x in pieces)
        while total:
            room = 1 << (total.bit_length() - 1) if total < self.limits.tokens else total
            total, part = total - room, []
            while room:
                key, ids, start, length, prompt = pieces.pop(0)
                cut = min(room, length)
                part.append((key, ids, start, cut, prompt))
                room -= cut
                if cut < length:
                    pieces.insert(0, (key, ids, start + cut, length - cut, prompt))
            yield from self._close(part)


def pack_texts(
    rows: DataFrame,
    key: str,
    text: str,
    vocabulary: str,
    prompt: str | None = None,
    last_id: int | None = None,
    limits: Limits = Limits(),
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of packed sequences, one row each, covering every token of every row once.

    vocabulary: text of a tokenizer file. prompt: column with text before `text`
    that bears no loss. last_id: id put after each text. with_ids: also return the
    ids themselves (token_ids, packed little-endian). Null and empty texts have only
    last_id, or no piece without one. Other columns are not carried. Sequence ids
    are unique but not gapless.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(WordEncoder(vocabulary))
    end = b"" if last_id is None else np.uint32(last_id).astype("<u4").tobytes()
    key_type = rows.schema[key].dataType.simpleString()
    first = F.col(prompt) if prompt else F.lit(None).cast("string")
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared.value, Packer(limits, TaskContext.get().partitionId())
        kind = None

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            keys, starts, lengths, sequences, offsets, ids, totals = zip(*pieces)
            numbers = [starts, lengths, [zlib.crc32(x) for x in ids], totals, sequences, offsets]
            arrays = [pa.array(keys, kind), *(pa.array(x, pa.int64()) for x in numbers)]
            return pa.RecordBatch.from_arrays(
                arrays + ([pa.array(ids, pa.binary())] if with_ids else []), ["id", *columns] + ["token_ids"] * with_ids
            )

        for batch in batches:
            kind, at = batch.column(0).type, 0
            for texts in chunks(batch.column(1)):
                keys = batch.column(0).slice(at, len(texts)).to_pylist()
                heads = [b""] * len(texts)
                if prompt:
                    heads = encoder.encode(batch.column(2).slice(at, len(texts)).to_pylist())
                at += len(texts)
                done = []
                for k, head, ids in zip(keys, heads, encoder.encode(texts)):
                    done += packer.take(k, head + ids + end, len(head) // 4)
                if done:
                    yield batch_of(done)
        if done := list(packer.finish()):
            yield batch_of(done)

    schema = f"id {key_type}, " + ", ".join(f"{x} long" for x in columns) + ", token_ids binary" * with_ids
    packed = rows.select(F.col(key).alias("id"), F.col(text).alias("text"), first.alias("prompt")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", key)
