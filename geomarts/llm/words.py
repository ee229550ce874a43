"""Helpers shared by the text operators: word splitting, seeded splits, per-worker memory.

Words are runs of anything but ASCII white space, after A-Z is lower-cased.
Working on UTF-8 bytes gives exactly that: bytes.lower() touches only A-Z and
bytes.split() cuts only at ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Entries a worker's memo may hold before it starts afresh; about 100 MB of short words.
MEMO_ENTRIES = 600_000
#: Texts handed to a batch function at once hold about this many characters, or are a single text.
CHUNK_CHARS = 4_000_000


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as lower-case UTF-8; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, 0 to folds - 1, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def chunks(values: pa.Array) -> Iterator[list]:
    """Python values of an Arrow array in order, a few million characters at a time."""
    part, size = [], 0
    for value in values:
        value = value.as_py()
        part.append(value)
        size += len(value) if value else 0
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def text_function(make: Callable[[], Callable[[list], pa.Array]], returns: str) -> Callable[[Column], Column]:
    """A column function from texts to values that builds its state once per task.

    make() runs in the Python worker and returns a function from a list of texts
    (nulls as None) to an Arrow array of equal length.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            done = [apply(part) for part in chunks(batch)]
            yield pa.concat_arrays(done) if done else apply([])

    evaluate.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(evaluate, returns)


class WordTable:
    """Rows of numbers for words, measured once per word and summed per text.

    measure() gets a list of new words and returns an array with a row for each.
    """

    def __init__(self, width: int, measure: Callable[[list], np.ndarray], kind: str = "f4"):
        self.width, self.measure, self.kind = width, measure, kind
        self._empty()

    def _empty(self) -> None:
        self.place: dict[str | bytes, int] = {}
        self.rows = np.zeros((0, self.width), self.kind)

    def places(self, texts: list[list]) -> list[np.ndarray]:
        """Row numbers of each text's words; valid until the next call."""
        if len(self.place) > MEMO_ENTRIES:
            self._empty()
        if new := list(set().union(*texts).difference(self.place)):
            self.place.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.concatenate([self.rows, self.measure(new).astype(self.kind)])
        find = self.place.__getitem__
        return [np.fromiter(map(find, words), np.int64, len(words)) for words in texts]

    def sums(self, places: list[np.ndarray]) -> np.ndarray:
        """Sum of the rows of each text."""
        total = np.zeros((len(places), self.width))
        for i, at in enumerate(places):
            if len(at):
                total[i] = self.rows[at].sum(axis=0, dtype="f8")
        return total
