"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model over the letters of its
words. A text goes to the language whose model gives the lowest cross-entropy
per character. Texts that no language explains as well as it explains nearly all
of its own held-back texts are rejected.

The models are fitted on a bounded sample of labelled rows; every text is scored
whole. N-grams are stored as sorted arrays of 60-bit hashes, one per length,
beside a matrix with a column per language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.words import WordTable, chunks, text_function

#: Characters of the longest n-gram. Each takes 12 bits of a hash.
ORDER = 4
#: What Kneser-Ney takes off every count.
DISCOUNT = 0.75
#: Probability mass, shared by all characters, that keeps unseen ones possible.
UNSEEN = 1.0 / 4096


def letters(word: str) -> str:
    """The letters and marks of a lower-cased word; digits and punctuation tell no language."""
    return word if word.isalpha() else "".join(c for c in word if c.isalpha() or "̀" <= c <= "ͯ")


def codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed characters of the words, each closed by a space, and each character's place in its word."""
    text = " ".join([*words, ""])
    code = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    code = (code ^ (code >> 12)) & 4095
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    return code, np.arange(len(code)) - np.repeat(starts, ends - starts)


def grams(code: np.ndarray, place: np.ndarray, order: int) -> np.ndarray:
    """Hash of the n-gram that ends at each character; a word is led by a space, and -1 marks what would reach beyond."""
    space = (32 ^ (32 >> 12)) & 4095
    key = np.zeros(len(code), np.int64)
    for back in range(order - 1, -1, -1):
        past = np.roll(code, back)
        key = (key << 12) | np.where(place >= back, past, space)
    return np.where(place >= order - 2, key, -1)


@dataclass
class CharacterModels:
    """Models of all languages; tables[n] holds sorted hashes, discounted shares and back-off weights of length n + 1."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    sharpness: float = 10.0
    limits: np.ndarray | None = None

    @staticmethod
    def fit(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> "CharacterModels":
        """From each language's distinct longest n-grams and their counts."""
        names = sorted(counts)
        by_order: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
        for name in names:
            keys, count = counts[name]
            for order in range(ORDER, 0, -1):
                by_order[order - 1].append((keys, count))
                # Shorter n-grams count how many different characters precede them.
                keys, count = np.unique(keys & ((1 << 12 * (order - 1)) - 1), return_counts=True)
        tables = []
        for order in range(ORDER):
            keys = np.unique(np.concatenate([k for k, _ in by_order[order]] + [np.zeros(0, np.int64)]))
            share, weight = np.zeros((len(keys), len(names)), "f4"), None
            for column, (own, count) in enumerate(by_order[order]):
                context, at = np.unique(own >> 12, return_inverse=True)
                total = np.bincount(at, count)
                share[np.searchsorted(keys, own), column] = np.maximum(count - DISCOUNT, 0) / total[at]
                if order:  # what the discount leaves belongs to the context, an n-gram one shorter
                    spared = np.bincount(at, np.minimum(count, DISCOUNT)) / total
                    shorter, _, weights = tables[order - 1]
                    if len(shorter):
                        place = np.minimum(np.searchsorted(shorter, context), len(shorter) - 1)
                        known = shorter[place] == context
                        weights[place[known], column] = spared[known]
            weight = np.ones_like(share)
            tables.append((keys, share, weight))
        return CharacterModels(names, tables)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, with the number of characters as the last column."""
        code, place = codes(words)
        p = np.full((len(code), len(self.languages)), UNSEEN, "f4")
        previous = None
        for order, (keys, share, weight) in enumerate(self.tables, 1):
            if not len(keys):
                break
            gram = grams(code, place, order)
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            seen = keys[at] == gram
            reach = (gram >= 0)[:, None]
            if previous is None:
                p = np.where(seen[:, None], share[at], 0) * (1 - UNSEEN) + UNSEEN / 16
            else:
                # The context of a character is the shorter n-gram that ends one before it.
                back = np.where(previous[0][:, None], self.tables[order - 2][2][previous[1]], 1.0)
                p = np.where(reach, np.where(seen[:, None], share[at], 0) + back * p, p)
            shifted_seen, shifted_at = np.roll(seen, 1), np.roll(at, 1)
            if order == 1:  # the space that leads a word
                space = np.searchsorted(keys, 32)
                has = space < len(keys) and keys[min(space, len(keys) - 1)] == 32
                shifted_seen = np.where(place == 0, has, shifted_seen)
                shifted_at = np.where(place == 0, min(space, len(keys) - 1), shifted_at)
            else:
                shifted_seen = np.where(place == 0, False, shifted_seen)
            previous = shifted_seen, shifted_at
        starts = np.flatnonzero(place == 0)
        sums = np.add.reduceat(np.log(p), starts, axis=0)
        return np.concatenate([sums, np.diff([*starts, len(code)])[:, None]], axis=1).astype("f4")


class LanguageScorer:
    """Scores whole texts, remembering the words it has met."""

    def __init__(self, models: CharacterModels):
        self.models = models
        self.table = WordTable(len(models.languages) + 1, self._measure)

    def _measure(self, words: list[str]) -> np.ndarray:
        bare = [letters(word) for word in words]
        spelled = sorted({w for w in bare if w})
        scores = np.zeros((len(spelled) + 1, self.table.width), "f4")  # the last row: no letter, no say
        if spelled:
            scores[:-1] = self.models.word_scores(spelled)
        index = {w: i for i, w in enumerate(spelled)}
        return scores[[index.get(w, -1) for w in bare]]

    def entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in each language, and the number of characters; 0 for texts without letters."""
        total = self.table.sums(self.table.places([text.lower().split() if text else [] for text in texts]))
        size = total[:, -1]
        return -total[:, :-1] / np.maximum(size, 1)[:, None], size

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language (-1: no letter), confidence from 0 to 1, and whether the text is rejected."""
        models = self.models
        if not models.languages:
            none = np.zeros(len(texts))
            return none.astype(int) - 1, none, none == 0
        entropy, size = self.entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        share = 1 / np.exp(-models.sharpness * (entropy - lowest[:, None])).sum(axis=1)
        limit = models.limits[best] if models.limits is not None else np.inf
        # Short texts vary more; the allowance shrinks with the square root of the length.
        rejected = (size == 0) | (lowest > limit + 4.0 / np.sqrt(np.maximum(size, 1)))
        return np.where(size > 0, best, -1), np.where(size > 0, share, 0.0), rejected


def fit_languages(rows: DataFrame, text: str, language: str, key: str, per_language: int = 2000) -> CharacterModels:
    """Models of every language in labelled rows.

    At most per_language rows of each language are used, those whose hashed key is
    smallest, whole. A fifth of them is held back to set the confidence and the
    rejection limit. Rows with a null text or language are left out; no labelled
    row gives models without languages, which know no text.
    """
    labelled = rows.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    order = F.xxhash64(F.col(key))
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(language)).count().collect()}
    if not counts:
        return CharacterModels([], [])
    # A margin over the wanted share; the bound itself is kept below.
    wanted = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, 1.1 * per_language / n)))])
    position = (order.bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))).alias("position")
    sample = (
        labelled.where(position < wanted[F.col(language)])
        .select(F.col(language).alias("language"), F.col(text).alias("text"), order.alias("order"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for texts in chunks(batch.column(1)):
                for name, value in zip(names[at : at + len(texts)], texts):
                    found.setdefault(name, Counter()).update(value.lower().split())
                at += len(texts)
        for name, words in found.items():
            bare: Counter = Counter()
            for word, n in words.items():
                if spelled := letters(word):
                    bare[spelled] += n
            if bare:
                code, place = codes(list(bare))
                weight = np.repeat(list(bare.values()), [len(w) + 1 for w in bare])
                gram = grams(code, place, ORDER)
                keys, at = np.unique(gram, return_inverse=True)
                total = np.bincount(at, weight).astype("i8")
                keep = keys >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * int(keep.sum()), pa.string()), pa.array(keys[keep]), pa.array(total[keep])],
                    ["language", "gram", "n"],
                )

    learn = sample.where(F.col("order") % 5 != 0).select("language", "text")
    table = learn.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    grid = table.toArrow().to_pandas()
    models = CharacterModels.fit({k: (g["gram"].to_numpy(), g["n"].to_numpy()) for k, g in grid.sort_values("gram").groupby("language")})
    return calibrate(models, sample.where(F.col("order") % 5 == 0).select("language", "text"))


def calibrate(models: CharacterModels, held_back: DataFrame) -> CharacterModels:
    """Set the confidence's sharpness and each language's rejection limit from labelled texts not used for counting."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(models)
        for batch in batches:
            parts = [scorer.entropy(texts) for texts in chunks(batch.column(1))]
            entropy = np.concatenate([x for x, _ in parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(entropy), pa.list_(pa.float64())), pa.array(np.concatenate([n for _, n in parts]))],
                ["language", "entropy", "size"],
            )

    rows = held_back.mapInArrow(measure, "language string, entropy array<double>, size double").toArrow().to_pandas()
    rows = rows[rows["size"] > 0]
    models.limits = np.full(len(models.languages), np.inf)
    if not len(rows):
        return models
    entropy = np.stack(rows["entropy"])
    truth = rows["language"].map({name: i for i, name in enumerate(models.languages)}).to_numpy()
    known = ~np.isnan(truth.astype(float))
    entropy, truth, size = entropy[known], truth[known].astype(int), rows["size"].to_numpy()[known]

    def loss(sharpness: float) -> float:
        x = -sharpness * entropy
        return float(np.mean(np.log(np.exp(x - x.max(axis=1, keepdims=True)).sum(axis=1)) + x.max(axis=1) - x[np.arange(len(x)), truth]))

    models.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0, 40.0), key=loss) if len(truth) else models.sharpness
    for i in range(len(models.languages)):
        own = entropy[(truth == i) & (size >= 50), i]
        if len(own) >= 20:
            # Beyond the worst of its own texts, by as much as that one is from the middle.
            models.limits[i] = 2 * own.max() - np.median(own)
    return models


def identify(models: CharacterModels, rows: DataFrame, text: Column) -> Column:
    """Struct of language (`und` if the text is null or has no letter), score from 0 to 1, and rejected."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def make():
        scorer = LanguageScorer(shared.value)
        names = np.array([*shared.value.languages, "und"], object)

        def apply(texts: list) -> pa.Array:
            best, share, rejected = scorer.judge(texts)
            return pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.clip(share, 0, 1), pa.float64()), pa.array(rejected.astype(bool))],
                ["language", "score", "rejected"],
            )

        return apply

    return text_function(make, "language string, score double, rejected boolean")(text)
