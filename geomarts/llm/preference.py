"""Quality scores learned from preferences between documents (Bradley-Terry).

Every pair of a good and a poor document is a contest that the good one should win.
The chance that document a beats b is the logistic function of score(a) - score(b),
and a score is a weighted sum of a document's features. So the weights follow from
logistic regression, without a constant, on the differences of the pairs' features.

A score says only which of two documents is better. The line between good and poor is
a quantile of the labelled documents' scores, the one that misjudges fewest of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.words import WordTable, text_function

#: Usual words added to a text when shares are taken, so that the words of a short text say little.
SMOOTHING = 20
#: Signs of ordinary prose.
PROSE = set(".,;:?'\"()-’‘“”«»„…¡¿")

FEATURES = [
    "signs", "bare_signs", "exclamations", "digits", "capitals", "shouted", "stops", "long_words", "short_words", "letters",
    "neighbours_repeat", "words_repeat", "lines_repeat",
]


@dataclass
class PreferenceModel:
    """Weights of FEATURES, usual shares and the score that parts good from poor; without weights all texts score `base`."""

    weights: np.ndarray | None
    usual: np.ndarray | None = None
    line: float = 0.0
    base: float = 1.0


class QualityFeatures:
    """Features of whole texts, remembering the words it has met."""

    def __init__(self):
        self.table = WordTable(10, self._measure)

    @staticmethod
    def _measure(words: list[str]) -> np.ndarray:
        rows = np.zeros((len(words), 10))
        for row, word in zip(rows, words):
            letters, digits, capitals = (sum(map(test, word)) for test in (str.isalpha, str.isdigit, str.isupper))
            odd = sum(not c.isalnum() and c not in PROSE for c in word)
            row[:] = (
                odd > 0, not letters + digits, "!" in word, digits > 0, capitals / len(word), letters > 1 and capitals == letters,
                word[-1] in ".?!", len(word) > 20, len(word) < 3, letters / len(word),
            )
        return rows

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """Words of each text, and how many of them show each of FEATURES."""
        places = self.table.places([text.split() if text else [] for text in texts])
        out = np.zeros((len(texts), 1 + len(FEATURES)))
        out[:, 1:-3] = self.table.sums(places)
        for row, at, text in zip(out, places, texts):
            if len(at):
                lines = text.split("\n")
                row[0] = len(at)
                row[-3:] = (at[1:] == at[:-1]).sum(), len(at) - len(np.unique(at)), (len(lines) - len(set(lines))) * len(at) / len(lines)
        return out


def shares(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Features of texts from their counts; roots, as small shares differ most."""
    return np.sqrt((counts[:, 1:] + SMOOTHING * usual) / (counts[:, :1] + SMOOTHING))


def fit_preference(rows: DataFrame, labels: DataFrame, key: str, text: str, label: str, most_rows: int = 12_000, contests: int = 8) -> PreferenceModel:
    """Fit on at most most_rows labelled rows, those whose hashed key is smallest, label 1 for good and 0 for poor.

    Other labels and keys without a row are left out; a key with both labels is good. Each row of
    the rarer label meets `contests` rows of the other. With one label only, or none, every text
    gets the same score: the share of good rows.
    """
    order = F.xxhash64(F.col(key))
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(F.col(label).cast("int")).alias("good"))
    chosen = known.join(rows.select(key), key, "left_semi").orderBy(order, key).limit(most_rows)

    def make():
        own = QualityFeatures()
        return lambda texts: pa.array(list(own.measure(texts)), pa.list_(pa.float64()))

    sample = (  # most_rows short rows at most
        rows.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), key)
        .select("good", order.alias("order"), text_function(make, "array<double>")(F.col("text")).alias("counts")).toArrow().sort_by("order")
    )
    good = np.array(sample["good"], int)
    sides = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    if not all(map(len, sides)):
        return PreferenceModel(None, base=float(good.max(initial=0)) if len(good) else 1.0)
    counts = np.array(sample["counts"].to_pylist())
    usual = counts[sides[0], 1:].sum(axis=0) / max(1, counts[sides[0], 0].sum())
    x = shares(counts, usual)
    rng, size = np.random.default_rng(7), contests * min(map(len, sides))
    better, worse = (rng.permutation(np.resize(side, size)) for side in sides)
    won = rng.integers(0, 2, size)  # which of the two comes first is a coin toss, so that both outcomes occur
    pairs = pa.table({"label": won.astype(float), "x": list((x[better] - x[worse]) * (2 * won - 1)[:, None])})
    contest = rows.sparkSession.createDataFrame(pairs).select("label", array_to_vector("x").alias("features")).coalesce(4)
    weights = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(contest).coefficients.toArray()
    return PreferenceModel(weights, usual, best_line(x @ weights, good))


def best_line(scores: np.ndarray, good: np.ndarray) -> float:
    """The quantile of the scores with the fewest poor rows above and good rows below it."""
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    wrong = np.concatenate([[0.0], np.cumsum(good)]) + np.concatenate([np.cumsum((1 - good)[::-1])[::-1], [0.0]])
    wrong[1:-1][scores[1:] == scores[:-1]] = np.inf  # equal scores stay together
    at = int(np.argmin(wrong))
    return float(scores[max(0, at - 1) : at + 1].mean())


def score(model: PreferenceModel, rows: DataFrame, text: Column, cut: float = 0.5) -> Column:
    """Score from 0 to 1 of each text: its chance to win against a document on the line, moved so that the line is at `cut`.

    A null or empty text scores like one of usual words.
    """
    if model.weights is None:
        return F.lit(model.base)
    shared = rows.sparkSession.sparkContext.broadcast((model.weights, model.usual, model.line - np.log(cut / (1 - cut))))

    def make():
        own, (weights, usual, line) = QualityFeatures(), shared.value
        return lambda texts: pa.array(1 / (1 + np.exp(np.clip(line - shares(own.measure(texts), usual) @ weights, -500, 500))), pa.float64())

    return text_function(make, "double")(text)
