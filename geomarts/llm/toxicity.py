"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of a lexicon that is learned from the labelled rows
(whole words and word beginnings that mark toxic texts), second-person words near
such hits, capitals, punctuation and obfuscated spellings. The trees' output is
calibrated by isotonic regression on labelled rows that the trees did not see.
Lexicon, trees and calibration are fitted on a bounded sample; every text is
scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.words import WordTable, chunks, text_function

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = {
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "euch", "ihr",
    "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros",
}
#: Digits and signs commonly put for letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, "-": None, "_": None, ".": None})
#: Signs that are cut from both ends of a word before it is looked up.
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…¡¿"
#: Lengths of the word beginnings that the lexicon may hold.
STEMS = (4, 5, 6)
#: Words this close to a lexicon hit count as near it.
NEAR = 5
#: Parts of the labelled sample.
PARTS = 3

FEATURES = [
    "hits", "hit_density", "weight_density", "strongest", "near_second_person", "second_person_density",
    "capital_share", "shouted_share", "punctuation_rate", "exclamation_rate", "obfuscated_rate", "obfuscated_hits", "log_words",
]


@dataclass
class ToxicityModel:
    """Lexicon weights, fitted trees and calibration; without trees every text scores base."""

    lexicon: dict[str, float] = field(default_factory=dict)
    trees: object = None
    calibration: object = None
    base: float = 0.0


def entries(word: str) -> list[str]:
    """What the lexicon may hold of a word: itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class ToxicityFeatures:
    """Features of whole texts, remembering the words it has met."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.table = WordTable(9, self._measure)

    def weight(self, word: str) -> float:
        return max(map(self.lexicon.get, entries(word), [0.0] * 4)) if word else 0.0

    def _measure(self, words: list[str]) -> np.ndarray:
        rows = np.zeros((len(words), 9))
        for row, word in zip(rows, words):
            core = word.strip(EDGES)
            low = core.lower()
            weight = self.weight(low)
            letters = sum(map(str.isalpha, core))
            masked = 0.0
            if letters and letters < len(core):  # signs or digits inside the word
                row[6] = 1
                if not weight:
                    masked = self.weight(low.translate(LOOKALIKES))
            row[0] = weight > 0 or masked > 0
            row[1] = weight or masked
            row[2] = low in SECOND_PERSON
            row[3] = sum(map(str.isupper, core))
            row[4] = letters > 1 and row[3] == letters
            row[5] = len(word) - len(core)
            row[7] = masked > 0
            row[8] = word.count("!")
        return rows

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """A row of FEATURES for each text; all 0 without words."""
        places = self.table.places([text.split() if text else [] for text in texts])
        sums, rows = self.table.sums(places), self.table.rows
        out = np.zeros((len(texts), len(FEATURES)))
        for i, (at, total) in enumerate(zip(places, sums)):
            if not len(at):
                continue
            n, chars, near, strongest = len(at), max(1, len(texts[i])), 0, 0.0
            if total[0]:
                strongest = rows[at, 1].max()
                if total[2]:
                    persons, hits = np.flatnonzero(rows[at, 2]), np.flatnonzero(rows[at, 0])
                    after = np.searchsorted(persons, hits)
                    gap = np.minimum(
                        np.abs(persons[np.minimum(after, len(persons) - 1)] - hits), np.abs(persons[np.maximum(after - 1, 0)] - hits)
                    )
                    near = int((gap <= NEAR).sum())
            out[i] = (
                total[0], total[0] / n, total[1] / n, strongest, near, total[2] / n,
                total[3] / chars, total[4] / n, total[5] / chars, total[8] / chars, total[6] / n, total[7], np.log1p(n),
            )
        return out


def features(rows: DataFrame, text: Column, lexicon: dict[str, float]) -> Column:
    """FEATURES of each text as an array of doubles."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        own = ToxicityFeatures(shared.value)
        return lambda texts: pa.array(list(own.measure(texts)), pa.list_(pa.float64()))

    return text_function(make, "array<double>")(text)


def learn_lexicons(sample: DataFrame, least_texts: int = 4, least_odds: float = 8.0) -> list[dict[str, float]]:
    """Lexicons from labelled texts (text, toxic, part): without part 0, 1 and 2 in turn, and from all.

    A lexicon holds the entries that are at least least_odds times as frequent in
    toxic texts, with the log of that factor. An entry counts once per text and must
    stand in least_texts toxic ones.
    """
    columns = [f"{kind}{part}" for kind in ("clean", "toxic") for part in range(PARTS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Counter() for _ in columns]
        for batch in batches:
            cells, at = np.array(batch.column(1)) * PARTS + np.array(batch.column(2)), 0
            for texts in chunks(batch.column(0)):
                for cell, text in zip(cells[at : at + len(texts)], texts):
                    words = {w.strip(EDGES) for w in set((text or "").lower().split())}
                    found[cell].update({e for w in words if w for e in entries(w)})
                at += len(texts)
        keys = list(set().union(*found))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([f[k] for k in keys], pa.int64()) for f in found)], ["entry", *columns])

    sizes = np.zeros((2, PARTS))
    for row in sample.groupBy("toxic", "part").count().collect():
        sizes[row[0], row[1]] = row[2]
    toxic, clean = (sum(F.col(f"{kind}{part}") for part in range(PARTS)) for kind in ("toxic", "clean"))
    odds = (toxic + 0.5) / (sizes[1].sum() + 1) / ((clean + 0.5) / (sizes[0].sum() + 1))
    rows = (
        sample.select("text", "toxic", "part").mapInArrow(count, "entry string, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("entry").agg(*(F.sum(c).alias(c) for c in columns))
        .where((toxic >= least_texts) & (odds >= least_odds / 2))  # a part less may raise the odds
        .collect()
    )
    counts = np.array([r[1:] for r in rows], float).reshape(-1, 2, PARTS)
    lexicons = []
    for without in (*range(PARTS), None):
        used = [part for part in range(PARTS) if part != without]
        seen, of = counts[:, :, used].sum(axis=2), sizes[:, used].sum(axis=1)
        factor = (seen[:, 1] + 0.5) / (of[1] + 1) / ((seen[:, 0] + 0.5) / (of[0] + 1))
        keep = (seen[:, 1] >= least_texts) & (factor >= least_odds)
        lexicons.append({r["entry"]: float(np.log(f)) for r, f, k in zip(rows, factor, keep) if k})
    return lexicons


def fit_toxicity(rows: DataFrame, labels: DataFrame, key: str, text: str, label: str, most_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most most_rows labelled rows, those whose hashed key is smallest.

    Labels other than 0 and 1 and keys without a row are left out. The features of
    each third of the sample come from a lexicon learned on the others, so that the
    trees meet it as they will on new texts. Two thirds fit the trees and one the
    calibration. Unless both hold both labels, the model scores every text with the
    toxic share.
    """
    spark = rows.sparkSession
    order = F.xxhash64(F.col(key))
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    chosen = known.join(rows.select(key), key, "left_semi").orderBy(order, key).limit(most_rows)
    sample = (
        rows.select(F.col(key), F.col(text).alias("text"))
        .join(F.broadcast(chosen), key)  # most_rows ids at most
        .select("text", "toxic", F.pmod(order, F.lit(PARTS)).cast("int").alias("part"))
        .cache()
    )
    *apart, lexicon = learn_lexicons(sample)
    local = pa.concat_tables(  # most_rows short rows at most
        own.select("part", F.col("toxic").cast("double").alias("label"), features(own, F.col("text"), apart[part]).alias("x")).toArrow()
        for part in range(PARTS)
        for own in [sample.where(F.col("part") == part)]
    )
    sample.unpersist()
    label_of, part_of = np.array(local["label"]), np.array(local["part"])
    base = float(label_of.mean()) if len(label_of) else 0.0
    if any(len(set(label_of[side])) < 2 for side in (part_of < PARTS - 1, part_of == PARTS - 1)):
        return ToxicityModel(lexicon, base=base)
    table = spark.createDataFrame(local).select("part", "label", array_to_vector("x").alias("features")).coalesce(4).cache()
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=3, seed=7, featuresCol="features", labelCol="label").fit(table.where(F.col("part") < PARTS - 1))
    raw = trees.transform(table.where(F.col("part") == PARTS - 1)).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw.coalesce(1))
    table.unpersist()
    return ToxicityModel(lexicon, trees, calibration, base)


def score_toxicity(model: ToxicityModel, rows: DataFrame, text: str, into: str) -> DataFrame:
    """All columns of rows, and the calibrated score from 0 to 1 as column `into`, replacing one of that name."""
    if model.trees is None:
        return rows.withColumn(into, F.lit(model.base))
    carried = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns if c != into)).alias("row"), array_to_vector(features(rows, F.col(f"`{text}`"), model.lexicon)).alias("features"))
    raw = model.trees.transform(carried).select("row", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("row.*", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias(into))
