"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class given the words before it, times
that of the word within its class. Classes are fixed by spelling, so unseen words
have one too. The class factor is a softmax over hashed n-gram and skip features,
trained by gradient steps on all training texts: each task steps through its own
texts, and the weights of all tasks are averaged, each feature by how often a task
met it. The word factor has one feature, the word itself, whose best weights are
the smoothed relative counts; no gradient is needed there.

Counts of frequent words travel to every task; there are at most HOT_WORDS of them.
All other words are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.words import WordTable, chunks, split_words

#: Classes, a power of two; the last is the end of a text.
CLASSES = 32
#: Rows of the weight table, and parts in which tasks hand it over.
BUCKETS, PARTS = 1 << 15, 128
#: Words whose counts are sent to every task, and those that are features by themselves; others count as their class.
HOT_WORDS, OWN_FEATURE = 200_000, 8192
#: Tokens of a gradient step, and its size.
STEP_TOKENS, STEP = 2048, 0.5
#: Distinct words that a counting task holds before it hands them on.
COUNTED_WORDS = 400_000

END = b"\n"  # no word holds white space
#: Word places before the predicted one that make up each feature.
FEATURES = ((1,), (2,), (3,), (1, 2))


def word_hash(word: bytes) -> int:
    """Signed 64-bit hash of a word."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def word_class(word: bytes) -> int:
    """Class by the last letters of a word, without a closing mark."""
    if word == END:
        return CLASSES - 1
    return xxhash.xxh32_intdigest(word.rstrip(b".,;:!?#$%&*")[-3:], 5) % (CLASSES - 1)


class Reader:
    """Turns texts into class, feature and count arrays, remembering words."""

    def __init__(self, hot: tuple[np.ndarray, np.ndarray]):
        self.hashes, self.counts = hot  # sorted by hash
        rank = np.argsort(np.argsort(-self.counts, kind="stable"), kind="stable")
        self.own = np.where(rank < OWN_FEATURE, rank + CLASSES, -1)
        self.table = WordTable(4, self._measure, "i8")

    def _measure(self, words: list[bytes]) -> np.ndarray:
        hashes = np.array([word_hash(w) for w in words], "i8")
        classes = np.array([word_class(w) for w in words], "i8")
        feature, count = classes, np.full(len(words), -1, "i8")
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            count = np.where(known, self.counts[at], -1)
            feature = np.where(known & (self.own[at] >= 0), self.own[at], classes)
        return np.stack([hashes, classes, feature, count], axis=1)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Rows (hash, class, feature, count or -1) of all tokens, and the number of tokens of each text."""
        places = self.table.places([split_words(text) + [END] for text in texts])
        return self.table.rows[np.concatenate(places)], np.array([len(p) for p in places])

    @staticmethod
    def features(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Weight-table rows that speak for each token, one column per feature."""
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        past = {back: np.where(place >= back, np.roll(tokens[:, 2], back) + 1, 0) for back in (1, 2, 3)}
        columns = []
        for number, backs in enumerate(FEATURES):
            mixed = np.full(len(tokens), number + 1, np.uint64)
            for back in backs:
                mixed = (mixed ^ past[back].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(31)
            columns.append((mixed % np.uint64(BUCKETS)).astype(np.int64))
        return np.stack(columns, axis=1)


def class_scores(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Score of every class for each row of features, the highest being 0."""
    scores = weights.take(features[:, 0], axis=0) + bias
    for column in features.T[1:]:
        scores += weights.take(column, axis=0)
    highest = scores
    while highest.shape[1] > 1:  # halves against each other: much faster than max() along short rows
        half = highest.shape[1] // 2
        highest = np.maximum(highest[:, :half], highest[:, half:])
    scores -= highest
    return scores


def class_log_probabilities(weights: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log probability of one class for each row of features."""
    scores = class_scores(weights, bias, features)
    chosen = scores[np.arange(len(classes)), classes]
    return chosen - np.log(np.exp(scores) @ np.ones(CLASSES, scores.dtype))


def sums_of_groups(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of rows; runs of one row, the most common, are only copied."""
    sums = rows.take(starts, axis=0)
    longer = sizes > 1
    if longer.any():
        inside = np.repeat(longer, sizes)
        ends = np.cumsum(sizes[longer])
        sums[longer] = np.add.reduceat(rows[inside], ends - sizes[longer], axis=0)
    return sums


class Trainer:
    """Gradient steps of one task, each row of weights with its own shrinking step size."""

    def __init__(self, bias: np.ndarray):
        self.bias = bias
        self.weights = np.zeros((BUCKETS, CLASSES), "f4")
        self.slope = np.full(BUCKETS, 1e-3, "f4")
        self.met = np.zeros(BUCKETS, "f4")

    def step(self, features: np.ndarray, classes: np.ndarray) -> None:
        error = np.exp(class_scores(self.weights, self.bias, features))
        error /= (error @ np.ones(CLASSES, error.dtype))[:, None]
        error[np.arange(len(classes)), classes] -= 1
        for column in features.T:
            order = np.argsort(column.astype(np.uint16), kind="stable")
            rows = column[order]
            starts = np.concatenate([[0], np.flatnonzero(rows[1:] != rows[:-1]) + 1])
            rows, sizes = rows[starts], np.diff(starts, append=len(order))
            gradient = sums_of_groups(error.take(order, axis=0), starts, sizes)
            self.met[rows] += sizes
            slope = self.slope[rows] + np.einsum("ij,ij->i", gradient, gradient)
            self.slope[rows] = slope
            gradient *= (STEP / len(FEATURES) / np.sqrt(slope))[:, None]
            self.weights[rows] = self.weights.take(rows, axis=0) - gradient


def count_words(rows: DataFrame, text: str) -> DataFrame:
    """hash, class and n of every distinct token of the texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def hand_on() -> pa.RecordBatch:
            words = list(found)
            columns = [pa.array([f(w) for w in words], pa.int64()) for f in (word_hash, word_class, found.__getitem__)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["hash", "class", "n"])

        for batch in batches:
            for texts in chunks(batch.column(0)):
                for value in texts:
                    found.update(split_words(value))
                found[END] += len(texts)
                if len(found) > COUNTED_WORDS:
                    yield hand_on()
        if found:
            yield hand_on()

    counted = rows.select(F.col(text).alias("text")).mapInArrow(count, "hash long, class long, n long")
    return counted.groupBy("hash").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def train_classes(rows: DataFrame, text: str, hot, bias: np.ndarray) -> np.ndarray:
    """Weights averaged over the tasks that train on the texts."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((hot, bias))
    size = BUCKETS // PARTS

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, bias = shared.value
        reader, trainer = Reader(hot), Trainer(bias)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                tokens, sizes = reader.read(texts)
                features = reader.features(tokens, sizes)
                for at in range(0, len(tokens), STEP_TOKENS):
                    trainer.step(features[at : at + STEP_TOKENS], tokens[at : at + STEP_TOKENS, 1])
        if trainer.met.any():
            weighted = np.concatenate([trainer.weights * trainer.met[:, None], trainer.met[:, None]], axis=1)
            blocks = [weighted[p * size : (p + 1) * size].astype("f4").tobytes() for p in range(PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(blocks, pa.binary())], ["part", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, weights in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0.0) + np.frombuffer(weights.as_buffer(), "f4").astype("f8")
        if total:
            sums = [x.astype("f4").tobytes() for x in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(sums, pa.binary())], ["part", "weights"])

    schema = "part int, weights binary"
    parts = rows.select(F.col(text).alias("text")).mapInArrow(train, schema).repartition(PARTS, "part").mapInArrow(add, schema)
    weights = np.zeros((BUCKETS, CLASSES), "f4")
    for row in parts.toArrow().to_pylist():  # BUCKETS rows in all, whatever the input
        block = np.frombuffer(row["weights"], "f4").reshape(size, CLASSES + 1)
        weights[row["part"] * size : (row["part"] + 1) * size] = block[:, :-1] / np.maximum(block[:, -1:], 1)
    return weights


def score_texts(rows: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """Log10 probability of every text, learned from the rows for which `training` holds.

    Returns the key with n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (by smoothed word counts alone) and score (by the model). Tokens are
    the words and one end; a null text counts as empty. Keys must be unique; other
    columns are not carried. Without training rows all words are equally unseen.
    """
    context = rows.sparkSession.sparkContext
    learn = rows.where(training)
    words = count_words(learn, text).checkpoint()
    by_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class:
        n[row["class"]], v[row["class"]] = row["n"], row["v"]
    total, distinct = int(n.sum()), int(v.sum())
    # Each class keeps half a count for a word that training never saw.
    mass = n + 0.5 * (v + 1)
    bias = np.log(mass / mass.sum()).astype("f4")
    top = words.orderBy(F.desc("n"), "hash").limit(HOT_WORDS).select("hash", "n").toArrow()
    order = np.argsort(top["hash"].to_numpy())
    hot = top["hash"].to_numpy()[order], top["n"].to_numpy()[order]
    weights = train_classes(learn, text, hot, bias)
    shared = context.broadcast((hot, bias, weights, np.log10(mass)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, bias, weights, log_mass = shared.value
        reader = Reader(hot)
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                tokens, sizes = reader.read(texts)
                features, classes, count = reader.features(tokens, sizes), tokens[:, 1], tokens[:, 3]
                chosen = np.empty(len(tokens))
                for i in range(0, len(tokens), STEP_TOKENS):
                    part = slice(i, i + STEP_TOKENS)
                    chosen[part] = class_log_probabilities(weights, bias, features[part], classes[part])
                starts = np.cumsum(sizes) - sizes
                factor = np.add.reduceat(chosen / np.log(10) - log_mass[classes], starts)
                known = count >= 0
                counted = np.add.reduceat(np.where(known, np.log10(np.maximum(count, 0) + 0.5), 0), starts)
                rare = np.split(tokens[~known, 0], np.cumsum(np.add.reduceat((~known).astype("i8"), starts))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)), pa.array(sizes, pa.int64()), pa.array(np.add.reduceat(known.astype("i8"), starts)),
                        pa.array(factor), pa.array(counted), pa.array(rare, pa.list_(pa.int64())),
                    ],
                    ["id", "n_tokens", "hot", "factor", "counted", "rare"],
                )
                at += len(texts)

    kind = rows.schema[key].dataType.simpleString()
    scored = (
        rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .mapInArrow(score, f"id {kind}, n_tokens long, hot long, factor double, counted double, rare array<long>")
        .checkpoint()
    )
    found = scored.select("id", F.explode("rare").alias("hash")).join(words.select("hash", "n"), "hash", "left")
    rare = found.groupBy("id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counted"), F.count("n").alias("rare_known"))
    counts = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.drop("rare").join(rare, "id", "left").select(
        F.col("id").alias(key),
        "n_tokens",
        (F.col("hot") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (counts + F.col("factor")).alias("score"),
    )
