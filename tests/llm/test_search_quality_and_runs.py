"""Ranked search, quality scores and repeated runs, against brute force and held-out rows. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from geomarts.llm import lexical_search, preference, repeated_runs

ODD = [None, "", " ", "--- ...", "A a-A_a", "é́ É 1a1", "w1 " * 3000, "w2"]
SCHEMA = "doc_id long, text string, score long, rank string"  # names that the operators use inside


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def terms(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_ranks(rows, items, most):
    found = [(key, terms(text)) for key, text in rows if key is not None]
    documents, total = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = Counter(term for _, c in found for term in c)
    out = []
    for item, text in items:
        best = {}
        for key, own in found:
            norm = 25 + 75 * sum(own.values()) * documents // max(1, total)
            score = sum(
                n * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                for t, n in terms(text).items() if t in own
            )
            best[key] = max(best.get(key, 0), score)
        ranked = sorted((-s, key) for key, s in best.items() if s)[:most]
        out += [(item, i + 1, key, -s) for i, (s, key) in enumerate(ranked)]
    return sorted(out)


def test_ranks_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(4)
    words = [f"w{int(rnd.paretovariate(0.6))}" for _ in range(3000)]  # a few frequent words and many rare ones
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(900)] + ODD
    texts += texts[:20]  # equal scores
    ids = list(range(len(texts) - 3)) + [None, 5, 5]  # a null id and repeated ones
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 30)))) for i in range(40)] + [(40, None), (41, "unheard-of"), (42, "W1, w1 w2!")]
    asked = spark.createDataFrame(items + items[:3] + [(None, "w1")], "item long, ask string")  # repeated items count once
    want = brute_ranks(list(zip(ids, texts)), items, 10)
    for terms_of_segment, block in ((1_000_000, 1000), (700, 7)):  # also with many segments and blocks
        monkeypatch.setattr(lexical_search, "SEGMENT_TERMS", terms_of_segment)
        monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
        found = lexical_search.rank_documents(table(spark, texts, ids), "doc_id", "text", asked, "item", "ask", 10)
        assert sorted(map(tuple, found.collect())) == want


def test_ranks_of_empty_tables(spark):
    none, items = table(spark, []), spark.createDataFrame([(1, "a")], "item long, ask string")
    assert lexical_search.rank_documents(none, "doc_id", "text", items, "item", "ask", 10).count() == 0
    assert lexical_search.rank_documents(table(spark, ["a"]), "doc_id", "text", items.where("false"), "item", "ask", 10).count() == 0


def test_quality_on_held_out_rows(spark):
    rnd = random.Random(6)
    words = ["plain", "words", "of", "a", "quiet", "story,", "told", "at", "night."]
    texts, good = [], []
    for _ in range(900):
        own = rnd.choices(words, k=rnd.randint(5, 80))
        good.append(int(rnd.random() < 0.8))
        if not good[-1]:  # shouting, signs or stutter
            own = rnd.choice([[w.upper() + "!!" for w in own], [w + "#%$" for w in own], [w for w in own for _ in range(3)]])
        texts.append(" ".join(own))
    rows = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good) if i % 2] + [(1, good[1]), (None, 0), (3, None), (10**6, 1)], "doc_id long, quality int")
    model = preference.fit_preference(rows, labels, "doc_id", "text", "quality")
    scores = {r.doc_id: r.s for r in rows.select("doc_id", preference.score(model, rows, F.col("text"), cut=0.3).alias("s")).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool(good[i]) for i in range(0, 900, 2)]) > 0.97
    for side in ("quality = 1", "quality = 0", "false"):
        one = preference.fit_preference(rows, labels.where(side), "doc_id", "text", "quality")
        assert {r.s for r in rows.select(preference.score(one, rows, F.col("text")).alias("s")).collect()} == {0.0 if side == "quality = 0" else 1.0}


def test_best_line_keeps_equal_scores_together():
    assert preference.best_line(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0, 0, 1, 1])) == 2.5
    scores, good = np.array([0.0, 1.0, 1.0, 1.0, 2.0]), np.array([0, 0, 1, 1, 1])
    assert preference.best_line(scores, good) == 0.5


def brute_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[p:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                if i - start + p >= max(6, 4 * p) and i > start:
                    found.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_equal_brute_force():
    rnd = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(rnd.randint(0, 4)):
            own = [rnd.randrange(rnd.choice([1, 2, 3, 9])) for _ in range(rnd.randint(0, 70))]
            at, p = rnd.randint(0, len(own)), rnd.randint(1, 12)
            texts.append(own[:at] + [(own[at:] + [0])[i % p % (len(own) - at + 1)] for i in range(len(own) - at)] + own[:3])
        text, *runs = repeated_runs.find_runs([np.array(t, int) for t in texts])
        assert [(t, *r) for t, own in enumerate(texts) for r in brute_runs(own)] == sorted(zip(text.tolist(), *(r.tolist() for r in runs)), key=lambda r: (r[0], r[1], r[2]))


def test_repeats_leave_and_the_rest_stays(spark):
    texts = ["x " + "a b c " * 5 + "y", "la " * 6, "la " * 5, "a  b\tc\n", *ODD]
    rows = table(spark, texts).select("doc_id", repeated_runs.repeated_runs(F.col("text")).alias("found")).collect()
    got = [([tuple(r) for r in row.found.runs], row.found.kept) for row in sorted(rows)]
    assert got[:4] == [([(1, 15, 3)], "x a b c y"), ([(0, 6, 1)], "la"), ([], "la la la la la"), ([], "a b c")]
    assert got[4] == got[5] == got[6] == ([], "") and got[10] == ([(0, 3000, 1)], "w1")
    assert table(spark, []).select(repeated_runs.repeated_runs(F.col("text"))).count() == 0
