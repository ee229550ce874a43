"""Tokens, packing, languages, toxicity, language model and near-duplicates, against brute force and held-out rows."""

import base64
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.llm import byte_bpe, language, maxent, near_duplicates, packing, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " ", "  a  b ", "a \n b", "x\n \ny ", "it's WE'LL  'S", "😀 é́ \x1c \x85 a", "aaaa" * 300, "<|endoftext|> x", "ab!!. 1234, ½."]
EMPTY = "doc_id long, text string"


def rows_of(spark, texts):
    # Extra columns carry names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], EMPTY + ", id string, features int")


def make_texts(count, seed=5):
    """Made-up texts for the test: random words, exact copies, near copies and odd texts."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(count)]
    for _ in range(count):
        near = rnd.choice(texts).split(" ")
        near[rnd.randrange(len(near))] = rnd.choice(words)
        texts.append(" ".join(near))
    return texts + texts[:10] + ODD


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = make_texts(40)
    rows = rows_of(spark, texts)
    got = {r.doc_id: r.ids for r in rows.select("doc_id", byte_bpe.encode_ids(spark, F.col("text"), ranks).alias("ids")).collect()}
    assert all(got[i] == plain.encode_ordinary(t or "") for i, t in enumerate(texts))
    bpe = byte_bpe.ByteBpe(ranks)
    bpe.__setstate__(bpe.__getstate__())
    assert all(bpe.decode(bpe.encode(t)) == (t or "").encode() for t in texts)


def test_read_ranks(scratch):
    path = os.path.join(scratch, "ranks")
    with open(path, "wb") as file:
        file.write(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"ab") + b" 1\n")
    assert byte_bpe.read_ranks(path) == {b"a": 0, b"ab": 1}


def test_packing_places_every_token_once(spark):
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = make_texts(60) + ["long word " * 3000]
    encoder = packing.WordEncoder(vocabulary)
    encoder._encode("")
    whole = [np.array(x.ids + [1], "<u4").tobytes() for x in encoder.model.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces = packing.pack_texts(rows_of(spark, texts), "doc_id", "text", vocabulary, last_id=1, with_ids=True).collect()
    by_row, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_row[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, ids in enumerate(whole):
        own = sorted(by_row[i], key=lambda p: p.start)
        assert b"".join(bytes(p.token_ids) for p in own) == ids and own[0].doc_tokens == len(ids) // 4
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert sum(p.length for p in own) <= 2048 and len(own) <= 256
    assert packing.pack_texts(spark.createDataFrame([], EMPTY), "doc_id", "text", vocabulary).count() == 0


def test_word_ids_equal_those_of_the_tokenizer():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    rnd, letters = random.Random(9), "abcdefghijklmnopqrstuvwxyzABCXYZßéÈäÖüñÓíıİŁſŉĲµªΣσςДд'.,!-_%*7½ǅ"
    words = ["".join(rnd.choices(letters, k=rnd.randint(1, 14))) for _ in range(20_000)] + ["it's.", "a.,", ".", ",", "'s", "x'S,", "é.", "7,", "½,"]
    encoder._encode("")
    want = [x.ids for x in encoder.model.encode_batch_fast(words, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(words)] == want


@pytest.mark.parametrize("least, most", [(1, 5), (3, 12), (100, 1500)])
def test_packing_pads_little(least, most):
    rnd, packer = random.Random(2), packing.Packer(packing.PLAIN_TEXT, 0)
    sizes = [rnd.randint(least, most) for _ in range(30_000 if most < 99 else 3000)]
    pieces = [p for i, n in enumerate(sizes) for p in packer.take(i, bytes(4 * n), 0)] + list(packer.finish())
    filled = Counter()
    for piece in pieces:
        filled[piece[3]] += piece[2]
    assert sum(filled.values()) == sum(sizes) and max(filled.values()) <= 2048
    padding = sum(2048 - n for n in filled.values() if n & (n - 1))
    assert padding < 0.01 * sum(sizes)


def test_packing_keeps_three_limits_for_instructions():
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=60, least_piece=0)
    packer, rnd, sequences = packing.Packer(limits, 0), random.Random(1), defaultdict(list)
    sizes = [(rnd.randint(1, 90), rnd.randint(0, 40)) for _ in range(5000)]
    done = []
    for i, (size, prompt) in enumerate(sizes):
        done += packer.take(i, bytes(4 * size), min(size, prompt))
    for piece in done + list(packer.finish()):
        sequences[piece[3]].append(piece)
    for own in sequences.values():
        loss = sum(packer._loss(p[1], p[2], min(sizes[p[0]][0], sizes[p[0]][1])) for p in own)
        assert sum(p[2] for p in own) <= 100 and len(own) <= 4 and loss <= 60
    assert sum(p[2] for own in sequences.values() for p in own) == sum(s for s, _ in sizes)


def brute_components(texts, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({b" ".join(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and common and 100 * common >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = make_texts(150)
    rows = rows_of(spark, texts)
    for block in (400, 3):  # also with groups split into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
        found = near_duplicates.near_duplicates(rows, "doc_id", "text", percent=85).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 85)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(spark.createDataFrame([], EMPTY), "doc_id", "text").count() == 0


@pytest.mark.parametrize("percent, own, common", [(80, 90, 80), (60, 80, 60)])
def test_pairs_exactly_at_the_threshold_are_found(spark, percent, own, common):
    rnd, texts = random.Random(8), []
    for _ in range(2000):
        start, *ends = ([f"w{rnd.randrange(10**6)}" for _ in range(n)] for n in (common + 4, own - common, own - common))
        texts += [" ".join(start + end) for end in ends]
    found = near_duplicates.near_duplicates(rows_of(spark, texts), "doc_id", "text", percent=percent).collect()
    assert len(found) == 4000 and all(r.component_id == r.doc_id - r.doc_id % 2 for r in found)


def test_language_on_held_out_rows(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = language.fit_languages(rows.where(~held), "text", "lang", "doc_id")
    found = rows.where(held).select("lang", language.identify(models, rows, F.col("text")).alias("x"))
    assert found.where("x.language = lang").count() >= 0.97 * found.count() and found.where("x.rejected").count() <= 0.02 * found.count()
    odd = rows_of(spark, ODD)
    judged = {r.text: r.x.language for r in odd.select("text", language.identify(models, odd, F.col("text")).alias("x")).collect()}
    assert judged[None] == judged[""] == judged[" "] == "und" and judged["<|endoftext|> x"] in models.languages
    none = language.fit_languages(odd.withColumn("lang", F.lit(None).cast("string")), "text", "lang", "doc_id")
    assert odd.where(language.identify(none, odd, F.col("text"))["language"] != "und").count() == 0


def test_toxicity_on_held_out_rows(spark):
    """Made-up mild insults stand for toxic wording."""
    rnd = random.Random(2)
    texts, toxic = make_texts(400)[:800], []
    for i, t in enumerate(texts):
        toxic.append(int(rnd.random() < 0.2))
        texts[i] = t + " you " + rnd.choice(["nitwit", "dunce", "nitwit dunce"]) if toxic[-1] else t
    rows = rows_of(spark, texts + ODD)
    labels = spark.createDataFrame([(i, x) for i, x in enumerate(toxic) if i % 2], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(rows, labels, "doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(model, rows, "text", "score")
    assert scored.columns == [*rows.columns, "score"]
    score = {r.doc_id: r.score for r in scored.collect()}
    right = [(score[i] >= 0.7) == bool(toxic[i]) for i in range(0, 800, 2)]
    assert np.mean(right) > 0.95 and len(score) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in score.values())
    nothing = toxicity.fit_toxicity(rows, labels.where("false"), "doc_id", "text", "toxic")
    assert toxicity.score_toxicity(nothing, rows, "text", "score").where("score <> 0").count() == 0


def test_language_model_scores(spark):
    texts = [f"{'red green' if i % 2 else 'one two'} " * (1 + i % 30) for i in range(400)] + make_texts(30)
    found = {r.doc_id: r for r in maxent.score_texts(rows_of(spark, texts), "doc_id", "text", F.col("doc_id") % 5 != 1).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    count = Counter(w for i, words in enumerate(tokens) if i % 5 != 1 for w in words)
    total = sum(count.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].n_tokens == len(words)
        assert found[i].n_known == sum(count[w] > 0 for w in words) and found[i].train_tokens == total
    held = [found[i] for i in range(1, 400, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
