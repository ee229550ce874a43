"""The steps from raw documents to packed sequences."""

import os

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, _row string"


def words(seed, count=60):
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 10**6, count))


def test_one_document_of_each_group_stays(spark):
    rows = [(i, words(i % 4), "en", "x") for i in range(12)] + [(20, None, None, None), (21, "", None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 20, 21]


def test_copies_leave_although_ids_repeat_or_are_missing(spark):
    one, other, third = words(1), words(2), words(3)
    rows = [(5, one, "en", "a")] * 3 + [(5, other, "en", "b"), (None, other, "en", "b"), (None, third, "en", "c"), (None, third, None, "c"), (7, one + " end", "en", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "lang", "_row"]
    assert sorted(r._row for r in kept.collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[2:])
def test_steps_take_empty_tables(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_all_steps_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    known = spark.read.parquet(f"{folder}/documents.parquet").count()
    # Most documents stay, and each that does is there from its first to its last token.
    assert known / 2 < pieces.doc_id.nunique() < known
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
