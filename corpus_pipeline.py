"""Turn a table of raw documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, documents, folder) and returns a
DataFrame; all but the last return the columns of `documents`. run() applies them to
the table `documents` of a data folder, writing each step's result to the cluster's
shared checkpoint folder, so that a lost executor costs at most one step.

Documents are rows (doc_id, text, ...) with integer ids. Documents with a null text, or
one without letters, leave at the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from geomarts.llm import language, near_duplicates, packing, toxicity
from geomarts.llm.queries import table, word_vocabulary
from geomarts.sources.sinks import fresh_path

#: Toxicity from which a document is left out.
MOST_TOXIC = 0.7


def identify_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that some language explains."""
    models = language.fit_languages(documents, "text", "lang", "doc_id")
    return documents.where(~language.identify(models, documents, F.col("text"))["rejected"])


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that score less than MOST_TOXIC."""
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"), "doc_id", "text", "toxic")
    return toxicity.score_toxicity(model, documents, "text", "_toxicity").where(F.col("_toxicity") < MOST_TOXIC).select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares four fifths of its five-word shingles.

    If ids repeat or are missing, every row counts as a document of its own, and the
    first stored one of each group stays.
    """
    columns, key = documents.columns, "doc_id"
    if not documents.groupBy(key).count().where(f"{key} IS NULL OR count > 1").isEmpty():
        key = "_" + max(columns, key=len)  # longer than any name in the table
        documents = documents.withColumn(key, F.monotonically_increasing_id()).checkpoint()
    extra = near_duplicates.near_duplicates(documents, key, "text", words=5, percent=80).where("NOT kept").select(key)
    return documents.join(extra, key, "left_anti").select(*columns)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences with their token ids, every document ended by id 1."""
    return packing.pack_texts(documents, "doc_id", "text", word_vocabulary(), last_id=1, with_ids=True)


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents of a data folder that pass every step."""
    documents = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return STAGES[-1][1](spark, documents, sf_dir)
