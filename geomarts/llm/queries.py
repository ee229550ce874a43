"""Jobs over whole tables: each applies one operator with its production settings.

Every job takes (spark, folder) and reads the Parquet tables `documents`, `pages`,
`embeddings`, `benchmark` and `labels` of that folder. Tokenizer files lie in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from geomarts.llm import byte_bpe, host_reputation, language, lexical_search, maxent, near_duplicates, packing, page_template, posting_search
from geomarts.llm import preference, repeated_runs, segment_search, toxicity
from geomarts.llm.words import fold

#: Verdicts for hosts, their subdomains and the paths below; the longest rule that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_vocabulary() -> str:
    """Text of the word-level vocabulary file that packing uses."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens; a row for each piece, every document ended by id 1."""
    return packing.pack_texts(table(spark, folder, "documents"), "doc_id", "text", word_vocabulary(), last_id=1, limits=packing.PLAIN_TEXT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; held_out marks the others."""
    documents = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    models = language.fit_languages(documents.where(~held_out), "text", "lang", "doc_id")
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(models, documents, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; held_out marks the others, predicted a score of 0.7 or more."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(~held_out), "doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(model, documents, "text", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles; the smallest id of each is kept."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), "doc_id", "text", words=5, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the byte-level vocabulary and decoded again: token count and digests of ids and bytes."""
    documents = table(spark, folder, "documents")
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return documents.select("doc_id", byte_bpe.encode_digest(spark, F.col("text"), ranks).alias("done")).select("doc_id", "done.*")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked, by rule or by its host's reputation.

    A host's reputation comes from those of its pages that a rule decides.
    """
    return host_reputation.judge_urls(table(spark, folder, "pages"), "page_id", "url", None, "good", URL_RULES)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them; held_out marks the others."""
    held_out = fold("doc_id", 5) == 1
    scored = maxent.score_texts(table(spark, folder, "documents"), "doc_id", "text", ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def largest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product to every twentieth one, in steps of 1/64, exactly."""
    return segment_search.largest_products(table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 64.0, 20)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found to every hundredth one."""
    return posting_search.nearest(table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0, 10)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = page_template.extract_articles(table(spark, folder, "pages"), "page_id", "url", "html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match every benchmark item best."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "benchmark"), "item_id", "text", 10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; held_out marks the others, predicted a score of 0.3 or more."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = preference.fit_preference(documents, table(spark, folder, "labels").where(~held_out), "doc_id", "text", "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), preference.score(model, documents, F.col("text"), cut=0.3).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest, and digests of all runs and of the text without repeats."""
    found = documents.select("doc_id", repeated_runs.repeated_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.kept")
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(order).alias("longest"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
