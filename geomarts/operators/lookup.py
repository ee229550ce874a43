"""Lookups by a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that go through one task; more are dealt to several.
HOT_ROWS = 100_000
# Tasks that rows without a key are dealt to.
NULL_PARTS = 1024


def look_up(rows: DataFrame, table: DataFrame, key: str, table_key: str, spread: list[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per ``table_key``.

    If neither side is small, the rows are shuffled by key. Those of a key with more than
    ``hot_rows`` rows are dealt to several tasks by a hash of the columns ``spread``, and
    the key's table row goes to each. Rows without a key find nothing and are dealt
    likewise. The list of such keys, which is broadcast, has at most rows / hot_rows rows.
    """
    k = F.col(key)
    parts = F.ceil(F.count(F.lit(1)) / hot_rows).cast("int").alias("__parts")
    hot = rows.where(k.isNotNull()).groupBy(k.alias("__key")).agg(parts).where("__parts > 1")
    parts_of = F.when(k.isNull(), F.lit(NULL_PARTS)).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = rows.join(F.broadcast(hot), k == F.col("__key"), "left").withColumn("__part", F.pmod(F.xxhash64(*spread), parts_of).cast("int")).drop("__key", "__parts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)).alias("__copy")
    found = table.join(F.broadcast(hot), F.col(table_key) == F.col("__key"), "left").select(*table.columns, copies)
    return dealt.join(found, (k == F.col(table_key)) & (F.col("__part") == F.col("__copy")), "left").drop("__part", "__copy")
