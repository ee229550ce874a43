"""Exactly-once Parquet sinks for streaming jobs.

``batch_log_writer`` writes each micro-batch into its own ``batch_id=N``
folder, replacing that folder if the batch is replayed after a restart, so a
batch is never counted twice. Aggregating streams run in update mode and log
only the keys a batch changed; ``read_latest`` reads the table as of now by
taking, per key, the row of the latest batch (an aggregate with map-side
combining, so it scales with the log). Appending streams read the log as is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A stream's state is dealt to this many partitions even on fewer cores, so that it can grow.
LEAST_STATE_PARTITIONS = 8


def batch_log_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def changes_writer(path: str, keys: list[str], schema) -> Callable[[DataFrame, int], None]:
    """The same for a keyed table, leaving out rows that are already stored as they are.

    A replayed batch is compared with the batches before it only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_latest(batch.sparkSession, path, keys, schema, before=batch_id)
        batch.join(stored, schema.fieldNames(), "left_anti").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows ever logged, without the batch column (empty if nothing arrived)."""
    try:
        return spark.read.parquet(path).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_latest(spark: SparkSession, path: str, keys: list[str], schema, before: int | None = None) -> DataFrame:
    """The upserted table: for each key, its row from the latest batch, or from the latest one ``before`` a batch."""
    try:
        log = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", F.struct(*values).alias("row"))).alias("m"))
    return latest.select(*keys, *[F.col(f"m.row.{v}").alias(v) for v in values]).select(*schema.fieldNames())


def run_until_caught_up(spark: SparkSession, writer) -> None:
    """Start a stream that processes everything available, then stops.

    Each partition of a stream's state has a fixed cost in every batch, however few keys
    it holds, so a new stream gets no more of them than the cluster has cores (or
    LEAST_STATE_PARTITIONS). A restarted one keeps the number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        query = writer.trigger(availableNow=True).start()  # the stream takes a copy of the settings
    finally:
        spark.conf.set(name, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
