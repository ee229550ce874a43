"""Deletion of people who ask to be forgotten from a stored event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.ids import ACTOR_FIELDS, parse_bigint
from geomarts.operators.lookup import look_up
from geomarts.sources.events import EVENTS_SCHEMA, write_event_layer
from geomarts.sources.sinks import is_complete, work_root, write_dataset

# Inside the log, hidden from its readers: the kept rows of days that are being replaced.
IN_TRANSIT = "_days_being_replaced"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

# Requests that are sent to every task, about 20 bytes each.
MOST_SENT = 2_000_000


def named_people(log: DataFrame) -> DataFrame:
    """(date, user_id): everyone whom a day's events name as actor or recipient."""
    ids = F.array(*[parse_bigint(F.col(f"event.{f}")) for f in (*ACTOR_FIELDS, "message_to")])
    return log.select("date", F.explode(F.array_compact(ids)).alias("user_id")).distinct()


def without_people(log: DataFrame, people: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The log without the events of ``people`` (one row per user_id); as recipients of others they become NULL.

    Up to ``most_sent`` people travel to the tasks, and the log stays in place. Beyond
    that, it is shuffled by each id, with the rows of busy users and those without the id
    dealt to several tasks.
    """
    asked = people.select(F.col("user_id").alias("__asked"))
    few = people.count() <= most_sent

    def found(field: str) -> DataFrame:
        named = log.withColumn("__id", parse_bigint(F.col(f"event.{field}")))
        if few:
            return named.join(F.broadcast(asked), F.col("__id") == F.col("__asked"), "left").drop("__id")
        return look_up(named, asked, "__id", "__asked", ["date", "lat", "lon", "event.message_id", "event.datetime"]).drop("__id")

    for field in ACTOR_FIELDS:
        log = found(field).where("__asked IS NULL").drop("__asked")
    hidden = F.col("event").withField("message_to", F.lit(None).cast("long"))
    return found("message_to").withColumn("event", F.when(F.col("__asked").isNotNull(), hidden).otherwise(F.col("event"))).drop("__asked")


def erase_people(spark: SparkSession, path: str, people: DataFrame) -> None:
    """Delete ``people`` (column user_id; NULLs and repeats don't matter) from the log stored by day at ``path``.

    Only days that name one of them are rewritten. Their remaining rows are first stored
    whole beside the days. Should the run fail while days are replaced, the next run puts
    back those that are missing, and then does its own work. Nothing else may write to
    the log meanwhile. Further columns of the log, such as those of the event layer, stay.
    """
    transit = f"{path.rstrip('/')}/{IN_TRANSIT}"
    log = spark.read.parquet(path)
    extra = [c for c in log.columns if c not in EVENTS_SCHEMA.names]
    if is_complete(spark, transit):
        stored = log.select(F.col("date").alias("__stored")).distinct()
        missing = spark.read.parquet(transit).join(stored, F.col("date").eqNullSafe(F.col("__stored")), "left_anti")
        write_event_layer(missing, path, extra)
        log = spark.read.parquet(path)

    work_root(spark)
    asked = people.select(F.col("user_id").cast("long")).where("user_id IS NOT NULL").distinct().checkpoint()
    days = [r.date for r in named_people(log).join(asked, "user_id", "left_semi").select("date").distinct().collect()]
    if days:
        touched = F.coalesce(F.col("date").isin([d for d in days if d]), F.lit(None in days))
        write_dataset(without_people(log.where(touched), asked), transit)
        kept = spark.read.parquet(transit)
        write_event_layer(kept, path, extra)
        # A day without remaining rows has nothing to replace it with, so its folder is overwritten by an empty file.
        for day in set(days) - {r.date for r in kept.select("date").distinct().collect()}:
            write_dataset(spark.createDataFrame([], kept.drop("date").schema), f"{path.rstrip('/')}/date={day or NO_DATE}")
    if days or is_complete(spark, transit):
        write_dataset(spark.createDataFrame([], log.schema), transit)
