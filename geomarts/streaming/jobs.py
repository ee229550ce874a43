"""Streaming jobs over the event log as it lands.

Each job reads new Parquet files of the log from a landing folder, keeps its
state in the checkpoint (restart-safe: offsets, state and the batch log
commit together) and writes to a Parquet table through an idempotent batch
log. ``run_*`` functions process everything available and return the table
as it then stands. No watermark drops late rows: every aggregate here has a
state bounded by its keys (users, pairs, cities x weeks, days x kinds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.ids import actor_id
from geomarts.functions.ordering import asc, desc_date, desc_long, desc_ts, sort_key
from geomarts.functions.time import calendar_month, calendar_year, iso_week
from geomarts.operators.actors import kind_counts
from geomarts.operators.messages import located_messages
from geomarts.operators.social import contact_rows
from geomarts.operators.spatial import nearest_zone
from geomarts.sources.events import read_event_stream
from geomarts.streaming.sink import batch_log_writer, changes_writer, read_latest, read_log, run_until_caught_up

LOCATED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("message_ts", T.TimestampNTZType()),
        T.StructField("event_lat", T.DoubleType()),
        T.StructField("event_lon", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

LAST_CITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("message_ts", T.TimestampNTZType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("user_lat", T.DoubleType()),
        T.StructField("user_lon", T.DoubleType()),
    ]
)

WEEK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("messages", T.LongType()),
        T.StructField("reactions", T.LongType()),
        T.StructField("subscriptions", T.LongType()),
    ]
)

CONTACT_EDGES_SCHEMA = T.StructType(
    [
        T.StructField("user_left", T.LongType()),
        T.StructField("user_right", T.LongType()),
        T.StructField("first_date", T.DateType()),
    ]
)

DAILY_KIND_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("no_position", T.LongType()),
    ]
)

FIRST_SEEN_SCHEMA = T.StructType([T.StructField("actor_id", T.LongType()), T.StructField("first_date", T.DateType())])


def _stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return read_event_stream(spark, source, max_files)


def run_located_messages(
    spark: SparkSession, source: str, cities: DataFrame, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append each newly seen located message once, with its nearest city.

    Ids already written are dropped by streaming deduplication (its state
    holds the ids seen); messages with a NULL id have no identity and all pass.
    """
    located = located_messages(_stream(spark, source, max_files))
    with_id = located.where(F.col("message_id").isNotNull()).dropDuplicates(["message_id"])
    stream = with_id.unionByName(located.where(F.col("message_id").isNull()))
    placed = nearest_zone(stream, cities, lat="event_lat", lon="event_lon").select(*LOCATED_SCHEMA.fieldNames())
    run_until_caught_up(
        spark,
        placed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(batch_log_writer(table))
    )
    return read_log(spark, table, LOCATED_SCHEMA)


def run_user_last_city(
    spark: SparkSession, source: str, cities: DataFrame, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Keep each sender's latest located message, upserted by user_id.

    The state is one candidate row per user; a late row replaces it only if
    it is later in (date, message_ts, message_id) order, NULLs last.
    """
    located = located_messages(_stream(spark, source, max_files), require_sender=True)
    placed = nearest_zone(located, cities, lat="event_lat", lon="event_lon")
    key = sort_key(
        desc_date("date"), desc_ts("message_ts"), desc_long("message_id"), asc("city"), asc("event_lat"), asc("event_lon")
    )
    payload = F.struct(
        F.col("city").alias("act_city"),
        "date",
        "message_ts",
        "timezone",
        F.col("event_lat").alias("user_lat"),
        F.col("event_lon").alias("user_lon"),
    )
    latest = placed.groupBy("user_id").agg(F.min(F.struct(key.alias("k"), payload.alias("row"))).alias("m"))
    out = latest.select("user_id", "m.row.*")
    run_until_caught_up(
        spark,
        out.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_log_writer(table))
    )
    return read_latest(spark, table, ["user_id"], LAST_CITY_SCHEMA)


def run_zone_week_counts_by_position(
    spark: SparkSession, source: str, cities: DataFrame, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Running weekly counts per nearest city of where events happen, any lateness."""
    ev = _stream(spark, source, max_files).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = nearest_zone(ev.select("event_type", "date", "lat", "lon"), cities)
    counts = placed.groupBy(
        "city", calendar_year("date").alias("year"), calendar_month("date").alias("month"), iso_week("date").alias("week")
    ).agg(*kind_counts())
    run_until_caught_up(
        spark,
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_log_writer(table))
    )
    return read_latest(spark, table, ["city", "year", "month", "week"], WEEK_COUNTS_SCHEMA)


def run_contact_edges(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Every pair that ever exchanged a message, with its earliest contact day.

    A pair is written when it is new or its first day falls.
    """
    edges = contact_rows(_stream(spark, source, max_files)).groupBy("user_left", "user_right").agg(
        F.min("date").alias("first_date")
    )
    run_until_caught_up(
        spark,
        edges.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(changes_writer(table, ["user_left", "user_right"], CONTACT_EDGES_SCHEMA))
    )
    return read_latest(spark, table, ["user_left", "user_right"], CONTACT_EDGES_SCHEMA)


def run_daily_kind_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Running rows per delivery day and event kind, and those without a position."""
    ev = _stream(spark, source, max_files)
    counts = ev.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position")
    )
    run_until_caught_up(
        spark,
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_log_writer(table))
    )
    return read_latest(spark, table, ["date", "event_type"], DAILY_KIND_SCHEMA)


def run_first_seen_actors(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Each actor's first day seen; an earlier day arriving late lowers it."""
    ev = _stream(spark, source, max_files).select(actor_id("event").alias("actor_id"), "date")
    first = ev.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(F.min("date").alias("first_date"))
    run_until_caught_up(
        spark,
        first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_log_writer(table))
    )
    return read_latest(spark, table, ["actor_id"], FIRST_SEEN_SCHEMA)
