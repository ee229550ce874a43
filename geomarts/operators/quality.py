"""Data-quality checks of the raw log and the city dictionary."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.ids import actor_id, parse_bigint
from geomarts.operators.messages import message_rows
from geomarts.sources.events import EVENT_KINDS, MESSAGE, PAYLOAD_SCHEMA

# Text fields of the payload that hold user ids.
ID_TEXT_FIELDS = ("user", "reaction_from", "subscription_user")


def _fingerprint(cols: list[str]) -> list:
    """Two independent 64/32-bit hashes of the columns, with NULLs made positional.

    Comparing fingerprints instead of whole rows keeps wide text out of the
    shuffle; a false match needs both hashes to collide.
    """
    parts = []
    for c in cols:
        # Adding 0.0 turns -0.0 into 0.0, which compare equal but hash apart.
        v = F.col(c) + F.lit(0.0) if c in ("lat", "lon") else F.col(c)
        if c == "event_tags" or c == "tags":
            # Hashes pass over NULL elements, so [] and [NULL] need a text that shows them.
            v = F.to_json(F.struct(v.alias("t")))
        parts += [v, F.col(c).isNull()]
    return [F.xxhash64(*parts).alias("fp1"), F.hash(*parts).alias("fp2")]


def event_validation_report(events: DataFrame) -> DataFrame:
    """Per delivery day: rows, exact repeats, repeated ids, late messages and rule failures."""
    flat_cols = ["event_type", "lat", "lon", *[f"event.{f.name}" for f in PAYLOAD_SCHEMA.fields]]
    flat = events.select("date", *[F.col(c).alias(c.replace(".", "_")) for c in flat_cols], actor_id("event").alias("actor_id"))
    body = [c.replace(".", "_") for c in flat_cols]
    per_row = flat.select(
        "date",
        *_fingerprint(body),
        (F.col("event_type") == MESSAGE).alias("is_message"),
        F.col("event_message_id").alias("message_id"),
        (
            (F.col("event_type") == MESSAGE)
            & F.col("event_message_ts").isNotNull()
            & (F.col("date") > F.to_date("event_message_ts"))
        ).alias("late"),
        F.col("actor_id").isNull().alias("no_actor"),
        (F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position"),
        (~F.coalesce(F.col("event_type").isin(*EVENT_KINDS), F.lit(False))).alias("unknown_type"),
    )
    totals = per_row.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_messages"),
        F.count_if("no_actor").alias("no_actor"),
        F.count_if("no_position").alias("no_position"),
        F.count_if("unknown_type").alias("unknown_type"),
    )
    distinct_rows = per_row.select("date", "fp1", "fp2").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("distinct_rows"))
    id_days = (
        per_row.where("is_message AND message_id IS NOT NULL")
        .groupBy("message_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy("message_id")))
    )
    repeated = id_days.where(F.col("total") > 1).groupBy("date").agg(F.sum("n").alias("repeated_ids"))
    return (
        totals.join(distinct_rows, "date", "left")
        .join(repeated, "date", "left")
        .select(
            "date",
            "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
            F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
            "late_messages",
            "no_actor",
            "no_position",
            "unknown_type",
        )
    )


def duplicate_messages(events: DataFrame) -> DataFrame:
    """Message ids delivered more than once: copies, days, and whether copies agree."""
    msgs = events.where(F.col("event_type") == MESSAGE).select(
        "date", "lat", "lon", "event_type", *[F.col(f"event.{f.name}").alias(f.name) for f in PAYLOAD_SCHEMA.fields]
    )
    body = [c for c in msgs.columns if c != "date"]
    prints = msgs.where(F.col("message_id").isNotNull()).select("message_id", "date", *_fingerprint(body))
    return (
        prints.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("date").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            ((F.min("fp1") == F.max("fp1")) & (F.min("fp2") == F.max("fp2"))).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Messages by days between the send day and the delivery day."""
    msgs = message_rows(events).where(F.col("message_ts").isNotNull())
    sent = F.to_date("message_ts")
    return msgs.groupBy(F.datediff("date", sent).alias("lag_days")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct(sent).alias("send_days")
    )


def actor_id_parse_failures(events: DataFrame) -> DataFrame:
    """Raw id texts that are not whole numbers, per field, with rows and days."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"event.{f}").alias("raw_value")) for f in ID_TEXT_FIELDS])
    raw = events.select("date", F.explode(pairs).alias("p")).select("date", "p.field", "p.raw_value")
    bad = raw.where(F.col("raw_value").isNotNull() & parse_bigint("raw_value").isNull())
    return bad.groupBy("field", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def known_time_zones(spark: SparkSession) -> DataFrame:
    """IANA time-zone identifiers known to the Python time-zone database."""
    return spark.createDataFrame([(z,) for z in sorted(zoneinfo.available_timezones())], "timezone string")


def zone_dictionary_problems(cities: DataFrame) -> DataFrame:
    """First problem of each city row: coordinates, range, duplicate name, time zone, or ok."""
    spark = cities.sparkSession
    name_key = F.lower(F.regexp_replace(F.col("city"), r"^\s+|\s+$", ""))
    names = cities.select(name_key.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("same_name"))
    zones = F.broadcast(known_time_zones(spark).withColumn("known", F.lit(True)))
    checked = cities.withColumn("k", name_key).join(names, "k", "left").join(zones, "timezone", "left")
    lat, lon = F.col("city_lat"), F.col("city_lon")
    problem = (
        F.when(lat.isNull() | lon.isNull(), "no_coordinates")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .when(F.col("same_name") > 1, "duplicate_name")
        .when(F.col("known").isNull(), "unknown_timezone")
        .otherwise("ok")
    )
    return checked.select("id", "city", problem.alias("problem"))


def validate_zone_dictionary(cities: DataFrame, strict: bool = True) -> DataFrame:
    """The problem report; with ``strict`` a run stops on an unknown time zone."""
    report = zone_dictionary_problems(cities)
    if strict:
        bad = report.where(F.col("problem") == "unknown_timezone").limit(5).collect()
        if bad:
            raise ValueError(f"unknown time zone in the city dictionary: {[r['city'] for r in bad]}")
    return report
