"""Per-user timelines: current city, active days, runs, home city, routes and moves.

Input is a table of located messages with their nearest city (the output of
``closest_city_messages``) restricted to non-null senders.

Skew: one account can send a large share of all messages. Every per-user
result here is therefore built either from an aggregate that combines rows
before the shuffle (latest message, active days) or from windows over small
pre-aggregated tables (runs of days). The one operator that needs each
message's predecessor, ``with_previous``, splits every user's timeline into
minute-sized chunks so that no task ever holds a whole user.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.ordering import asc, desc_date, desc_long, desc_ts, first_by, sort_key

_EPOCH = _dt.datetime(1970, 1, 1)
_NULL_CHUNK = -(2**62)

# The order of a user's messages: delivery day, send time, id, NULLs first,
# then the remaining fields so that equal keys still sort the same each run.
TIMELINE_ORDER = ("date", "message_ts", "message_id", "city", "event_lat", "event_lon")


def latest_location(msgs: DataFrame) -> DataFrame:
    """Each sender's most recent located message: user_last_city.

    Latest is greatest date, then message_ts, then message_id (NULLs last),
    then smaller city, lat and lon. Columns: user_id, act_city, date,
    message_ts, timezone, user_lat, user_lon.
    """
    key = sort_key(
        desc_date("date"),
        desc_ts("message_ts"),
        desc_long("message_id"),
        asc("city"),
        asc("event_lat"),
        asc("event_lon"),
    )
    payload = ["city", "date", "message_ts", "timezone", "event_lat", "event_lon"]
    return (
        msgs.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(first_by(key, payload))
        .select(
            "user_id",
            F.col("pick.row.city").alias("act_city"),
            F.col("pick.row.date").alias("date"),
            F.col("pick.row.message_ts").alias("message_ts"),
            F.col("pick.row.timezone").alias("timezone"),
            F.col("pick.row.event_lat").alias("user_lat"),
            F.col("pick.row.event_lon").alias("user_lon"),
        )
    )


def user_city_days(msgs: DataFrame) -> DataFrame:
    """Distinct (user, city, day) with the number of located messages."""
    return msgs.groupBy("user_id", "city", "date").agg(F.count(F.lit(1)).alias("messages"))


def city_runs(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days per user and city (gaps and islands).

    Within a run, epoch day minus the day's rank is constant. The window runs
    over distinct days, so a user-city partition holds at most one row per
    calendar day of the range, however many messages the user sent.
    """
    w = Window.partitionBy("user_id", "city").orderBy("date")
    islands = days.select("user_id", "city", "date", (F.unix_date("date") - F.row_number().over(w)).alias("grp"))
    return islands.groupBy("user_id", "city", "grp").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("grp")


def home_city(runs: DataFrame, min_days: int = 10) -> DataFrame:
    """City of each user's latest-ending run of at least ``min_days`` days.

    Ties go to the longer run, then the smaller city. Columns: user_id,
    home_city, home_last_day, home_days.
    """
    key = sort_key(desc_date("last_day"), desc_long("days"), asc("city"))
    return (
        runs.where(F.col("days") >= min_days)
        .groupBy("user_id")
        .agg(first_by(key, ["city", "last_day", "days"]))
        .select(
            "user_id",
            F.col("pick.row.city").alias("home_city"),
            F.col("pick.row.last_day").alias("home_last_day"),
            F.col("pick.row.days").alias("home_days"),
        )
    )


def longest_run(runs: DataFrame) -> DataFrame:
    """Each user's longest run; ties to the later last day, then the smaller city."""
    key = sort_key(desc_long("days"), desc_date("last_day"), asc("city"))
    return (
        runs.groupBy("user_id")
        .agg(first_by(key, ["city", "first_day", "last_day", "days"]))
        .select("user_id", "pick.row.*")
    )


def minute_of(ts) -> Column:
    """Whole minutes since the epoch of a zone-less timestamp; a NULL sorts first."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.timestamp_diff("MINUTE", F.lit(_EPOCH).cast("timestamp_ntz"), c), F.lit(_NULL_CHUNK))


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    chunks: list[Column],
    values: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add, for each row, ``values`` of the row before it in ``order`` within ``key``.

    ``order`` is ascending with NULLs first. ``chunks`` must never decrease
    along that order (for example the day and the minute of the send time):
    the lag is taken inside each (key, chunk) window, and the first row of a
    chunk takes the last row of the key's preceding chunk, found from a
    one-row-per-chunk summary. A key with a huge timeline is thus spread over
    as many tasks as it has chunks.
    """
    ch = [f"__chunk{i}" for i in range(len(chunks))]
    base = df.withColumns({n: c for n, c in zip(ch, chunks)})
    w = Window.partitionBy(key, *ch).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = base.withColumn("__rn", F.row_number().over(w)).withColumns(
        {f"{prefix}{v}": F.lag(v).over(w) for v in values}
    )
    last = base.groupBy(key, *ch).agg(
        F.max(F.struct(sort_key(*[asc(c) for c in order]).alias("k"), F.struct(*values).alias("row"))).alias("last")
    )
    wk = Window.partitionBy(key).orderBy(*ch)
    prev_chunk = last.select(key, *ch, F.lag(F.col("last.row")).over(wk).alias("__before"))
    joined = inner.join(prev_chunk, [key, *ch], "left")
    return joined.withColumns(
        {
            f"{prefix}{v}": F.when(F.col("__rn") == 1, F.col(f"__before.{v}")).otherwise(F.col(f"{prefix}{v}"))
            for v in values
        }
    ).drop("__rn", "__before", *ch)


def with_previous_city(msgs: DataFrame) -> DataFrame:
    """Located messages with ``prev_city``, the city of the sender's previous message."""
    return with_previous(
        msgs,
        "user_id",
        list(TIMELINE_ORDER),
        [F.col("date"), minute_of("message_ts")],
        ["city"],
    )


def city_changes(msgs: DataFrame) -> DataFrame:
    """Every message whose city differs from the sender's previous message."""
    prev = with_previous_city(msgs)
    return prev.where(F.col("prev_city").isNotNull() & (F.col("prev_city") != F.col("city"))).select(
        "user_id",
        F.col("prev_city").alias("from_city"),
        F.col("city").alias("to_city"),
        "date",
        "message_ts",
        "message_id",
    )


def travel_history(msgs: DataFrame) -> DataFrame:
    """Each sender's route with consecutive repeats collapsed, and its length.

    Only the first message and the messages that change city are collected,
    so the list gathered per user is the route itself.
    """
    prev = with_previous_city(msgs)
    stops = prev.where(F.col("prev_city").isNull() | (F.col("prev_city") != F.col("city")))
    route = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in TIMELINE_ORDER])))
    return (
        stops.groupBy("user_id")
        .agg(route.alias("route"))
        .select(
            "user_id",
            F.transform("route", lambda s: s["city"]).alias("travel_array"),
            F.size("route").alias("travel_count"),
        )
    )


def legs(msgs: DataFrame) -> DataFrame:
    """Messages with a send time, each with the sender's one before it (prev_...) and the km between them.

    Messages follow one another by message_ts, then message_id. The first of a
    sender has no predecessor and NULL km.
    """
    prev = with_previous(
        msgs.where(F.col("message_ts").isNotNull()),
        "user_id",
        ["message_ts", "message_id", "event_lat", "event_lon"],
        [minute_of("message_ts")],
        ["message_id", "message_ts", "event_lat", "event_lon"],
    )
    return prev.withColumn("km", haversine_km("prev_event_lat", "prev_event_lon", "event_lat", "event_lon"))


def daily_travel_km(msgs: DataFrame) -> DataFrame:
    """Distance each sender covered per calendar day of message_ts.

    A leg counts on the day of its later message; the first leg of a day may
    start the day before. Messages without a send time are left out.
    """
    return (
        legs(msgs)
        .groupBy("user_id", F.to_date("message_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"))
    )


def impossible_legs(msgs: DataFrame, max_kmh: float, min_km: float) -> DataFrame:
    """Legs longer than ``min_km`` that would need more than ``max_kmh``; with equal times only ``min_km`` decides."""
    hours = F.timestamp_diff("MICROSECOND", F.col("prev_message_ts"), F.col("message_ts")) / F.lit(3.6e9)
    return (
        legs(msgs)
        .withColumn("hours", hours)
        .where((F.col("km") > min_km) & (F.col("km") > max_kmh * F.col("hours")))
        .select(
            "user_id",
            F.col("prev_message_id").alias("from_message_id"),
            F.col("message_id").alias("to_message_id"),
            F.col("prev_message_ts").alias("from_ts"),
            F.col("message_ts").alias("to_ts"),
            "km",
            "hours",
        )
    )
