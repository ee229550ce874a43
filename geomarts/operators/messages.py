"""Messages: located messages, one copy per id, and their nearest city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.ordering import asc, desc_date, desc_ts, first_by, sort_key
from geomarts.operators.spatial import with_nearest_number, zone_columns
from geomarts.sources.events import MESSAGE

MESSAGE_COLUMNS = ("message_id", "message_from", "message_to", "message_ts", "message", "date", "lat", "lon")


def message_rows(events: DataFrame) -> DataFrame:
    """Rows of kind ``message`` (exact text) with the message fields lifted."""
    return events.where(F.col("event_type") == MESSAGE).select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        F.col("event.message_ts").alias("message_ts"),
        F.col("event.message").alias("message"),
        "date",
        "lat",
        "lon",
    )


def located_messages(events: DataFrame, require_sender: bool = False) -> DataFrame:
    """Messages with a position (and a sender, if asked), narrow columns only."""
    cond = (F.col("event_type") == MESSAGE) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    if require_sender:
        cond = cond & F.col("event.message_from").isNotNull()
    return events.where(cond).select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").alias("user_id"),
        F.col("event.message_ts").alias("message_ts"),
        F.col("lat").alias("event_lat"),
        F.col("lon").alias("event_lon"),
        "date",
    )


def one_copy_per_id(df: DataFrame, key, id_col: str = "message_id") -> DataFrame:
    """Keep the first row per non-null id in the order of ``key``; keep all NULL ids.

    One aggregate with map-side combining: only ids that repeat cost more
    than a row in the shuffle, and rows with a NULL id bypass it entirely, so
    they never pile up in one task.
    """
    cols = df.columns
    kept = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(first_by(key, [c for c in cols if c != id_col]))
        .select(id_col, "pick.row.*")
        .select(*cols)
    )
    return kept.unionByName(df.where(F.col(id_col).isNull()))


def dedup_messages(events: DataFrame) -> DataFrame:
    """One row per message id: the copy delivered last, then sent last."""
    msgs = message_rows(events)
    others = [c for c in msgs.columns if c not in ("message_id", "date", "message_ts")]
    # Copies that still differ keep the one with values present.
    key = sort_key(desc_date("date"), desc_ts("message_ts"), *[asc(c, nulls_last=True) for c in others if c != "message"])
    return one_copy_per_id(msgs, key)


def closest_city_messages(events: DataFrame, cities: DataFrame, require_sender: bool = False) -> DataFrame:
    """Located messages, one per id, each with its nearest city.

    Columns: message_id, message_ts, user_id, event_lat, event_lon, city,
    city_lat, city_lon, distance_km, date, timezone. The city is chosen per
    row before deduplication (no shuffle); a repeated id keeps the copy with
    the latest date, then latest message_ts, then smaller distance. With
    ``require_sender``, copies equal in date and time go to the smaller city and
    position instead, the order in which a sender's messages are read.
    """
    # Of the city, only its number by name and the distance travel with a message until its copies are resolved.
    located = with_nearest_number(located_messages(events, require_sender), cities, "event_lat", "event_lon", "nearest")
    key = sort_key(
        desc_date("date"),
        desc_ts("message_ts"),
        *([] if require_sender else [asc("nearest.km")]),
        asc("nearest.i"),
        asc("event_lat"),
        asc("event_lon"),
        asc("user_id"),
    )
    out = zone_columns(one_copy_per_id(located, key), cities, "nearest")
    return out.select(
        "message_id",
        "message_ts",
        "user_id",
        "event_lat",
        "event_lon",
        "city",
        "city_lat",
        "city_lon",
        "distance_km",
        "date",
        "timezone",
    )
