"""The three marts and their helper datasets, composed from the operators.

Dependencies::

    events, cities -> events_closest_city -> user_last_city
    events_closest_city, user_last_city -> user_activity
    events, user_last_city -> events_geo_full -> geo_zones
    events, user_last_city -> friend_recommend

Every function takes and returns lazy DataFrames; only ``refresh_marts``
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.ids import actor_id
from geomarts.functions.time import local_time
from geomarts.operators import periods, social, timeline
from geomarts.operators.lookup import look_up
from geomarts.operators.messages import closest_city_messages
from geomarts.sources.events import PAYLOAD_SCHEMA


def events_closest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Located messages, one per id, with the nearest city (user_id may be NULL)."""
    return closest_city_messages(events, cities)


def sender_messages(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Located messages with a sender, one per id, with the nearest city."""
    return closest_city_messages(events, cities, require_sender=True)


def user_last_city(located: DataFrame) -> DataFrame:
    """Each sender's current city from located messages with their nearest city."""
    return timeline.latest_location(located)


def current_cities(events: DataFrame, cities: DataFrame) -> DataFrame:
    """user_last_city straight from the log."""
    return timeline.latest_location(sender_messages(events, cities))


def user_activity(located: DataFrame, latest: DataFrame, min_days: int = 10) -> DataFrame:
    """Current city, home city, route and the local time of the latest message."""
    senders = located.where(F.col("user_id").isNotNull())
    homes = timeline.home_city(timeline.city_runs(timeline.user_city_days(senders)), min_days)
    travel = timeline.travel_history(senders)
    return (
        latest.join(homes, "user_id", "left")
        .join(travel, "user_id", "left")
        .select(
            "user_id",
            "act_city",
            "home_city",
            "message_ts",
            "timezone",
            F.col("date").alias("last_event_date"),
            "home_last_day",
            "travel_array",
            "travel_count",
            local_time("message_ts", "timezone").alias("local_time"),
        )
    )


def events_geo_full(events: DataFrame, latest: DataFrame) -> DataFrame:
    """Every event flattened, with the unified actor and the actor's current city.

    The actor-to-city table has one row per user; Spark broadcasts it when
    its measured size allows and otherwise shuffles both sides, with the rows
    of very active actors, and those without an actor, dealt to several tasks.
    """
    flat = events.select(
        "event_type",
        "date",
        "lat",
        "lon",
        *[F.col(f"event.{f.name}").alias(f.name) for f in PAYLOAD_SCHEMA.fields],
        actor_id("event").alias("user_id_unified"),
    )
    cities = latest.select(F.col("user_id").alias("__uid"), F.col("act_city").alias("city"))
    joined = look_up(flat, cities, "user_id_unified", "__uid", ["date", "lat", "lon", "message_id", "datetime"])
    return joined.select(*flat.columns, F.when(F.col("city").isNotNull(), F.col("__uid")).alias("user_id"), "city")


def geo_zones(events: DataFrame, latest: DataFrame) -> DataFrame:
    """Weekly counts per city with the month's totals on each week row."""
    weekly = periods.zone_week_counts(events, latest)
    return periods.with_month_totals(weekly).select(
        "city",
        "year",
        "month",
        "week",
        "week_message",
        "week_reaction",
        "week_subscription",
        "week_user",
        "month_message",
        "month_reaction",
        "month_subscription",
        "month_user",
    )


def friend_recommend(events: DataFrame, latest: DataFrame, radius_km: float = 1.0, as_of=None, member_cap: int | None = None) -> DataFrame:
    """Pairs in one city within the radius, sharing a channel, never in contact.

    ``member_cap`` keeps only the first memberships in (channel, user) order,
    the way a trial run would; it is off by default.
    """
    members = social.channel_memberships(events)
    if member_cap is not None:
        members = social.first_members(members, member_cap)
    contacts = social.contact_edges(events)
    return social.recommend_friends(latest, members, contacts, radius_km, as_of)
