"""Each sender's current and home city as every past day would have shown them.

A message that is delivered again counts from then on by its later copy, so what was
known of a day can shrink afterwards. Messages are reduced to one row per sender, city,
day and time of withdrawal before they meet: a sender's rows are bounded by the calendar
and the number of cities, however many messages there are.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.ordering import asc, desc_long, desc_ts, first_by, sort_key
from geomarts.operators.messages import located_messages
from geomarts.operators.spatial import with_nearest_number, zone_array

# Day number of what was never withdrawn.
FOREVER = 2**31 - 1
PERIOD = pa.schema([("user_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("act", pa.int32()), ("home", pa.int32())])


def delivered_copies(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Located messages with a sender, one per id and delivery day, each until the id's next delivery.

    Columns: user_id, message_id, message_ts, city (its number by name), and the day
    numbers day and until. Copies of one day go to the latest send time, then the
    smaller city, position and sender. Rows without a delivery day are left out.
    """
    near = with_nearest_number(located_messages(events, require_sender=True), cities, "event_lat", "event_lon", "near")
    near = near.where(F.col("date").isNotNull() & F.col("near").isNotNull()).withColumn("city", F.col("near.i"))
    first = sort_key(desc_ts("message_ts"), asc("city"), asc("event_lat"), asc("event_lon"), asc("user_id"))
    values = ["user_id", "message_ts", "city"]
    daily = near.where(F.col("message_id").isNotNull()).groupBy("message_id", "date").agg(first_by(first, values))
    following = F.lead("date").over(Window.partitionBy("message_id").orderBy("date"))
    copies = daily.select("message_id", "date", "pick.row.*", following.alias("next"))
    single = near.where(F.col("message_id").isNull()).select("message_id", "date", *values, F.lit(None).cast("date").alias("next"))
    return copies.unionByName(single).select(
        "user_id", "message_id", "message_ts", "city",
        F.unix_date("date").alias("day"), F.coalesce(F.unix_date("next"), F.lit(FOREVER)).alias("until"),
    )


def periods_of(rows: list[tuple[int, int, int]], min_days: int) -> list[tuple[int, int, int, int]]:
    """Periods (first day, last day, current city, home city) of one sender.

    ``rows`` holds (day, until, city) of the sender's messages, later messages last. A
    home city of 0 means none; a last day of FOREVER, a period that still lasts.
    """
    arriving, leaving, until_of = defaultdict(list), defaultdict(list), {}
    for place, (day, until, city) in enumerate(rows):
        arriving[day].append((-place, until, city))
        until_of[city, day] = max(until, until_of.get((city, day), 0))
    for (city, day), until in until_of.items():
        leaving[until].append((city, day))
    # Length of the run that ends on a day in a city, and heaps whose outdated entries leave when they come up.
    length, latest, ends, periods = {}, [], [], []

    def extend(city: int, day: int) -> None:
        length[city, day] = length.get((city, day - 1), 0) + 1
        if length[city, day] >= min_days:
            heappush(ends, (-day, -length[city, day], city))

    for today in sorted({*arriving, *(until for _, until, _ in rows if until < FOREVER)}):
        for city, day in leaving.get(today, ()):
            del length[city, day]
            while (city, day + 1) in length:  # the rest of the run is shorter now
                day += 1
                extend(city, day)
        for message in arriving.get(today, ()):
            heappush(latest, message)
        for city in {city for _, _, city in arriving.get(today, ())}:
            extend(city, today)
        while latest and latest[0][1] <= today:
            heappop(latest)
        while ends and length.get((ends[0][2], -ends[0][0])) != -ends[0][1]:
            heappop(ends)
        now = (latest[0][2], ends[0][2] if ends else 0) if latest else None
        if periods and periods[-1][1] == FOREVER:
            if periods[-1][2:] == now:
                continue
            periods[-1] = (periods[-1][0], today - 1, *periods[-1][2:])
        if now:
            periods.append((today, FOREVER, *now))
    return periods


def city_history(events: DataFrame, cities: DataFrame, min_days: int = 10) -> DataFrame:
    """One row per sender and longest period in which neither current nor home city changed.

    Columns: user_id, valid_from, valid_to (NULL while it lasts), act_city, home_city
    (NULL without a run of ``min_days`` days). Days before the first message, or after
    every message was delivered again under another sender, belong to no period.
    """
    days = delivered_copies(events, cities).groupBy("user_id", "city", "day", "until").agg(
        F.min(sort_key(desc_ts("message_ts"), desc_long("message_id"))).alias("recent")
    )
    in_order = Window.partitionBy("user_id").orderBy("day", F.desc("recent"), F.desc("city"))
    placed = days.select("user_id", "day", "until", "city", F.row_number().over(in_order).alias("place"))

    def of_sender(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        found = periods_of(list(zip(*(rows[c].to_pylist() for c in ("day", "until", "city")))), min_days)
        values = [[rows["user_id"][0].as_py()] * len(found), *map(list, zip(*found))]
        return pa.table([pa.array(v, t) for v, t in zip(values, PERIOD.types)], schema=PERIOD)

    found = placed.groupBy("user_id").applyInArrow(of_sender, "user_id long, first int, last int, act int, home int")
    zones = zone_array(cities)
    return found.select(
        "user_id",
        F.date_from_unix_date("first").alias("valid_from"),
        F.when(F.col("last") < FOREVER, F.date_from_unix_date("last")).alias("valid_to"),
        F.get(zones, F.col("act") - 1)["city"].alias("act_city"),
        F.get(zones, F.col("home") - 1)["city"].alias("home_city"),
    )
