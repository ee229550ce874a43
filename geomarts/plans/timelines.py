"""Jobs about users over time: home and current cities, routes, runs and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.ordering import asc, desc_date, desc_ts, sort_key
from geomarts.functions.time import calendar_month, calendar_year, iso_week, iso_week_year, local_time
from geomarts.operators import timeline
from geomarts.operators.messages import located_messages, one_copy_per_id
from geomarts.plans import marts, refresh, sql, tables
from geomarts.sources.sinks import work_root


def _senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sender_messages(tables.events(spark, data_dir), tables.cities(spark, data_dir))


def user_activity_mart(spark: SparkSession, data_dir: str, min_days: int = 10, start=None, end=None, out: str | None = None) -> DataFrame:
    """Daily user mart: current city, home city, route and local time of the latest message.

    Reads the days from ``start`` to ``end``. With a folder ``out``, replaces the mart and
    the two datasets it rests on there.
    """
    ev, cities = tables.events(spark, data_dir, start, end), tables.cities(spark, data_dir)
    if out is not None:
        return refresh.write_user_activity(ev, cities, out, min_days)
    # Written once: current city, home city and route all read it, and so agree.
    work_root(spark)
    located = marts.sender_messages(ev, cities).checkpoint()
    return marts.user_activity(located, marts.user_last_city(located), min_days)


def user_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days each user messaged from each city, with message counts."""
    return timeline.user_city_days(_senders(spark, data_dir))


def city_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive active days per user and city."""
    runs = timeline.city_runs(timeline.user_city_days(_senders(spark, data_dir)))
    return runs.select("user_id", "city", "first_day", "last_day", "days")


def home_city(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Each user's home city: latest-ending run of at least ``min_days`` days."""
    return timeline.home_city(timeline.city_runs(timeline.user_city_days(_senders(spark, data_dir))), min_days)


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's route of cities with consecutive repeats collapsed."""
    return timeline.travel_history(_senders(spark, data_dir))


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move between consecutive located messages of a user."""
    return timeline.city_changes(_senders(spark, data_dir))


def users_away_from_home(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Users whose current city differs from their home city."""
    ev, cities = tables.events(spark, data_dir), tables.cities(spark, data_dir)
    located = marts.sender_messages(ev, cities)
    latest = marts.user_last_city(located)
    homes = timeline.home_city(timeline.city_runs(timeline.user_city_days(located)), min_days)
    return latest.join(homes, "user_id").where(F.col("act_city") != F.col("home_city")).select(
        "user_id",
        "act_city",
        "home_city",
        "home_last_day",
        F.datediff("date", "home_last_day").alias("days_away"),
    )


def longest_streak_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive active days in one city."""
    runs = timeline.city_runs(timeline.user_city_days(_senders(spark, data_dir)))
    return timeline.longest_run(runs).select("user_id", "city", "first_day", "last_day", "days")


def city_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly moves between each origin and destination city."""
    moves = timeline.city_changes(_senders(spark, data_dir))
    return moves.groupBy(
        calendar_year("date").alias("year"), calendar_month("date").alias("month"), "from_city", "to_city"
    ).agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))


def user_city_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and city: active days, messages, first and last day, share of days."""
    days = timeline.user_city_days(_senders(spark, data_dir))
    per_city = days.groupBy("user_id", "city").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("messages").alias("messages"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    active = days.groupBy("user_id").agg(F.count_distinct("date").alias("active_days"))
    return per_city.join(active, "user_id").select(
        "user_id",
        "city",
        "days",
        "messages",
        "first_day",
        "last_day",
        (F.col("days") / F.col("active_days")).alias("share"),
    )


def _timed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located messages with a sender and a send time, one copy of each id."""
    msgs = located_messages(tables.events(spark, data_dir), require_sender=True).where(
        F.col("message_ts").isNotNull()
    )
    key = sort_key(desc_date("date"), desc_ts("message_ts"), asc("user_id"), asc("event_lat"), asc("event_lon"))
    return one_copy_per_id(msgs, key)


def user_daily_travel_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each user covered per day over consecutive located messages."""
    return timeline.daily_travel_km(_timed_messages(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str, max_kmh: float = 1000.0, min_km: float = 50.0) -> DataFrame:
    """Consecutive messages of a user too far apart for the time between them: shared accounts and false positions."""
    return timeline.impossible_legs(_timed_messages(spark, data_dir), max_kmh, min_km)


def city_daily_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and messages per city and day."""
    return _senders(spark, data_dir).groupBy("city", "date").agg(
        F.count_distinct("user_id").alias("senders"), F.count(F.lit(1)).alias("messages")
    )


def city_weekly_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and messages per city and ISO week (never split by month)."""
    return _senders(spark, data_dir).groupBy(
        "city", iso_week_year("date").alias("iso_year"), iso_week("date").alias("week")
    ).agg(F.count_distinct("user_id").alias("senders"), F.count(F.lit(1)).alias("messages"))


def approx_distinct_senders_per_city_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly senders per city estimated with theta sketches.

    Sketches merge on the map side, so the cost per week is the sketch, not the
    set of senders. A sketch holds 4096 hashes and is exact below that; beyond,
    its standard error is under 2%.
    """
    return _senders(spark, data_dir).groupBy(
        "city", iso_week_year("date").alias("iso_year"), iso_week("date").alias("week")
    ).agg(F.count(F.lit(1)).alias("messages"), F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 12)).alias("senders"))


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located messages per city by hour of the city's own local day."""
    located = _senders(spark, data_dir).where(F.col("message_ts").isNotNull())
    hour = F.hour(local_time("message_ts", "timezone"))
    return located.groupBy("city", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders")
    )


# Plain-SQL statements of the jobs above, for checking them (see ``sql``).

_BASE = f"WITH {sql.SENDER_CLOSEST_CITY_CTES}"

USER_ACTIVITY_MART_SQL = f"""{_BASE}, {sql.LAST_CITY_CTE}, {sql.RUNS_CTES}, {sql.home_cte(10)}, {sql.PREV_CITY_CTE},
travel AS (
  SELECT user_id,
         list(city ORDER BY date NULLS FIRST, message_ts NULLS FIRST, message_id NULLS FIRST, city, event_lat, event_lon) AS travel_array
  FROM prev WHERE prev_city IS NULL OR prev_city <> city GROUP BY user_id
)
SELECT u.user_id, u.act_city, h.home_city, u.message_ts, u.timezone, u.date AS last_event_date, h.home_last_day,
       t.travel_array, CAST(len(t.travel_array) AS INTEGER) AS travel_count,
       CAST(timezone(u.timezone, u.message_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS local_time
FROM ulc u LEFT JOIN home h USING (user_id) LEFT JOIN travel t USING (user_id)"""

USER_CITY_DAYS_SQL = f"""{_BASE}, {sql.RUNS_CTES}
SELECT * FROM days"""

CITY_STREAKS_SQL = f"""{_BASE}, {sql.RUNS_CTES}
SELECT * FROM runs"""

HOME_CITY_SQL = f"""{_BASE}, {sql.RUNS_CTES}, {sql.home_cte(10)}
SELECT * FROM home"""

TRAVEL_HISTORY_SQL = f"""{_BASE}, {sql.PREV_CITY_CTE}
SELECT user_id,
       list(city ORDER BY date NULLS FIRST, message_ts NULLS FIRST, message_id NULLS FIRST, city, event_lat, event_lon) AS travel_array,
       CAST(count(*) AS INTEGER) AS travel_count
FROM prev WHERE prev_city IS NULL OR prev_city <> city GROUP BY user_id"""

CITY_CHANGES_SQL = f"""{_BASE}, {sql.PREV_CITY_CTE}
SELECT user_id, prev_city AS from_city, city AS to_city, date, message_ts, message_id FROM prev WHERE prev_city <> city"""

USERS_AWAY_FROM_HOME_SQL = f"""{_BASE}, {sql.LAST_CITY_CTE}, {sql.RUNS_CTES}, {sql.home_cte(10)}
SELECT u.user_id, u.act_city, h.home_city, h.home_last_day, CAST(u.date - h.home_last_day AS INTEGER) AS days_away
FROM ulc u JOIN home h USING (user_id) WHERE u.act_city <> h.home_city"""

LONGEST_STREAK_PER_USER_SQL = f"""{_BASE}, {sql.RUNS_CTES}
SELECT user_id, city, first_day, last_day, days FROM runs
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, last_day DESC, city) = 1"""

CITY_FLOW_MATRIX_SQL = f"""{_BASE}, {sql.PREV_CITY_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, prev_city AS from_city, city AS to_city,
       count(*) AS moves, count(DISTINCT user_id) AS users
FROM prev WHERE prev_city <> city GROUP BY ALL"""

USER_CITY_DWELL_SQL = f"""{_BASE}, {sql.RUNS_CTES},
act AS (SELECT user_id, count(DISTINCT date) AS active FROM days GROUP BY user_id)
SELECT d.user_id, d.city, count(*) AS days, sum(d.messages) AS messages, min(d.date) AS first_day, max(d.date) AS last_day,
       count(*) / any_value(a.active) AS share
FROM days d JOIN act a USING (user_id) GROUP BY d.user_id, d.city"""

_TIMED_CTES = """m AS (
  SELECT event.message_id AS message_id, event.message_from AS user_id, event.message_ts AS message_ts, lat, lon, date
  FROM geo_events
  WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL
    AND event.message_from IS NOT NULL AND event.message_ts IS NOT NULL
),
d AS (
  (SELECT * FROM m WHERE message_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY date DESC, message_ts DESC, user_id, lat, lon) = 1)
  UNION ALL (SELECT * FROM m WHERE message_id IS NULL)
)"""

_LEG_KM = sql.haversine("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")
_IN_ORDER = "WINDOW w AS (PARTITION BY user_id ORDER BY message_ts, message_id NULLS FIRST, lat, lon)"

USER_DAILY_TRAVEL_KM_SQL = f"""WITH {_TIMED_CTES},
legs AS (SELECT user_id, CAST(message_ts AS DATE) AS day, {_LEG_KM} AS km FROM d {_IN_ORDER})
SELECT user_id, day, count(*) AS messages, coalesce(sum(km), 0.0) AS km FROM legs GROUP BY ALL"""

IMPOSSIBLE_TRAVEL_SQL = f"""WITH {_TIMED_CTES},
legs AS (
  SELECT user_id, lag(message_id) OVER w AS from_message_id, message_id AS to_message_id,
    lag(message_ts) OVER w AS from_ts, message_ts AS to_ts, {_LEG_KM} AS km,
    date_diff('microsecond', lag(message_ts) OVER w, message_ts) / 3.6e9 AS hours
  FROM d {_IN_ORDER}
)
SELECT * FROM legs WHERE km > 50 AND km > 1000 * hours"""

CITY_DAILY_ACTIVE_SENDERS_SQL = f"""{_BASE}
SELECT city, date, count(DISTINCT user_id) AS senders, count(*) AS messages FROM ecc GROUP BY ALL"""

CITY_WEEKLY_ACTIVE_SENDERS_SQL = f"""{_BASE}
SELECT city, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
       count(DISTINCT user_id) AS senders, count(*) AS messages FROM ecc GROUP BY ALL"""

LOCAL_HOUR_ACTIVITY_SQL = f"""{_BASE}
SELECT city, CAST(hour(timezone(timezone, message_ts AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour,
       count(*) AS messages, count(DISTINCT user_id) AS senders
FROM ecc WHERE message_ts IS NOT NULL GROUP BY ALL"""
