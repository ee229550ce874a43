"""The user mart's past: what each daily run would have shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators.history import city_history
from geomarts.plans import sql, tables
from geomarts.sources.sinks import replaced


def user_activity_history(spark: SparkSession, data_dir: str, min_days: int = 10, out: str | None = None) -> DataFrame:
    """Periods of each sender's current and home city; with a folder ``out``, replaces the history there."""
    found = city_history(tables.events(spark, data_dir), tables.cities(spark, data_dir), min_days)
    return replaced(found, out and f"{out}/user_activity_history")


# A plain-SQL statement of the job, for checking it (see ``sql``): the mart of every single day, then its periods.

USER_ACTIVITY_HISTORY_SQL = f"""WITH {sql.SENDER_CLOSEST_CITY_CTES},
calendar AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS d FROM geo_events),
seen AS MATERIALIZED (
  SELECT d, near.* FROM calendar JOIN near ON date <= d
  QUALIFY message_id IS NULL OR row_number() OVER (PARTITION BY d, message_id
    ORDER BY date DESC, message_ts DESC NULLS LAST, city, event_lat, event_lon, user_id) = 1),
latest AS (
  SELECT d, user_id, city AS act_city FROM seen
  QUALIFY row_number() OVER (PARTITION BY d, user_id ORDER BY date DESC, message_ts DESC NULLS LAST, message_id DESC NULLS LAST, city) = 1),
active AS (SELECT DISTINCT d, user_id, city, date FROM seen),
islands AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY d, user_id, city ORDER BY date) AS INTEGER) AS island FROM active),
streaks AS (SELECT d, user_id, city, max(date) AS last_day, count(*) AS days FROM islands GROUP BY d, user_id, city, island HAVING count(*) >= 10),
homes AS (
  SELECT d, user_id, city AS home_city FROM streaks
  QUALIFY row_number() OVER (PARTITION BY d, user_id ORDER BY last_day DESC, days DESC, city) = 1),
states AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id, act_city, home_city ORDER BY d) AS INTEGER) AS period
  FROM latest LEFT JOIN homes USING (d, user_id))
SELECT user_id, min(d) AS valid_from, nullif(max(d), (SELECT max(d) FROM calendar)) AS valid_to, act_city, home_city
FROM states GROUP BY user_id, act_city, home_city, period"""
