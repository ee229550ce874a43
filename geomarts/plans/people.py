"""Jobs about people as a whole: who is influential, and where people are, without exposing anyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.ordering import asc, desc_date, desc_ts, sort_key
from geomarts.operators.influence import influence
from geomarts.operators.messages import located_messages, message_rows, one_copy_per_id
from geomarts.operators.privacy import LAST_LEVEL, crowd_cells
from geomarts.plans import tables


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user who writes or gets messages, with the share of the network's messaging that leads to them."""
    sent = message_rows(tables.events(spark, data_dir)).where("message_from <> message_to")
    return influence(sent.select(F.col("message_from").alias("src"), F.col("message_to").alias("dst")).distinct())


def anonymous_activity_map(spark: SparkSession, data_dir: str, min_people: int = 10) -> DataFrame:
    """Where messages are sent, in cells with at least ``min_people`` senders each; a repeated message counts once, as its latest copy."""
    key = sort_key(desc_date("date"), desc_ts("message_ts"), asc("event_lat"), asc("event_lon"), asc("user_id"))
    sent = one_copy_per_id(located_messages(tables.events(spark, data_dir), require_sender=True), key)
    return crowd_cells(sent.select("user_id", F.col("event_lat").alias("lat"), F.col("event_lon").alias("lon")), min_people)


# A plain-SQL statement of the map, for checking it (see ``sql``): one pair of CTEs for each level.

_LEVELS = ",\n".join(
    f"""p{n} AS MATERIALIZED (SELECT {n} AS level, y, x, count(DISTINCT user_id) AS people, count(*) AS messages FROM r{n} GROUP BY y, x HAVING count(DISTINCT user_id) >= 10),
r{n + 1} AS MATERIALIZED (SELECT user_id, CAST(floor(y / 2.0) AS BIGINT) AS y, CAST(floor(x / 2.0) AS BIGINT) AS x FROM r{n} ANTI JOIN p{n} USING (y, x))"""
    for n in range(LAST_LEVEL + 1)
)

ANONYMOUS_ACTIVITY_MAP_SQL = f"""WITH loc AS (
  SELECT event.message_id AS message_id, event.message_from AS user_id, event.message_ts AS message_ts, lat, lon, date FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY message_id IS NULL OR row_number() OVER (PARTITION BY message_id ORDER BY date DESC NULLS LAST, message_ts DESC NULLS LAST, lat, lon, user_id) = 1),
r0 AS MATERIALIZED (SELECT user_id, CAST(floor(lat * 100) AS BIGINT) AS y, CAST(floor(lon * 100) AS BIGINT) AS x FROM loc),
{_LEVELS}
SELECT level, y AS cell_lat, x AS cell_lon, people, messages FROM ({' UNION ALL '.join(f'SELECT * FROM p{n}' for n in range(LAST_LEVEL + 1))})"""
