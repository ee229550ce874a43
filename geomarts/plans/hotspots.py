"""Jobs finding spatial activity hotspots within each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.functions.ordering import asc, desc_date, desc_ts, sort_key
from geomarts.functions.time import iso_week, iso_week_year
from geomarts.operators.clusters import hotspot_clusters
from geomarts.operators.messages import located_messages, one_copy_per_id
from geomarts.operators.spatial import nearest_zone
from geomarts.plans import sql, tables


def _placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located message once, with its nearest city."""
    key = sort_key(desc_date("date"), desc_ts("message_ts"), asc("event_lat"), asc("event_lon"), asc("user_id"))
    msgs = one_copy_per_id(located_messages(tables.events(spark, data_dir)), key)
    return nearest_zone(msgs, tables.cities(spark, data_dir), lat="event_lat", lon="event_lon")


def activity_hotspot_clusters(spark: SparkSession, data_dir: str, density: float = 2.0) -> DataFrame:
    """Hotspots finer than city centres, over all located messages of each nearest city."""
    return hotspot_clusters(_placed(spark, data_dir), ["city"], density)


def hotspot_clusters_by_week(spark: SparkSession, data_dir: str, density: float = 2.0) -> DataFrame:
    """Hotspots of each city and ISO week, to see where activity moves."""
    weekly = _placed(spark, data_dir).withColumns({"iso_year": iso_week_year("date"), "week": iso_week("date")})
    return hotspot_clusters(weekly, ["iso_year", "week", "city"], density).drop("senders", "radius_km")


# Plain-SQL statement of the weekly job, for checking it (see ``sql``).
HOTSPOT_CLUSTERS_BY_WEEK_SQL = f"""WITH RECURSIVE {sql.CANDIDATES},
loc AS (
  SELECT row_number() OVER () AS rid, event.message_id AS id, event.message_ts AS ts, lat, lon, date
  FROM geo_events WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL
),
one AS (
  (SELECT * FROM loc WHERE id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, ts DESC NULLS LAST, lat, lon) = 1)
  UNION ALL (SELECT * FROM loc WHERE id IS NULL)
),
near AS (
  SELECT o.*, c.city FROM one o CROSS JOIN cand c
  QUALIFY row_number() OVER (PARTITION BY o.rid ORDER BY {sql.haversine('o.lat', 'o.lon', 'c.city_lat', 'c.city_lon')}, c.city) = 1
),
cells AS (
  SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week, city,
    CAST(floor(lat * 200) AS BIGINT) AS y, CAST(floor(lon * 200) AS BIGINT) AS x, count(*) AS n, sum(lat) AS lats, sum(lon) AS lons
  FROM near GROUP BY ALL
),
dense AS (
  SELECT *, sum(n) OVER g AS total FROM cells
  WINDOW g AS (PARTITION BY iso_year, week, city)
  QUALIFY n >= 2 * avg(n) OVER g
),
reach AS (
  SELECT iso_year, week, city, y, x, y AS to_y, x AS to_x FROM dense
  UNION
  SELECT r.iso_year, r.week, r.city, r.y, r.x, d.y, d.x FROM reach r JOIN dense d
  ON d.iso_year = r.iso_year AND d.week = r.week AND d.city = r.city AND abs(d.y - r.to_y) <= 1 AND abs(d.x - r.to_x) <= 1
),
firsts AS (SELECT iso_year, week, city, y, x, min((to_y, to_x)) AS first FROM reach GROUP BY ALL),
spots AS (
  SELECT iso_year, week, city, first, count(*) AS cells, CAST(sum(n) AS BIGINT) AS messages,
    sum(lats) / sum(n) AS lat, sum(lons) / sum(n) AS lon, sum(n) / max(total) AS share
  FROM dense JOIN firsts USING (iso_year, week, city, y, x) GROUP BY ALL
)
SELECT * EXCLUDE (first), row_number() OVER (PARTITION BY iso_year, week, city ORDER BY messages DESC, first) AS hotspot FROM spots"""
