"""Jobs about where things are: nearest cities, distances, time zones.

Each job takes a Spark session and a data folder (see ``tables``) and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import local_time
from geomarts.operators import social
from geomarts.operators.messages import located_messages
from geomarts.operators.spatial import assign_timezone, nearest_zone, zone_distances
from geomarts.plans import marts, sql, tables
from geomarts.sources.sinks import replaced
from geomarts.sources.zones import candidate_cities, raw_city_coordinates as parse_raw_cities
from geomarts.sources.zones import read_cities, read_raw_cities, write_text_table


def events_closest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located message (one per id) with its nearest city and the distance."""
    return marts.events_closest_city(tables.events(spark, data_dir), tables.cities(spark, data_dir))


def user_last_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's current city, position, time and zone."""
    return marts.current_cities(tables.events(spark, data_dir), tables.cities(spark, data_dir))


def message_city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every located message row to every candidate city."""
    msgs = located_messages(tables.events(spark, data_dir))
    full = zone_distances(msgs, tables.cities(spark, data_dir), lat="event_lat", lon="event_lon")
    return full.select("message_id", "date", "city", "distance_km")


def nearest_city_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest city and distance for every event row of any kind."""
    ev = tables.events(spark, data_dir).select(
        "event_type", "date", "lat", "lon", F.col("event.message_id").alias("message_id")
    )
    return nearest_zone(ev, tables.cities(spark, data_dir)).select(
        "event_type", "date", "lat", "lon", "message_id", "city", "distance_km", "timezone"
    )


def _deduped_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located messages, a repeated id once (latest-dated copy), with nearest city."""
    return marts.events_closest_city(tables.events(spark, data_dir), tables.cities(spark, data_dir))


def messages_outside_coverage(spark: SparkSession, data_dir: str, max_km: float = 50.0) -> DataFrame:
    """Located messages farther than ``max_km`` from every city centre."""
    return _deduped_located(spark, data_dir).where(F.col("distance_km") > F.lit(float(max_km))).select(
        "message_id", "user_id", "date", "event_lat", "event_lon", "city", "distance_km"
    )


def city_catchment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate city: messages it is nearest to, their senders and distances."""
    located = _deduped_located(spark, data_dir)
    stats = located.groupBy("city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.min("distance_km").alias("min_km"),
        F.avg("distance_km").alias("avg_km"),
        F.max("distance_km").alias("max_km"),
    )
    names = candidate_cities(tables.cities(spark, data_dir)).select("city").distinct()
    return names.join(stats, "city", "left").select(
        "city",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("senders", F.lit(0)).alias("senders"),
        "min_km",
        "avg_km",
        "max_km",
    )


def local_time_of_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock time of every located message in its nearest city's zone."""
    return _deduped_located(spark, data_dir).select(
        "message_id",
        "user_id",
        "city",
        "timezone",
        "message_ts",
        local_time("message_ts", "timezone").alias("local_time"),
    )


def city_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance between every two candidate cities (city_a < city_b)."""
    c = candidate_cities(tables.cities(spark, data_dir)).select("city", "city_lat", "city_lon")
    a, b = c.alias("a"), c.alias("b")
    # The dictionary is a small, size-checked dimension; its pairs are the output.
    pairs = a.join(F.broadcast(b), F.col("a.city") < F.col("b.city"))
    return pairs.select(
        F.col("a.city").alias("city_a"),
        F.col("b.city").alias("city_b"),
        haversine_km("a.city_lat", "a.city_lon", "b.city_lat", "b.city_lon").alias("distance_km"),
    )


def event_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the time zone whose area contains its position."""
    ev = tables.events(spark, data_dir).select(
        "event_type", "date", "lat", "lon", F.col("event.message_id").alias("message_id")
    )
    return assign_timezone(ev, tables.tz_shapes(spark, data_dir))


def raw_city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw town list with its decimal-comma coordinates read as numbers."""
    return parse_raw_cities(tables.raw_cities(spark, data_dir))


def zone_dictionary(raw: DataFrame, shapes: DataFrame) -> DataFrame:
    """Raw towns with numeric coordinates and the time zone of their area."""
    parsed = parse_raw_cities(raw).drop("valid")
    return assign_timezone(parsed, shapes, lat="city_lat", lon="city_lon")


def zone_dictionary_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the city dictionary from the raw town list and time-zone areas, replacing the one at ``out`` if given."""
    return replaced(zone_dictionary(tables.raw_cities(spark, data_dir), tables.tz_shapes(spark, data_dir)), out)


def town_file_to_dictionary(spark: SparkSession, towns: str, shapes: DataFrame, out: str) -> DataFrame:
    """Turn a ``;``-separated town file (city, lat, lng) into the dictionary file at ``out``, and read it back.

    Names stay as they are, character for character; an empty name is NULL. Coordinates
    are plain digits with a decimal comma or point. ``out`` is comma-separated text with a
    header, a folder named ``.csv``, which the marts read as their city dictionary.
    """
    raw = read_raw_cities(spark, towns, sep=";")
    found = assign_timezone(parse_raw_cities(raw, exponent=False), shapes, lat="city_lat", lon="city_lon")
    write_text_table(found.select("city", "city_lat", "city_lon", "timezone"), out)
    named = F.when(F.col("city") != "", F.col("city"))
    return read_cities(spark, out).select(named.alias("city"), "city_lat", "city_lon", "timezone")


def city_timezone_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated time zone of each city against the area containing its centre."""
    c = tables.cities(spark, data_dir).select("id", "city", "timezone", "city_lat", "city_lon")
    tagged = assign_timezone(c, tables.tz_shapes(spark, data_dir), lat="city_lat", lon="city_lon", out="shape_timezone")
    return tagged.select(
        "id",
        "city",
        "timezone",
        "shape_timezone",
        F.coalesce(F.col("shape_timezone") == F.col("timezone"), F.lit(False)).alias("agrees"),
    )


def nearby_user_pairs(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """All user pairs within the radius, across or within cities."""
    latest = user_last_city(spark, data_dir)
    return social.nearby_pairs(latest, radius_km, same_city=None).select(
        "user_left", "user_right", "distance_km", "same_city"
    )


def approx_city_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of message distance per city.

    ``percentile_approx`` keeps a mergeable quantile summary per city, built
    on the map side; with accuracy 10,000 its rank error is at most n/10,000,
    and every returned value is one of the distances.
    """
    located = marts.sender_messages(tables.events(spark, data_dir), tables.cities(spark, data_dir))
    q = F.percentile_approx("distance_km", [0.5, 0.9], 10000)
    return located.groupBy("city").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "city", "messages", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km")
    )


# Plain-SQL statements of the jobs above, for checking them (see ``sql``).

EVENTS_CLOSEST_CITY_SQL = f"""WITH {sql.CLOSEST_CITY_CTES}
SELECT message_id, message_ts, user_id, event_lat, event_lon, city, city_lat, city_lon, distance_km, date, timezone FROM ecc"""

USER_LAST_CITY_SQL = f"""WITH {sql.SENDER_CLOSEST_CITY_CTES}, {sql.LAST_CITY_CTE}
SELECT * FROM ulc"""

MESSAGE_CITY_DISTANCES_SQL = f"""WITH {sql.CANDIDATES}
SELECT event.message_id AS message_id, date, c.city, {sql.haversine('lat', 'lon', 'c.city_lat', 'c.city_lon')} AS distance_km
FROM geo_events CROSS JOIN cand c
WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL"""

NEAREST_CITY_ALL_EVENTS_SQL = f"""WITH {sql.CANDIDATES},
ev AS (SELECT row_number() OVER () AS rid, event_type, date, lat, lon, event.message_id AS message_id FROM geo_events),
best AS (
  SELECT e.rid, c.city, c.timezone, {sql.haversine('e.lat', 'e.lon', 'c.city_lat', 'c.city_lon')} AS distance_km
  FROM ev e CROSS JOIN cand c WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.rid ORDER BY distance_km, c.city) = 1
)
SELECT e.event_type, e.date, e.lat, e.lon, e.message_id, b.city, b.distance_km, b.timezone
FROM ev e LEFT JOIN best b USING (rid)"""

MESSAGES_OUTSIDE_COVERAGE_SQL = f"""WITH {sql.CLOSEST_CITY_CTES}
SELECT message_id, user_id, date, event_lat, event_lon, city, distance_km FROM ecc WHERE distance_km > 50"""

CITY_CATCHMENT_STATS_SQL = f"""WITH {sql.CLOSEST_CITY_CTES}
SELECT c.city, count(e.city) AS messages, count(DISTINCT e.user_id) AS senders,
       min(e.distance_km) AS min_km, avg(e.distance_km) AS avg_km, max(e.distance_km) AS max_km
FROM cand c LEFT JOIN ecc e ON e.city = c.city GROUP BY c.city"""

LOCAL_TIME_OF_EVENTS_SQL = f"""WITH {sql.CLOSEST_CITY_CTES}
SELECT message_id, user_id, city, timezone, message_ts,
       CAST(timezone(timezone, message_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS local_time FROM ecc"""

CITY_DISTANCE_MATRIX_SQL = f"""WITH {sql.CANDIDATES}
SELECT a.city AS city_a, b.city AS city_b, {sql.haversine('a.city_lat', 'a.city_lon', 'b.city_lat', 'b.city_lon')} AS distance_km
FROM cand a JOIN cand b ON a.city < b.city"""

RAW_CITY_COORDINATES_SQL = """WITH p AS (
  SELECT id, city,
    TRY_CAST(replace(trim(lat, ' \t\n\r'), ',', '.') AS DOUBLE) AS city_lat,
    TRY_CAST(replace(trim(lng, ' \t\n\r'), ',', '.') AS DOUBLE) AS city_lon
  FROM raw_cities)
SELECT id, city, city_lat, city_lon, city_lat IS NOT NULL AND city_lon IS NOT NULL AS valid FROM p"""

NEARBY_USER_PAIRS_SQL = f"""WITH {sql.SENDER_CLOSEST_CITY_CTES}, {sql.LAST_CITY_CTE}, {sql.nearby_cte(1.0)}
SELECT user_left, user_right, distance_km, coalesce(l_city = r_city, false) AS same_city FROM nearby"""
