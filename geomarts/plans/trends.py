"""Jobs about what changes: tags on the rise, and what a larger city dictionary would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.ordering import asc, desc_date, desc_long, desc_ts, first_by, sort_key
from geomarts.functions.text import OUTER_SPACE
from geomarts.operators.messages import located_messages, one_copy_per_id
from geomarts.operators.spatial import nearest_zone
from geomarts.plans import sql, tables
from geomarts.sources.events import MESSAGE
from geomarts.sources.zones import candidate_cities, raw_city_coordinates


def trending_tags(events: DataFrame, cities: DataFrame, k: int = 10, base: int = 4) -> DataFrame:
    """The ``k`` tags per city and week whose users grew most over the mean of the ``base`` weeks before.

    A user counts once per tag, city and week, whatever the tag's case and outer space.
    The log's first ``base`` weeks have nothing to compare with and get no rows. Columns:
    city, week (its Monday), rank, tag, people, usual, rise.
    """
    sent = events.where((F.col("event_type") == MESSAGE) & F.col("event.message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    used = nearest_zone(sent.where(F.size("event.tags") > 0).select(F.col("event.message_from").alias("user_id"), F.col("event.tags").alias("tags"), "date", "lat", "lon"), cities)
    week = F.to_date(F.date_trunc("week", "date"))
    uses = used.select("city", week.alias("week"), "user_id", F.explode("tags").alias("tag")).withColumn("tag", F.lower(F.regexp_replace("tag", OUTER_SPACE, "")))
    people = uses.where("tag <> ''").distinct().groupBy("city", "tag", "week").agg(F.count(F.lit(1)).alias("people"))
    number = F.datediff("week", F.lit("1970-01-05").cast("date")) / 7
    before = Window.partitionBy("city", "tag").orderBy(number.cast("long")).rangeBetween(-base, -1)
    best = Window.partitionBy("city", "week").orderBy(F.desc("rise"), F.desc("people"), "tag")
    first = events.agg(F.date_add(F.to_date(F.date_trunc("week", F.min("date"))), 7 * base)).scalar()
    return (
        people.withColumn("usual", F.coalesce(F.sum("people").over(before), F.lit(0)) / F.lit(base))
        .withColumn("rise", F.col("people") - F.col("usual"))
        .where((F.col("rise") > 0) & (F.col("week") >= first))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("city", "week", "rank", "tag", "people", "usual", "rise")
    )


def dictionary_moves(events: DataFrame, cities: DataFrame, towns: DataFrame) -> DataFrame:
    """Messages and residents that each city would lose to each town if ``towns`` joined the dictionary.

    ``towns`` has a name and coordinates; rows with one name are one place with several
    centres. A repeated message counts once, as its latest copy. Residents are senders
    whose latest message moves. Columns: old_city, new_city, messages, senders, residents,
    km_saved (mean fall in distance to the centre).
    """
    key = sort_key(desc_date("date"), desc_ts("message_ts"), asc("event_lat"), asc("event_lon"), asc("user_id"))
    sent = one_copy_per_id(located_messages(events), key)
    both = candidate_cities(cities).select("city", "city_lat", "city_lon", "timezone").unionByName(towns, allowMissingColumns=True)
    names = lambda side: {"city": f"{side}_city", "city_lat": "__lat", "city_lon": "__lon", "timezone": "__zone", "distance_km": f"{side}_km"}
    placed = sent
    for side, dictionary in (("old", cities), ("new", both)):
        placed = nearest_zone(placed, dictionary, "event_lat", "event_lon", names(side)).drop("__lat", "__lon", "__zone")
    moved = placed.where("old_city <> new_city").groupBy("old_city", "new_city").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders"), F.avg(F.col("old_km") - F.col("new_km")).alias("km_saved")
    )
    latest = sort_key(desc_date("date"), desc_ts("message_ts"), desc_long("message_id"), asc("event_lat"), asc("event_lon"))
    homes = placed.where("user_id IS NOT NULL").groupBy("user_id").agg(first_by(latest, ["old_city", "new_city"])).select("pick.row.*")
    residents = homes.where("old_city <> new_city").groupBy("old_city", "new_city").agg(F.count(F.lit(1)).alias("residents"))
    return moved.join(residents, ["old_city", "new_city"], "left").select(
        "old_city", "new_city", "messages", "senders", F.coalesce("residents", F.lit(0)).alias("residents"), "km_saved"
    )


def trending_tags_by_city(spark: SparkSession, data_dir: str, k: int = 10, base: int = 4) -> DataFrame:
    """Hashtags that more people than usual use in a city each week."""
    return trending_tags(tables.events(spark, data_dir), tables.cities(spark, data_dir), k, base)


def dictionary_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the cities would lose if the raw list's towns with valid coordinates joined the dictionary."""
    towns = raw_city_coordinates(tables.raw_cities(spark, data_dir), exponent=False).where(
        F.col("city").isNotNull() & F.col("city_lat").between(-90, 90) & F.col("city_lon").between(-180, 180)
    )
    return dictionary_moves(tables.events(spark, data_dir), tables.cities(spark, data_dir), towns.select("city", "city_lat", "city_lon"))


# Plain-SQL statements of the jobs above, for checking them (see ``sql``).

TRENDING_TAGS_BY_CITY_SQL = f"""WITH {sql.SENDER_CLOSEST_CITY_CTES},
places AS (SELECT DISTINCT event_lat AS lat, event_lon AS lon, city FROM near),
uses AS (SELECT lat, lon, CAST(date_trunc('week', date) AS DATE) AS week, event.message_from AS u, unnest(event.tags) AS tag
         FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL),
people AS (SELECT city, week, lower(trim(tag, ' \t\n\r')) AS tag, count(DISTINCT u) AS people FROM uses JOIN places USING (lat, lon) GROUP BY ALL HAVING lower(trim(tag, ' \t\n\r')) <> ''),
compared AS (SELECT p.*, (SELECT coalesce(sum(b.people), 0) / 4 FROM people b
                          WHERE b.city = p.city AND b.tag = p.tag AND b.week < p.week AND b.week >= p.week - 28) AS usual FROM people p)
SELECT city, week, CAST(row_number() OVER (PARTITION BY city, week ORDER BY people - usual DESC, people DESC, tag) AS INTEGER) AS rank, tag, people, usual, people - usual AS rise
FROM compared WHERE people > usual AND week >= (SELECT CAST(date_trunc('week', min(date)) AS DATE) + 28 FROM geo_events) QUALIFY rank <= 10"""

_NUMBER = "CASE WHEN regexp_full_match(trim({0}, ' \t\n\r'), '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)') THEN CAST(replace(trim({0}, ' \t\n\r'), ',', '.') AS DOUBLE) END"

DICTIONARY_UPDATE_IMPACT_SQL = f"""WITH {sql.CANDIDATES},
towns AS (SELECT city, {_NUMBER.format('lat')} AS city_lat, {_NUMBER.format('lng')} AS city_lon FROM raw_cities WHERE city IS NOT NULL),
every AS (SELECT city, city_lat, city_lon, true AS old FROM cand
          UNION ALL SELECT *, false FROM towns WHERE city_lat BETWEEN -90 AND 90 AND city_lon BETWEEN -180 AND 180),
sent AS MATERIALIZED (
  SELECT event.message_id AS id, event.message_from AS u, event.message_ts AS t, lat, lon, date, row_number() OVER () AS rid FROM geo_events
  WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY date DESC, t DESC NULLS LAST, lat, lon, u NULLS FIRST) = 1),
far AS (SELECT rid, e.city, e.old, {sql.haversine('s.lat', 's.lon', 'e.city_lat', 'e.city_lon')} AS km FROM sent s CROSS JOIN every e),
placed AS (
  SELECT rid, min(struct_pack(km := km, city := city)) FILTER (WHERE old) AS o, min(struct_pack(km := km, city := city)) AS n FROM far GROUP BY rid),
moved AS (SELECT s.*, o.city AS old_city, n.city AS new_city, o.km - n.km AS saved,
                 u IS NOT NULL AND row_number() OVER (PARTITION BY u ORDER BY date DESC, t DESC NULLS LAST, id DESC NULLS LAST, lat, lon) = 1 AS latest
          FROM sent s JOIN placed USING (rid))
SELECT old_city, new_city, count(*) AS messages, count(DISTINCT u) AS senders, count(*) FILTER (WHERE latest) AS residents, avg(saved) AS km_saved
FROM moved WHERE old_city <> new_city GROUP BY ALL"""
