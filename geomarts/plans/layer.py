"""The working event layer: the raw log cleaned, placed and stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.ids import actor_id
from geomarts.operators.spatial import nearest_zone
from geomarts.plans import sql, tables
from geomarts.sources.events import EVENTS_SCHEMA, PAYLOAD_SCHEMA, in_date_range, write_event_layer
from geomarts.sources.sinks import fresh_path

# What the layer adds to the raw log's columns.
ADDED = [T.StructField("actor_id", T.LongType()), T.StructField("city", T.StringType()), T.StructField("timezone", T.StringType())]


def load_event_layer(events: DataFrame, cities: DataFrame, path: str, start=None, end=None) -> None:
    """Load the days from ``start`` to ``end`` into the layer at ``path``, replacing those days only.

    Rows that agree in every column and payload field are kept once; a NULL list, an
    empty list and a list holding NULL differ. Nothing else is dropped. Every row gets
    its actor and the city nearest to its position. As equal rows share a day, loading
    days one by one or together leaves the same layer. The payload stays as it is, so
    the marts read the layer like the raw log. A day for which the log has no rows any
    more keeps its earlier load.
    """
    clean = in_date_range(events, start, end).distinct()
    placed = nearest_zone(clean.withColumn("actor_id", actor_id("event")), cities)
    write_event_layer(placed, path, [f.name for f in ADDED])


def lifted(events: DataFrame, added: list[str] | None = None) -> DataFrame:
    """Events with each payload field as a column of its own, and the columns ``added``."""
    return events.select("event_type", "date", "lat", "lon", *(f"event.{f.name}" for f in PAYLOAD_SCHEMA.fields), *(added or []))


def read_event_layer(spark: SparkSession, path: str) -> DataFrame:
    """The layer's rows with the payload lifted to columns; none before the first load has rows."""
    layer = spark.read.schema(T.StructType(EVENTS_SCHEMA.fields + ADDED)).parquet(path)
    return lifted(layer, [f.name for f in ADDED])


def event_layer_load(spark: SparkSession, data_dir: str, start=None, end=None, out: str | None = None) -> DataFrame:
    """Load days of the raw log into the layer at ``out`` (a new folder without it) and return the layer."""
    path = out or fresh_path(spark, "event-layer")
    load_event_layer(tables.events(spark, data_dir), tables.cities(spark, data_dir), path, start, end)
    return read_event_layer(spark, path)


# A plain-SQL statement of the job above, for checking it (see ``sql``).

EVENT_LAYER_LOAD_SQL = f"""WITH {sql.CANDIDATES},
kept AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM geo_events)),
placed AS (
  SELECT k.rid, c.city, c.timezone FROM kept k CROSS JOIN cand c WHERE k.lat IS NOT NULL AND k.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k.rid ORDER BY {sql.haversine('k.lat', 'k.lon', 'c.city_lat', 'c.city_lon')}, c.city) = 1)
SELECT event_type, date, lat, lon, unnest(event), {sql.ACTOR} AS actor_id, p.city, p.timezone FROM kept LEFT JOIN placed p USING (rid)"""
