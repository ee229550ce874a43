"""Where a data folder keeps its tables, and how each is read.

A data folder holds one Parquet dataset per table: ``geo_events`` (the event
log, a file or a ``date=``-partitioned directory), ``cities``,
``raw_cities`` and ``tz_shapes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.events import read_events
from geomarts.sources.zones import read_cities, read_raw_cities, read_tz_shapes


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def events(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return read_events(spark, table_path(data_dir, "geo_events"), start, end)


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cities(spark, table_path(data_dir, "cities"))


def raw_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_cities(spark, table_path(data_dir, "raw_cities"))


def tz_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tz_shapes(spark, table_path(data_dir, "tz_shapes"))
