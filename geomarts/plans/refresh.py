"""The daily refresh: build and write all six datasets for one date range.

Located messages with a sender are written once to the work folder; the current
city and the user mart both read them, and so agree. ``user_last_city`` is read
back as the input of the rest. Reading written tables cuts the lineage, so
a lost executor costs a recomputation from the last written table, not
from the raw log. Every dataset is replaced in full, so a rerun with the
same parameters, also after a stop part-way, leaves the same six datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators.quality import validate_zone_dictionary
from geomarts.plans import marts, tables
from geomarts.sources.events import in_date_range
from geomarts.sources.sinks import fresh_path, replaced, work_root, write_dataset

DATASETS = (
    "events_closest_city",
    "user_last_city",
    "user_activity",
    "events_geo_full",
    "geo_zones",
    "friend_recommend",
)


def dataset_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_user_activity(events: DataFrame, cities: DataFrame, root: str, min_days: int = 10) -> DataFrame:
    """Replace events_closest_city, user_last_city and user_activity under ``root``; return the last."""
    write_dataset(marts.events_closest_city(events, cities), dataset_path(root, "events_closest_city"))
    work_root(events.sparkSession)
    senders = marts.sender_messages(events, cities).checkpoint()
    latest = replaced(marts.user_last_city(senders), dataset_path(root, "user_last_city"))
    return replaced(marts.user_activity(senders, latest, min_days), dataset_path(root, "user_activity"))


def write_geo_zones(events: DataFrame, latest: DataFrame, root: str) -> DataFrame:
    """Replace events_geo_full and geo_zones under ``root``; return the latter."""
    write_dataset(marts.events_geo_full(events, latest), dataset_path(root, "events_geo_full"))
    return replaced(marts.geo_zones(events, latest), dataset_path(root, "geo_zones"))


def build_marts(
    events: DataFrame,
    cities: DataFrame,
    out_root: str,
    start=None,
    end=None,
    min_days: int = 10,
    radius_km: float = 1.0,
    as_of=None,
    strict: bool = True,
) -> DataFrame:
    """Write the six datasets under ``out_root``; return rows written per dataset."""
    spark = events.sparkSession
    validate_zone_dictionary(cities, strict=strict)
    ev = in_date_range(events, start, end)
    write_user_activity(ev, cities, out_root, min_days)
    latest = spark.read.parquet(dataset_path(out_root, "user_last_city"))
    write_geo_zones(ev, latest, out_root)
    write_dataset(marts.friend_recommend(ev, latest, radius_km, as_of), dataset_path(out_root, "friend_recommend"))
    counts = [(name, spark.read.parquet(dataset_path(out_root, name)).count()) for name in DATASETS]
    return spark.createDataFrame(counts, "mart string, rows bigint")


def refresh_marts(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None, out: str | None = None) -> DataFrame:
    """Refresh the marts from a data folder into ``out``, replacing the datasets there.

    Without ``out`` they go to a new folder under the work root, for a trial run.
    """
    return build_marts(
        tables.events(spark, data_dir),
        tables.cities(spark, data_dir),
        out or fresh_path(spark, "marts"),
        start=start,
        end=end,
        as_of=as_of,
    )
