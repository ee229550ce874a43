"""Place dictionaries: curated cities, the raw town list and time-zone areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.text import parse_decimal_comma

# Text tables with a header whose values may hold separators, quotes, backslashes, line
# breaks and outer white space: quotes inside a value are doubled, nothing is trimmed.
TEXT_TABLE = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "",
}


def _read_table(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.options(**TEXT_TABLE, multiLine=True, sep=sep).csv(path)
    return spark.read.parquet(path)


def write_text_table(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace the text table at ``path``, a folder named ``.csv``; NULL and empty text are the same in it."""
    df.write.mode("overwrite").options(**TEXT_TABLE, quoteAll=True, sep=sep).csv(path)


def _id(df: DataFrame) -> Column:
    """The table's id, or a number for each row where it has none."""
    return F.col("id").try_cast("long") if "id" in df.columns else F.monotonically_increasing_id()


def conform_cities(df: DataFrame) -> DataFrame:
    """City dictionary with typed columns: id, city, city_lat, city_lon, timezone.

    Coordinates may arrive as text (a CSV read without schema inference);
    they are read with ``try_cast`` so a bad value is NULL, not a failure.
    """
    return df.select(
        _id(df).alias("id"),
        F.col("city").cast("string").alias("city"),
        F.col("city_lat").try_cast("double").alias("city_lat"),
        F.col("city_lon").try_cast("double").alias("city_lon"),
        F.col("timezone").cast("string").alias("timezone"),
    )


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated city dictionary from Parquet or a CSV with a header."""
    return conform_cities(_read_table(spark, path))


def candidate_cities(cities: DataFrame) -> DataFrame:
    """Cities that can be chosen as a nearest city: both coordinates present."""
    return cities.where(F.col("city_lat").isNotNull() & F.col("city_lon").isNotNull())


def read_raw_cities(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the raw town list (coordinates as locale text), from Parquet or a text file with or without an id column."""
    df = _read_table(spark, path, sep=sep)
    return df.select(
        _id(df).alias("id"),
        F.col("city").cast("string").alias("city"),
        F.col("lat").cast("string").alias("lat"),
        F.col("lng").cast("string").alias("lng"),
    )


def raw_city_coordinates(raw: DataFrame, exponent: bool = True) -> DataFrame:
    """Raw towns with numeric coordinates; ``valid`` when both parse."""
    lat = parse_decimal_comma("lat", exponent)
    lon = parse_decimal_comma("lng", exponent)
    return raw.select(
        "id",
        "city",
        lat.alias("city_lat"),
        lon.alias("city_lon"),
        (lat.isNotNull() & lon.isNotNull()).alias("valid"),
    )


def read_tz_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Time-zone areas: one ring of (lat, lon) vertices per row."""
    return spark.read.parquet(path).select("timezone", "ring")
