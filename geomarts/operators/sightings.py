"""As-of join: what was last known of a key at the time of each row.

A key's timeline is cut into minutes. Inside a minute the last sighting is carried
forward row by row; what was known before the minute comes from a summary with one
row per key and minute. So a key that holds a large share of all rows is spread
over as many tasks as it has minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.ordering import first_by
from geomarts.operators.timeline import minute_of


def last_seen(rows: DataFrame, sightings: DataFrame, key: str, at: str, seen_at: str, first: Column, values: list[str]) -> DataFrame:
    """Add ``values`` of the last sighting of each row's key, not after the row's time.

    ``sightings`` has the columns ``key`` and ``seen_at``, which is best one of
    ``values``. Sightings of one key and time go by the sort key ``first``. A row
    without a key, a time or an earlier sighting gets NULLs. No row is dropped or
    repeated. A column of ``rows`` named like one of ``values`` is replaced.
    """
    kept = [F.col(c) for c in rows.columns if c not in values]
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    marks = (
        sightings.where(F.col(key).isNotNull() & F.col(seen_at).isNotNull())
        .groupBy(F.col(key).alias("key"), F.col(seen_at).alias("at"))
        .agg(first_by(first, values))
        .select("key", "at", F.struct("at", F.col("pick.row").alias("found")).alias("mark"))
    )
    timed = rows.where(known).select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*kept).alias("row"))
    line = timed.unionByName(marks, allowMissingColumns=True).withColumn("minute", minute_of("at"))
    # A sighting comes before the rows of its own time.
    inside = Window.partitionBy("key", "minute").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        line.groupBy("key", "minute").agg(F.max("mark").alias("mark"))
        .select("key", "minute", F.last("mark", ignorenulls=True).over(before).alias("earlier"))
    )
    found = (
        line.select("key", "minute", "row", F.last("mark", ignorenulls=True).over(inside).alias("mark"))
        .where(F.col("row").isNotNull())
        .join(earlier, ["key", "minute"])
        .select("row.*", F.coalesce("mark", "earlier").alias("__mark"))
    )
    found = found.select(*kept, *(F.col(f"__mark.found.{v}").alias(v) for v in values))
    return found.unionByName(rows.where(~known).select(*kept), allowMissingColumns=True)
