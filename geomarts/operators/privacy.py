"""Counts per place that never describe fewer than a given number of people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells of the finest level per degree, and the level of the coarsest cells.
CELLS_PER_DEGREE, LAST_LEVEL = 100, 15


def crowd_cells(points: DataFrame, min_people: int = 10) -> DataFrame:
    """Cells that hold points of at least ``min_people`` users, as fine as that allows.

    ``points`` has user_id, lat and lon. Cells of one level are twice as wide as those
    of the level before. Points of a cell with too few people pass on to the next level;
    what is left after the last one is withheld. Columns: level, cell_lat and cell_lon
    (position in cell widths, rounded down), people and messages.
    """
    cell = lambda c: F.floor(F.col(c) * F.lit(float(CELLS_PER_DEGREE)))
    # A row per user and cell is all that the levels need.
    left = points.select(cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon"), "user_id", F.lit(1).alias("messages"))
    published = []
    for level in range(LAST_LEVEL + 1):
        own = left.groupBy("cell_lat", "cell_lon", "user_id").agg(F.sum("messages").alias("messages")).checkpoint()
        cells = own.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("people"), F.sum("messages").alias("messages")).where(F.col("people") >= min_people)
        published.append(cells.select(F.lit(level).alias("level"), "cell_lat", "cell_lon", "people", "messages"))
        rest = own.join(cells.select("cell_lat", "cell_lon"), ["cell_lat", "cell_lon"], "left_anti")
        left = rest.withColumns({c: F.shiftright(c, 1) for c in ("cell_lat", "cell_lon")})
    return reduce(DataFrame.unionByName, published)
