"""Activity hotspots: grid cells with far more messages than usual, joined into clusters.

Messages are counted once per cell of 1/200 degree, about 0.5 km. All else works
on cells, so it grows with the area covered and not with the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators.graph import component_labels
from geomarts.sources.sinks import work_root

CELLS_PER_DEGREE = 200
# Half of a cell's eight neighbours; the other half meet it from their side.
NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def hotspot_clusters(msgs: DataFrame, groups: list[str], density: float = 2.0) -> DataFrame:
    """Hotspots of located messages within each group, such as a city or a city's week.

    A cell is dense if it has at least ``density`` times the mean messages of its
    group's cells, so repeating all messages changes no cluster. Dense cells that
    share an edge or corner form one hotspot. Columns: the groups, hotspot (1, 2, ...
    by messages), cells, messages, senders (estimated, exact for up to 4096), lat and
    lon (mean position), radius_km (to the farthest cell) and share (of the group's
    messages).
    """
    work_root(msgs.sparkSession)
    y, x = (F.floor(F.col(c) * CELLS_PER_DEGREE) for c in ("event_lat", "event_lon"))
    cells = (
        msgs.groupBy(*groups, y.alias("y"), x.alias("x"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("event_lat").alias("lats"),
            F.sum("event_lon").alias("lons"),
            F.theta_sketch_agg("user_id", 12).alias("users"),
        )
        .checkpoint()
    )
    group = Window.partitionBy(*groups)
    dense = (
        cells.withColumns({"usual": F.avg("n").over(group), "all": F.sum("n").over(group)})
        .where(F.col("n") >= density * F.col("usual"))
        .withColumn("cell", F.xxhash64(*groups, "y", "x"))
    )
    beside = F.array(*[F.xxhash64(*groups, F.col("y") + dy, F.col("x") + dx) for dy, dx in NEIGHBOURS])
    links = dense.select(F.col("cell").alias("src"), F.explode(beside).alias("dst"))
    labels = component_labels(links.join(dense.select(F.col("cell").alias("dst")), "dst"))
    member = dense.join(labels.withColumnRenamed("node", "cell"), "cell", "left").withColumn("cluster", F.coalesce("component_id", "cell"))
    stats = member.groupBy(*groups, "cluster").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("n").alias("messages"),
        F.theta_sketch_estimate(F.theta_union_agg("users", 12)).alias("senders"),
        (F.sum("lats") / F.sum("n")).alias("lat"),
        (F.sum("lons") / F.sum("n")).alias("lon"),
        (F.sum("n") / F.max("all")).alias("share"),
        F.min(F.struct("y", "x")).alias("first"),
    )
    reach = haversine_km(F.col("lats") / F.col("n"), F.col("lons") / F.col("n"), "lat", "lon")
    radius = member.join(stats.select("cluster", "lat", "lon"), "cluster").groupBy("cluster").agg(F.max(reach).alias("radius_km"))
    place = F.row_number().over(group.orderBy(F.desc("messages"), "first"))
    return stats.join(radius, "cluster").select(
        *groups, place.alias("hotspot"), "cells", "messages", "senders", "lat", "lon", "radius_km", "share"
    )
