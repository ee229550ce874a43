"""Spatial operators: nearest city, distance tables, radius pairs and time-zone areas.

Design for scale:

* Each cell of a fixed globe grid lists the cities that can be nearest to some
  point in it. The lists come from the dictionary alone and travel to the tasks
  once, as a scalar subquery; an event looks up its cell and compares the few
  cities listed there. No event row is shuffled, whatever the dictionary's size.
* Pairs within a radius use a 3-D grid of cells of twice the radius' size and an
  equi-join on the cell, so the work grows with the pairs that are close,
  not with all pairs. Crowded cells are split into blocks on both sides, so
  that no task meets all points of a crowded place.
* Time-zone areas are cut into latitude bands; a point meets only the edges of
  its own band, by the even-odd rule.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz_km
from geomarts.sources.zones import candidate_cities

# Sides, in degrees, of the nested globe grid on which candidate cities are listed.
CELL_DEGREES = (45.0, 15.0, 5.0, 2.5)

# A cell of the finest grid whose centre is at most this far from a city has lists for
# PARTS * PARTS squares, if it has several candidates.
AMONG_CITIES_KM = 500.0
PARTS = 10

# Height, in degrees, of the latitude bands that time-zone areas are cut into.
BAND_DEGREES = 0.5

# Side of the grid cells in which close pairs are sought, in radii: wider cells have fewer points near their edges to copy, but more to compare.
CELL_RADII = 2

# A grid cell with more points than this, or more to compare them with, is split into blocks.
HOT_CELL_POINTS = 10_000

# Areas with more edges than this in all are joined by latitude band instead of sent to every task.
MOST_EDGES = 200_000

# Tasks that the points of a latitude band are dealt to.
BAND_PARTS = 16


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def zone_array(cities: DataFrame) -> Column:
    """All candidate cities as one array sorted by name, evaluated once per query.

    Elements are ``struct(city, city_lat, city_lon, timezone)``.
    """
    return _zones(cities).scalar()


def _zones(cities: DataFrame) -> DataFrame:
    return candidate_cities(cities).select(F.array_sort(F.collect_list(F.struct("city", "city_lat", "city_lon", "timezone"))).alias("zones"))


def _cell(lat: Column, lon: Column, side: float) -> Column:
    """Number of the grid cell, from 0, that holds a position; the poles belong to the outer rows."""
    rows, columns = round(180 / side), round(360 / side)
    row = F.least(F.greatest(F.floor((lat + 90.0) / side), F.lit(0)), F.lit(rows - 1))
    return row * columns + F.least(F.floor(F.pmod(lon + 180.0, F.lit(360.0)) / side), F.lit(columns - 1))


def _can_be_nearest(cell: Column, near: Column, side: float) -> Column:
    """Of the cities ``near``, those that are nearest to some point of the cell."""
    columns = round(360 / side)
    lat = F.floor(cell / columns) * side + (side / 2 - 90.0)
    lon = F.pmod(cell, F.lit(columns)) * side + (side / 2 - 180.0)
    return _nearest_around(lat, lon, near, side)


def _nearest_around(lat: Column, lon: Column, near: Column, side: float) -> Column:
    """Of the cities ``near``, those that are nearest to some point of the square of this side around a centre.

    A point is at most ``reach`` from the cell's centre, so its nearest city is at
    most twice that farther from the centre than the city nearest to the centre.
    """
    # Along the centre's parallel, then along a meridian; the small excess covers rounding.
    reach = F.radians(F.lit(side / 2)) * (1 + F.cos(F.radians(lat))) * EARTH_RADIUS_KM * 1.000001 + 0.001
    measured = F.transform(near, lambda z: F.struct(haversine_km(lat, lon, z["lat"], z["lon"]).alias("km"), z.alias("z")))

    def keep(cities: Column) -> Column:
        least = F.array_min(F.transform(cities, lambda m: m["km"]))
        return _once(least, lambda km: F.transform(F.filter(cities, lambda m: m["km"] <= km + 2 * reach), lambda m: m["z"]))

    return _once(measured, keep)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also where a lambda inside reads it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def candidate_grid(cities: DataFrame) -> Column:
    """For each cell of the finest grid, lists of the cities that can be nearest there, as ``struct(lat, lon, i)``.

    ``i`` is the place, from 1, in ``zone_array``. Coarse cells hand their lists down
    to the cells inside them. A cell has one list, or one for each of PARTS * PARTS
    squares if it lies among several cities: most points are there, and few cities are
    left to compare them with.
    """
    numbered = F.transform("zones", lambda z, i: F.struct(z["city_lat"].alias("lat"), z["city_lon"].alias("lon"), (i + 1).alias("i")))
    grid = _zones(cities).select(numbered.alias("near"), F.lit(0).cast("long").alias("cell"))
    outer = 360.0
    for side in CELL_DEGREES:
        # The first step opens the whole globe, the others the square of cells inside each cell.
        across, inside = round(360 / side), round(outer / side)
        down = round(180 / side) if outer == 360.0 else inside
        wide = round(360 / outer)
        corner = F.floor(F.col("cell") / wide) * down * across + F.pmod("cell", F.lit(wide)) * inside
        place = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down * inside - 1).cast("long")))
        grid = grid.select("near", corner.alias("corner"), place.alias("place"))
        grid = grid.select("near", (F.col("corner") + F.floor(F.col("place") / inside) * across + F.pmod("place", F.lit(inside))).alias("cell"))
        grid = grid.select("cell", _can_be_nearest(F.col("cell"), F.col("near"), side).alias("near"))
        if outer == 360.0:
            grid = grid.repartition(down * across, "cell")  # the rest of a large dictionary's work in parallel
        outer = side
    side = CELL_DEGREES[-1]
    columns = round(360 / side)
    south, west = F.floor(F.col("cell") / columns) * side - 90.0, F.pmod("cell", F.lit(columns)) * side - 180.0
    km = F.array_min(F.transform("near", lambda z: haversine_km(south + side / 2, west + side / 2, z["lat"], z["lon"])))
    among = (F.size("near") > 1) & (km <= AMONG_CITIES_KM)
    step = side / PARTS
    squares = F.transform(
        F.sequence(F.lit(0), F.lit(PARTS * PARTS - 1)),
        lambda n: _nearest_around(south + (F.floor(n / PARTS) + 0.5) * step, west + (n % PARTS + 0.5) * step, F.col("near"), step),
    )
    lists = F.when(among, squares).otherwise(F.array("near")).alias("lists")
    listed = F.array_sort(F.collect_list(F.struct("cell", "lists")))
    return grid.select("cell", lists).select(F.transform(listed, lambda c: c["lists"]).alias("grid")).scalar()


def _square(lat: Column, lon: Column) -> Column:
    """Number of the square, from 0, that holds a position within its cell of the finest grid."""
    side = CELL_DEGREES[-1]
    y, x = (lat + 90.0) / side, F.pmod(lon + 180.0, F.lit(360.0)) / side
    row = F.least(F.floor((y - F.least(F.floor(y), F.lit(round(180 / side) - 1))) * PARTS), F.lit(PARTS - 1))
    return F.greatest(row, F.lit(0)) * PARTS + F.least(F.floor((x - F.least(F.floor(x), F.lit(round(360 / side) - 1))) * PARTS), F.lit(PARTS - 1))


def with_nearest_number(points: DataFrame, cities: DataFrame, lat: str, lon: str, name: str) -> DataFrame:
    """Add ``name``, the distance ``km`` and number ``i`` of the nearest city: all that is needed to compare and sort."""
    la, lo = F.col(lat), F.col(lon)
    lists = F.when(la.isNotNull() & lo.isNotNull(), F.get(candidate_grid(cities), _cell(la, lo, CELL_DEGREES[-1]).cast("int")))
    # Cities are numbered by name, so the smallest struct also settles equal distances.
    best = F.array_min(F.transform("__near", lambda z: F.struct(haversine_km(la, lo, z["lat"], z["lon"]).alias("km"), z["i"].alias("i"))))
    near = F.get("__lists", F.when(F.size("__lists") > 1, _square(la, lo)).otherwise(0).cast("int"))
    return points.withColumn("__lists", lists).withColumn("__near", near).withColumn(name, best).drop("__lists", "__near")


def zone_columns(points: DataFrame, cities: DataFrame, name: str, out: dict[str, str] | None = None) -> DataFrame:
    """Replace ``name``, as found above, by the city's columns and the distance."""
    names = {c: c for c in ("city", "city_lat", "city_lon", "timezone", "distance_km")} | (out or {})
    distance = names.pop("distance_km")
    df = points.withColumn("__zone", F.when(F.col(name).isNotNull(), F.get(zone_array(cities), F.col(f"{name}.i") - 1)))
    return df.withColumns({names[k]: F.col(f"__zone.{k}") for k in names} | {distance: F.col(f"{name}.km")}).drop(name, "__zone")


def nearest_zone(
    points: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    out: dict[str, str] | None = None,
) -> DataFrame:
    """Attach the nearest city centre to each point, however far it is.

    Adds ``city``, ``city_lat``, ``city_lon``, ``timezone`` and
    ``distance_km`` (rename with ``out``). Equal distances go to the smaller
    city name in binary order. A point with a NULL coordinate gets NULLs;
    cities without coordinates are never chosen. Rows are neither dropped
    nor repeated, and no event row is shuffled.
    """
    return zone_columns(with_nearest_number(points, cities, lat, lon, "__best"), cities, "__best", out)


def zone_distances(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every point paired with every candidate city and the distance to it.

    The result has points x cities rows by definition; it is produced by
    exploding the in-task city array, so it needs no join and no shuffle.
    """
    tmp = "__zone"
    df = points.withColumn(tmp, F.explode(zone_array(cities)))
    return df.withColumns(
        {
            "city": F.col(f"{tmp}.city"),
            "city_lat": F.col(f"{tmp}.city_lat"),
            "city_lon": F.col(f"{tmp}.city_lon"),
            "timezone": F.col(f"{tmp}.timezone"),
            "distance_km": haversine_km(F.col(lat), F.col(lon), F.col(f"{tmp}.city_lat"), F.col(f"{tmp}.city_lon")),
        }
    ).drop(tmp)


def _half_steps(axes: int) -> list[tuple[int, ...]]:
    """Steps from a grid cell to itself and to one of every two opposite neighbours, so that each pair of cells is visited once."""
    return [step for step in product((-1, 0, 1), repeat=axes) if step >= (0,) * axes]


def pairs_within_radius(
    points: DataFrame,
    radius_km: float,
    id_col: str = "user_id",
    lat: str = "lat",
    lon: str = "lon",
    carry: list[str] | None = None,
    hot_cell_points: int = HOT_CELL_POINTS,
    at: str | None = None,
    within: int | None = None,
) -> DataFrame:
    """All pairs of points at most ``radius_km`` apart, each pair once.

    With ``at``, a column of whole numbers, only pairs that also differ by at most
    ``within`` in it. An id may have several points; they never pair up. Returns ``user_left < user_right`` (the
    ids), ``distance_km`` and, for each column in ``carry``, ``l_<col>`` and
    ``r_<col>``. Points are placed in a 3-D grid of cells of side
    CELL_RADII * ``radius_km``, to which ``at`` adds an axis; a pair within the radius
    has a chord no longer than its arc, so its two cells differ by at most one step on
    each axis. Each point stays in its cell and visits that cell and, of one half of the
    neighbours, those within its reach; the equi-join on the cell is followed by the
    exact tests.

    Where a cell has more than ``hot_cell_points`` points or about as many visitors, both
    are dealt to blocks, and every block of points meets every block of visitors in
    a task of its own. The list of such cells, which is broadcast, has at most
    15 * points / hot_cell_points rows (42 with ``at``).
    """
    if not radius_km or radius_km <= 0:
        raise ValueError("radius_km must be positive")
    carry = list(carry or [])
    r = float(radius_km)
    reach = {"cx": r, "cy": r, "cz": r} | ({} if at is None else {"ct": within})
    grid = [*reach]
    # Places on the axes, in cells.
    places = {n: c / F.lit(CELL_RADII * far) for c, (n, far) in zip([*unit_xyz_km(lat, lon), F.col(at or lat)], reach.items())}
    cell = [F.floor(c).alias(n) for n, c in places.items()]
    inside = F.struct(*((c - F.floor(c)).alias(n) for n, c in places.items())).alias("inside")
    point = F.struct(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(at or lat).alias("at"), *(F.col(c).alias(f"c_{c}") for c in carry))
    base = points.dropna(subset=[lat, lon, id_col, at or lat]).select(point.alias("p"), *cell, inside)
    half = _half_steps(len(grid))
    steps = F.explode(F.array(*[F.struct(*(F.lit(s).alias(n) for s, n in zip(step, grid))) for step in half])).alias("step")
    # A step of 1 leads to the cell below, one of -1 to the cell above; the small excess covers rounding.
    near_edge = 1 / CELL_RADII + 1e-6
    reached = reduce(and_, ((F.col(f"step.{n}") == 0) | (F.when(F.col(f"step.{n}") > 0, F.col(f"inside.{n}")).otherwise(1 - F.col(f"inside.{n}")) <= near_edge) for n in grid))
    visited = [(F.col(n) - F.col(f"step.{n}")).alias(n) for n in grid]

    own = base.groupBy(*grid).agg(F.count(F.lit(1)).alias("points"))
    # Cells with fewer points don't make a crowd of visitors, even all neighbours together.
    visitors = own.where(F.col("points") * len(half) > hot_cell_points).select("*", steps).select("points", *visited).groupBy(*grid).agg(F.sum("points").alias("visitors"))
    blocks = [F.ceil(F.col(n) / hot_cell_points).cast("int").alias(b) for n, b in (("points", "rows"), ("visitors", "columns"))]
    hot = F.broadcast(own.join(visitors, grid, "left").fillna(1, "visitors").select(*grid, *blocks).where("rows > 1 OR columns > 1"))

    def deal(side: DataFrame, mine: str, other: str) -> DataFrame:
        placed = side.join(hot, grid, "left")
        block = F.pmod(F.xxhash64("p"), F.coalesce(mine, F.lit(1))).cast("int")
        return placed.withColumn("__mine", block).withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))).drop(mine).withColumnRenamed("__mine", mine)

    left = deal(base.drop("inside"), "rows", "columns").withColumnRenamed("p", "a")
    right = deal(base.select("p", *grid, "inside", steps).where(reached).select("p", (F.greatest(*(F.abs(F.col(f"step.{n}")) for n in grid)) == 0).alias("same"), *visited), "columns", "rows")
    # Two points of one cell meet twice, those of two cells once.
    met = left.join(right.withColumnRenamed("p", "b"), [*grid, "rows", "columns"]).where((F.col("a.id") < F.col("b.id")) | ~F.col("same") & (F.col("a.id") != F.col("b.id")))
    distance = haversine_km("a.lat", "a.lon", "b.lat", "b.lon")
    first = F.col("a.id") < F.col("b.id")
    if at is not None:
        met = met.where(F.abs(F.col("a.at") - F.col("b.at")) <= within)
    near = met.where(distance <= F.lit(r)).select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("l"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("r"), distance.alias("distance_km")
    )
    ends = [F.col(f"{side}.c_{c}").alias(f"{side}_{c}") for c in carry for side in ("l", "r")]
    return near.select(F.col("l.id").alias("user_left"), F.col("r.id").alias("user_right"), "distance_km", *ends)


def banded_edges(shapes: DataFrame) -> DataFrame:
    """(band, ring_no, timezone, e): each edge in all latitude bands it reaches, as ``struct(x1, y1, x2, y2)``.

    Rings with fewer than three vertices are left out.
    """
    rings = shapes.where(F.col("timezone").isNotNull() & (F.size("ring") >= 3)).select("timezone", "ring", F.monotonically_increasing_id().alias("ring_no"))
    edge = F.transform(
        "ring",
        lambda a, i: F.struct(
            a["lon"].alias("x1"), a["lat"].alias("y1"),
            F.get(F.col("ring"), F.pmod(i + 1, F.size("ring")))["lon"].alias("x2"), F.get(F.col("ring"), F.pmod(i + 1, F.size("ring")))["lat"].alias("y2"),
        ),
    )
    edges = rings.select("timezone", "ring_no", F.explode(edge).alias("e"))
    return edges.select("*", F.explode(F.sequence(_band(F.least("e.y1", "e.y2")), _band(F.greatest("e.y1", "e.y2")))).alias("band"))


def area_bands(shapes: DataFrame) -> Column:
    """For each latitude band, the areas that reach into it with their edges there.

    Elements are ``struct(timezone, edges)``, one per ring.
    """
    by_ring = banded_edges(shapes).groupBy("band", "ring_no", "timezone").agg(F.collect_list("e").alias("edges"))
    by_band = by_ring.groupBy("band").agg(F.collect_list(F.struct("timezone", "edges")).alias("areas"))
    every = shapes.sparkSession.range(round(180 / BAND_DEGREES)).select(F.col("id").cast("int").alias("band"))
    listed = F.array_sort(F.collect_list(F.struct("band", F.coalesce("areas", F.array()).alias("areas"))))
    return every.join(by_band, "band", "left").select(F.transform(listed, lambda b: b["areas"]).alias("bands")).scalar()


def timezones_of(positions: DataFrame, shapes: DataFrame) -> DataFrame:
    """``__timezone`` of every distinct position (``__y``, ``__x``) inside an area, for areas of any size.

    Each position meets the edges of its band; the positions of a band are dealt to
    BAND_PARTS tasks, and its edges go to each.
    """
    y, x = F.col("__y"), F.col("__x")
    part = F.pmod(F.xxhash64("__y", "__x"), F.lit(BAND_PARTS)).cast("int").alias("part")
    placed = positions.where(y.isNotNull() & x.isNotNull()).distinct().select("__y", "__x", _band(y).alias("band"), part)
    edges = banded_edges(shapes).select("*", F.explode(F.sequence(F.lit(0), F.lit(BAND_PARTS - 1))).alias("part"))
    crossed = placed.join(edges, ["band", "part"]).where(_crosses(F.col("e"), x, y)).groupBy("__y", "__x", "ring_no", "timezone").agg(F.count(F.lit(1)).alias("n"))
    return crossed.where("n % 2 = 1").groupBy("__y", "__x").agg(F.min("timezone").alias("__timezone"))


def _band(lat: Column) -> Column:
    last = round(180 / BAND_DEGREES) - 1
    return F.least(F.greatest(F.floor((lat + 90.0) / BAND_DEGREES).cast("int"), F.lit(0)), F.lit(last))


def _crosses(e: Column, x: Column, y: Column) -> Column:
    """Whether an edge crosses the line that runs east from a point."""
    straddles = (e["y1"] > y) != (e["y2"] > y)
    # Only evaluated when the edge straddles y, so its ends differ there.
    at = (e["x2"] - e["x1"]) * (y - e["y1"]) / F.when(e["y2"] != e["y1"], e["y2"] - e["y1"]) + e["x1"]
    return straddles & (x < at)


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd test of point (x=lon, y=lat) against a ring's edges at its latitude."""
    return F.size(F.filter(edges, lambda e: _crosses(e, x, y))) % 2 == 1


def assign_timezone(points: DataFrame, shapes: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "timezone") -> DataFrame:
    """Attach the time zone whose area contains each point: the smallest name on overlap, NULL if none.

    Up to MOST_EDGES edges travel to the tasks as one value. Beyond that, positions and
    edges are joined by latitude band.
    """
    la, lo = F.col(lat), F.col(lon)
    if (shapes.agg(F.sum(F.size("ring"))).first()[0] or 0) > MOST_EDGES:
        found = timezones_of(points.select(la.alias("__y"), lo.alias("__x")), shapes)
        joined = points.drop(out).join(found, (la == F.col("__y")) & (lo == F.col("__x")), "left")
        return joined.withColumn(out, F.col("__timezone")).drop("__y", "__x", "__timezone")
    df = points.withColumn("__areas", F.when(la.isNotNull() & lo.isNotNull(), F.get(area_bands(shapes), _band(la))))
    hits = F.filter("__areas", lambda r: _inside(r["edges"], lo, la))
    return df.withColumn(out, F.array_min(F.transform(hits, lambda r: r["timezone"]))).drop("__areas")
