"""Geographic jobs over ride events: box filter, grid density, heat map,
route traffic, near-point search and headings.

Every job is a projection of native expressions followed by at most one
aggregation on a cell or sector key; cell keys are bounded by the grid size,
so partial aggregation leaves tiny shuffles whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions import geo
from citystream.functions.geo import CITY_GRID, Grid


def event_point(lon_start: str = "startLon", lat_start: str = "startLat",
                lon_end: str = "endLon", lat_end: str = "endLat", is_start: str = "isStart") -> tuple[Column, Column]:
    """(lon, lat) of a ride event: the start point for a START, the end point for an END."""
    s = F.col(is_start)
    lon = F.when(s, F.col(lon_start)).otherwise(F.col(lon_end)).cast("double")
    lat = F.when(s, F.col(lat_start)).otherwise(F.col(lat_end)).cast("double")
    return lon, lat


def event_time(is_start: str = "isStart", start: str = "startTime", end: str = "endTime") -> Column:
    """Event time of a ride event: its start for a START, its end for an END."""
    return F.when(F.col(is_start), F.col(start)).otherwise(F.col(end))


def filter_bounding_box(df: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Rows whose start and end points both lie inside the box (edges included)."""
    return df.where(
        geo.in_box("startLon", "startLat", grid) & geo.in_box("endLon", "endLat", grid)
    )


def grid_density(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Events per occupied grid cell; points outside the box are left out."""
    lon, lat = event_point()
    cells = events.select(geo.cell_id(lon, lat, grid).alias("cell_id")).where(F.col("cell_id").isNotNull())
    return cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("events"))


def grid_heatmap(cell_counts: DataFrame, grid: Grid = CITY_GRID, count: str = "events") -> DataFrame:
    """Each cell's count placed at the cell's centre coordinates."""
    c = F.col("cell_id")
    return cell_counts.select(
        c, geo.cell_centre_lon(c, grid).alias("lon"), geo.cell_centre_lat(c, grid).alias("lat"), F.col(count)
    )


def route_cell_traffic(events: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Distinct rides whose straight start-cell to end-cell path crosses each cell.

    END rows carry both points. The distinct paths (start cell, end cell) of a
    ride come together first; rides with one path are then grouped by it, so each
    path is expanded into its cells once, however many rides share it. Rides
    that appear with more than one path are expanded individually and counted
    once per cell.
    """
    ends = events.where(~F.col("isStart"))
    pts = ends.select(
        "rideId",
        F.when(geo.in_box("startLon", "startLat", grid), geo.cell_x("startLon", grid)).alias("x0"),
        F.when(geo.in_box("startLon", "startLat", grid), geo.cell_y("startLat", grid)).alias("y0"),
        F.when(geo.in_box("endLon", "endLat", grid), geo.cell_x("endLon", grid)).alias("x1"),
        F.when(geo.in_box("endLon", "endLat", grid), geo.cell_y("endLat", grid)).alias("y1"),
    ).where(F.col("x0").isNotNull() & F.col("x1").isNotNull())
    # The one shuffle by ride, which both branches below read.
    rides = pts.groupBy("rideId").agg(F.collect_set(F.struct("x0", "y0", "x1", "y1")).alias("paths"))
    expand = lambda p: geo.route_cells(p["x0"], p["y0"], p["x1"], p["y1"], grid.columns)
    by_pair = rides.where(F.size("paths") == 1).groupBy(F.col("paths")[0].alias("path")).agg(F.count("*").alias("rides"))
    pair_cells = by_pair.select(F.explode(expand(F.col("path"))).alias("cell_id"), "rides")
    several = F.array_distinct(F.flatten(F.transform("paths", expand)))
    multi_cells = rides.where(F.size("paths") > 1).select(F.explode(several).alias("cell_id")).groupBy("cell_id").agg(F.count("*").alias("rides"))
    return (
        pair_cells.unionByName(multi_cells)
        .groupBy("cell_id")
        .agg(F.sum("rides").cast("bigint").alias("rides"))
    )


def rides_near_point(events: DataFrame, lon0: float = -73.98, lat0: float = 40.75, radius_km: float = 1.0) -> DataFrame:
    """Events within ``radius_km`` (flat earth) of a point, with their distance."""
    lon, lat = event_point()
    dist = geo.flat_distance_km(lon, lat, lon0, lat0)
    out = events.select(
        "rideId", "isStart", event_time().alias("event_time"), "taxiId", dist.alias("distance_km")
    )
    d = F.col("distance_km")
    return out.where(d.isNotNull() & ~F.isnan(d) & (d <= F.lit(radius_km)))


def trips_by_heading(events: DataFrame, sector_degrees: int = 45) -> DataFrame:
    """Distinct rides per compass sector of their start-to-end heading (END rows)."""
    ends = events.where(~F.col("isStart"))
    coords = ["startLon", "startLat", "endLon", "endLat"]
    ok = F.lit(True)
    for c in coords:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    heading = geo.heading_degrees(*coords)
    sector = (F.floor(heading / F.lit(sector_degrees)) * F.lit(sector_degrees)).cast("int")
    rides = ends.where(ok).select(sector.alias("sector"), "rideId").distinct()
    return rides.groupBy("sector").agg(F.count(F.lit(1)).alias("rides"))


def adaptive_density(events: DataFrame, max_events: int = 100, side: int = 512, grid: Grid = CITY_GRID) -> DataFrame:
    """Events in squares that fit the density: each with at most ``max_events``, or of one cell.

    The map starts as one square of ``side`` by ``side`` cells (a power of two),
    and a square with more events is divided into four. All sizes are counted at
    once from the occupied cells, whose number the grid bounds; a square is part
    of the map when it is not divided itself but the one around it is.
    """
    cells = grid_density(events, grid).select(F.pmod("cell_id", F.lit(grid.columns)).alias("cx"), F.expr(f"cell_id div {grid.columns}").cast("int").alias("cy"), "events")
    sizes = F.explode(F.array(*[F.lit(1 << i) for i in range(side.bit_length())])).alias("size")
    corner = lambda c, size: F.col(c) - F.pmod(c, size)
    squares = cells.select("*", sizes).groupBy(corner("cx", F.col("size")).alias("x"), corner("cy", F.col("size")).alias("y"), "size").agg(F.sum("events").alias("events"))
    divided = squares.where((F.col("events") > max_events) & (F.col("size") > 1)).select(F.col("x").alias("px"), F.col("y").alias("py"), F.expr("size div 2").cast("int").alias("size"))
    whole = squares.where((F.col("events") <= max_events) | (F.col("size") == 1)).select("*", corner("x", F.col("size") * 2).alias("px"), corner("y", F.col("size") * 2).alias("py"))
    outermost = F.col("size") == side
    leaves = whole.where(outermost).unionByName(whole.where(~outermost).join(divided, ["px", "py", "size"], "left_semi"))
    return leaves.select(
        "x", "y", "size",
        (F.lit(grid.west) + (F.col("x") + F.col("size") / 2) * grid.cell_lon).alias("lon"),
        (F.lit(grid.north) - (F.col("y") + F.col("size") / 2) * grid.cell_lat).alias("lat"),
        "events",
    )


def dropoffs_near_pickups(events: DataFrame, radius_km: float = 1.0, minutes: int = 30) -> DataFrame:
    """For every START, the taxis that had ended a ride close by shortly before, and the nearest of them.

    A join over tiles of space and time: a drop-off lies in one tile, and a pickup
    looks into its own and those around it that the radius and the time can reach.
    Tiles are about ``radius_km`` wide at any latitude and ``minutes`` long. Spark
    splits a tile in which very many events meet (adaptive skew joins). Distances
    shrink longitude by the cosine of the pickup's latitude. NaN points are near nothing.
    """
    high = radius_km / geo.KM_PER_DEGREE * (1 + 1e-9)
    slot_us = minutes * 60_000_000
    slot = lambda ts: F.floor(F.unix_micros(ts) / slot_us)
    # Towards the poles a tile takes in the whole circle of latitude.
    polar = lambda row: F.abs(row * high) >= 89 - 2 * high
    wide = lambda row: high / F.cos(F.radians((row + 0.5) * high))
    column = lambda lon, row: F.when(polar(row), F.lit(0).cast("long")).otherwise(F.floor(lon / wide(row)))

    ends = events.where(~F.col("isStart")).select("taxiId", F.col("endTime").alias("ended"), F.col("endLon").cast("double").alias("lon"), F.col("endLat").cast("double").alias("lat"))
    ends = ends.where(~F.isnan("lon") & ~F.isnan("lat")).withColumn("row", F.floor(F.col("lat") / high))
    ends = ends.select("*", column(F.col("lon"), F.col("row")).alias("column"), slot("ended").alias("slot"))

    pickup = ["rideId", "startTime", "lon0", "lat0"]
    starts = events.where(F.col("isStart")).select("rideId", "startTime", F.col("startLon").cast("double").alias("lon0"), F.col("startLat").cast("double").alias("lat0"))
    starts = starts.groupBy(*pickup).agg(F.count("*").alias("copies"))
    reach = high / F.abs(F.cos(F.radians("lat0")))
    near_rows = starts.where(~F.isnan("lon0") & ~F.isnan("lat0")).select("*", F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda i: F.floor(F.col("lat0") / high) + i)).alias("row"))
    first, last = column(F.col("lon0") - reach, F.col("row")), column(F.col("lon0") + reach, F.col("row"))
    tiles = near_rows.select("*", F.explode(F.sequence(first, last)).alias("column"))
    tiles = tiles.select("*", F.explode(F.array(slot("startTime") - 1, slot("startTime"))).alias("slot"))

    north, east = F.col("lat") - F.col("lat0"), (F.col("lon") - F.col("lon0")) * F.cos(F.radians("lat0"))
    distance = F.lit(geo.KM_PER_DEGREE) * F.sqrt(north * north + east * east)
    met = tiles.join(ends, ["row", "column", "slot"]).where((F.col("ended") <= F.col("startTime")) & (F.unix_micros("ended") > F.unix_micros("startTime") - slot_us))
    met = met.select(*pickup, "taxiId", distance.alias("distance")).where(F.col("distance") <= radius_km)
    taxis = met.groupBy(*pickup, "taxiId").agg(F.min("distance").alias("distance"), F.lit(0).cast("long").alias("copies"))
    alone = starts.select(*pickup, F.lit(None).cast("long").alias("taxiId"), F.lit(None).cast("double").alias("distance"), "copies")
    found = taxis.unionByName(alone).groupBy(*pickup).agg(
        F.count("taxiId").alias("taxis"), F.min(F.when(F.col("taxiId").isNotNull(), F.struct("distance", "taxiId"))).alias("nearest"), F.sum("copies").alias("copies")
    )
    return found.select(
        "rideId", "startTime", "taxis", F.col("nearest.taxiId").alias("nearest_taxi"), F.col("nearest.distance").alias("distance_km"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")
