"""Ride and fare queries over a data folder holding ``ride_events`` and ``ride_fares``.

Event time of a ride event is its start for a START and its end for an END.
Points are float degrees widened to double; NaN and null points are outside
the city box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import geo, rides
from citystream.plans.tables import read_table

_POINT_SQL = """
  CASE WHEN isStart THEN startLon ELSE endLon END::DOUBLE AS lon,
  CASE WHEN isStart THEN startLat ELSE endLat END::DOUBLE AS lat"""

_CELL_SQL = """
  SELECT least(floor((lon + 74.05) / 0.0014), 249)::INTEGER
         + 250 * least(floor((41.0 - lat) / 0.00125), 399)::INTEGER AS cell_id
  FROM p
  WHERE NOT isnan(lon) AND NOT isnan(lat)
    AND lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41.0"""


def ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def ride_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_fares")


def city_ride_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events whose start and end points both lie inside the city box."""
    return geo.filter_bounding_box(ride_events(spark, data_dir))


CITY_RIDE_FILTER_SQL = """
SELECT * FROM ride_events
WHERE NOT isnan(startLon) AND NOT isnan(startLat) AND NOT isnan(endLon) AND NOT isnan(endLat)
  AND startLon::DOUBLE BETWEEN -74.05 AND -73.7 AND startLat::DOUBLE BETWEEN 40.5 AND 41.0
  AND endLon::DOUBLE BETWEEN -74.05 AND -73.7 AND endLat::DOUBLE BETWEEN 40.5 AND 41.0
"""


def ride_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ride events in event-time order (START first on ties) with their position."""
    return rides.order_lifecycle_events(ride_events(spark, data_dir))


RIDE_EVENT_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY event_time, isStart DESC, rideId)::BIGINT AS position,
       rideId, isStart, event_time, taxiId, driverId
FROM (SELECT rideId, isStart, CASE WHEN isStart THEN startTime ELSE endTime END AS event_time,
             taxiId, driverId FROM ride_events)
"""


def ride_point_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events per cell of the city's 250 by 400 grid."""
    return geo.grid_density(ride_events(spark, data_dir))


RIDE_POINT_GRID_DENSITY_SQL = f"""
WITH p AS (SELECT {_POINT_SQL} FROM ride_events), c AS ({_CELL_SQL})
SELECT cell_id, count(*)::BIGINT AS events FROM c GROUP BY cell_id
"""


def ride_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied cell's event count at the cell's centre coordinates."""
    return geo.grid_heatmap(geo.grid_density(ride_events(spark, data_dir)))


RIDE_GRID_HEATMAP_SQL = f"""
WITH p AS (SELECT {_POINT_SQL} FROM ride_events), c AS ({_CELL_SQL}),
d AS (SELECT cell_id, count(*)::BIGINT AS events FROM c GROUP BY cell_id)
SELECT cell_id, -74.05 + (cell_id % 250 + 0.5) * 0.0014 AS lon,
       41.0 - (cell_id // 250 + 0.5) * 0.00125 AS lat, events
FROM d
"""


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rides whose straight start-to-end cell path crosses each cell."""
    return geo.route_cell_traffic(ride_events(spark, data_dir))


def _num_sql(t: str) -> str:
    # Twice |dx| times the latitude (in row units) of the segment at X = t / 2.
    return f"sign(dx) * ((2 * y0 + 1) * dx + ({t} - 2 * x0 - 1) * dy)"


ROUTE_CELL_TRAFFIC_SQL = f"""
WITH e AS (
  SELECT DISTINCT rideId,
         least(floor((startLon::DOUBLE + 74.05) / 0.0014), 249)::BIGINT AS x0,
         least(floor((41.0 - startLat::DOUBLE) / 0.00125), 399)::BIGINT AS y0,
         least(floor((endLon::DOUBLE + 74.05) / 0.0014), 249)::BIGINT AS x1,
         least(floor((41.0 - endLat::DOUBLE) / 0.00125), 399)::BIGINT AS y1
  FROM ride_events
  WHERE NOT isStart
    AND startLon::DOUBLE BETWEEN -74.05 AND -73.7 AND startLat::DOUBLE BETWEEN 40.5 AND 41.0
    AND endLon::DOUBLE BETWEEN -74.05 AND -73.7 AND endLat::DOUBLE BETWEEN 40.5 AND 41.0
), cols AS (
  SELECT rideId, x0, y0, x1, y1, x1 - x0 AS dx, y1 - y0 AS dy,
         unnest(generate_series(least(x0, x1), greatest(x0, x1))) AS x
  FROM e
), spans AS (
  SELECT *, greatest(2 * x, 2 * least(x0, x1) + 1) AS l2, least(2 * x + 2, 2 * greatest(x0, x1) + 1) AS r2
  FROM cols
), bounds AS (
  SELECT rideId, x,
         CASE WHEN dx = 0 THEN least(y0, y1) WHEN dy = 0 THEN y0
              ELSE floor(least({_num_sql("l2")}, {_num_sql("r2")}) / (2.0 * abs(dx))) END AS ylo,
         CASE WHEN dx = 0 THEN greatest(y0, y1) WHEN dy = 0 THEN y0
              ELSE ceil(greatest({_num_sql("l2")}, {_num_sql("r2")}) / (2.0 * abs(dx))) - 1 END AS yhi
  FROM spans
), cells AS (
  SELECT rideId, (unnest(generate_series(ylo::BIGINT, yhi::BIGINT)) * 250 + x) AS cell_id FROM bounds
)
SELECT cell_id::INTEGER AS cell_id, count(DISTINCT rideId)::BIGINT AS rides FROM cells GROUP BY 1
"""


def rides_near_point(
    spark: SparkSession, data_dir: str, lon0: float = -73.98, lat0: float = 40.75, radius_km: float = 1.0
) -> DataFrame:
    """Ride events within a radius of a point, with their flat-earth distance."""
    return geo.rides_near_point(ride_events(spark, data_dir), lon0, lat0, radius_km)


RIDES_NEAR_POINT_SQL = f"""
WITH p AS (
  SELECT rideId, isStart, CASE WHEN isStart THEN startTime ELSE endTime END AS event_time, taxiId,
         {_POINT_SQL}
  FROM ride_events
), d AS (
  SELECT rideId, isStart, event_time, taxiId,
         110.25 * sqrt((lat - 40.75) * (lat - 40.75)
                       + ((lon - (-73.98)) * cos(radians(lat))) * ((lon - (-73.98)) * cos(radians(lat)))) AS distance_km
  FROM p
)
SELECT * FROM d WHERE NOT isnan(distance_km) AND distance_km <= 1.0
"""


def ride_heading_counts(spark: SparkSession, data_dir: str, sector_degrees: int = 45) -> DataFrame:
    """Distinct rides per 45-degree compass sector of their start-to-end heading."""
    return geo.trips_by_heading(ride_events(spark, data_dir), sector_degrees)


RIDE_HEADING_COUNTS_SQL = """
WITH e AS (
  SELECT rideId, startLon::DOUBLE AS x0, startLat::DOUBLE AS y0, endLon::DOUBLE AS x1, endLat::DOUBLE AS y1
  FROM ride_events
  WHERE NOT isStart AND startLon::VARCHAR NOT ILIKE '%nan%' AND startLat::VARCHAR NOT ILIKE '%nan%'
    AND endLon::VARCHAR NOT ILIKE '%nan%' AND endLat::VARCHAR NOT ILIKE '%nan%'
), h AS (
  SELECT rideId, ((floor(degrees(atan2(-(y1 - y0), (x1 - x0) * cos(radians(y0))))) % 360 + 360) % 360) AS heading
  FROM e
)
SELECT (floor(heading / 45) * 45)::INTEGER AS sector, count(DISTINCT rideId)::BIGINT AS rides
FROM h GROUP BY 1
"""


def taxi_driver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ride of each run of consecutive rides by the same driver, per taxi."""
    return rides.driver_changes(ride_events(spark, data_dir))


TAXI_DRIVER_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM ride_events WHERE isStart),
l AS (
  SELECT taxiId, rideId, startTime, driverId,
         lag(driverId) OVER (PARTITION BY taxiId ORDER BY startTime, rideId) AS prev
  FROM s
)
SELECT taxiId, rideId, startTime, driverId FROM l WHERE prev IS NULL OR prev <> driverId
"""


def approx_hourly_distinct_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: START rows and an estimate of distinct taxis starting rides."""
    return rides.hourly_distinct_taxis(ride_events(spark, data_dir))


LONG_RIDE_ALERTS_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT rideId, startTime, taxiId, driverId, startLon, startLat,
           row_number() OVER (PARTITION BY rideId ORDER BY startTime, taxiId, driverId, startLon, startLat) AS rn
    FROM ride_events WHERE isStart
  ) WHERE rn = 1
), e AS (SELECT rideId, min(endTime) AS first_end FROM ride_events WHERE NOT isStart GROUP BY rideId)
SELECT s.rideId, s.startTime, s.taxiId, s.driverId, s.startLon, s.startLat
FROM s LEFT JOIN e ON s.rideId = e.rideId
WHERE e.first_end IS NULL OR e.first_end > s.startTime + INTERVAL 2 HOUR
"""

_HOURLY_FARES_SQL = """
SELECT timezone('UTC', make_timestamp((epoch_us(startTime) // 3600000000 + 1) * 3600000000)) AS window_end,
       driverId,
       sum(round(totalFare::DOUBLE::DECIMAL(38,10), 2))::DECIMAL(18,2) AS total_fare
FROM ride_fares GROUP BY 1, 2
"""

DRIVER_HOURLY_FARES_SQL = _HOURLY_FARES_SQL


def hourly_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-earning driver of every hourly window, and how many drivers had fares."""
    return rides.top_driver_per_window(rides.driver_hourly_fares(ride_fares(spark, data_dir)))


HOURLY_TOP_DRIVER_SQL = f"""
WITH h AS ({_HOURLY_FARES_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY total_fare DESC, driverId) AS rn,
         count(*) OVER (PARTITION BY window_end) AS drivers
  FROM h
)
SELECT window_end, driverId, total_fare, drivers::BIGINT AS drivers FROM r WHERE rn = 1
"""


def driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known of every driver, from rides and fares together."""
    return rides.driver_profiles(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "ride_fares"))


DRIVER_PROFILE_SQL = """
WITH r AS (
  SELECT driverId, count(DISTINCT rideId) FILTER (isStart) AS rides, count(DISTINCT taxiId) FILTER (isStart) AS taxis,
         max(startTime) FILTER (isStart) AS last_start
  FROM ride_events GROUP BY driverId
), f AS (
  SELECT driverId, count(*) AS fares, sum(round(totalFare::DOUBLE, 2)::DECIMAL(18,2)) AS total_fare FROM ride_fares GROUP BY driverId
)
SELECT driverId, coalesce(rides, 0) AS rides, coalesce(taxis, 0) AS taxis, last_start, coalesce(fares, 0) AS fares,
       coalesce(total_fare, 0)::DECIMAL(18,2) AS total_fare
FROM r FULL JOIN f USING (driverId)
"""

RIDE_FARE_WINDOW_JOIN_SQL = """
WITH s AS (
  SELECT rideId, startTime, taxiId, driverId, epoch_us(startTime) // 2000 AS w
  FROM ride_events WHERE isStart
), f AS (
  SELECT rideId, startTime, paymentType, totalFare, epoch_us(startTime) // 2000 AS w FROM ride_fares
)
SELECT s.rideId, timezone('UTC', make_timestamp(s.w * 2000)) AS window_start, s.startTime AS ride_time,
       f.startTime AS fare_time, s.taxiId, s.driverId, f.paymentType, f.totalFare
FROM s JOIN f ON s.rideId = f.rideId AND s.w = f.w
"""


def long_ride_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the long-ride alert stream over the whole event table."""
    return rides.long_ride_alerts(ride_events(spark, data_dir))


def driver_hourly_fares_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the hourly driver fare stream over the whole fare table."""
    return rides.driver_hourly_fares(ride_fares(spark, data_dir))


def ride_fare_window_join_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the ride-to-fare window join over the whole tables."""
    return rides.ride_fare_window_join(ride_events(spark, data_dir), ride_fares(spark, data_dir))


def ride_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, duration and fares of every ride, also of rides of which a part is missing."""
    return rides.ride_ledger(ride_events(spark, data_dir), ride_fares(spark, data_dir))


RIDE_LEDGER_SQL = """
WITH s AS (
  SELECT rideId, taxiId, driverId, startTime FROM ride_events WHERE isStart
  QUALIFY row_number() OVER (PARTITION BY rideId ORDER BY startTime, taxiId, driverId) = 1
), e AS (
  SELECT rideId, min(endTime) AS end_time FROM ride_events WHERE NOT isStart GROUP BY rideId
), f AS (
  SELECT rideId, count(*)::BIGINT AS fares,
         sum(CASE WHEN isfinite(totalFare) THEN round(totalFare::DOUBLE::DECIMAL(38,10), 2) ELSE 0 END)::DECIMAL(18,2) AS total_fare
  FROM (SELECT DISTINCT * FROM ride_fares) GROUP BY rideId
), r AS (SELECT rideId FROM ride_events UNION SELECT rideId FROM ride_fares)
SELECT r.rideId, s.taxiId, s.driverId, s.startTime AS start_time, e.end_time,
       (epoch_us(e.end_time) - epoch_us(s.startTime)) / 1e6 AS duration_seconds,
       coalesce(f.fares, 0)::BIGINT AS fares, f.total_fare
FROM r LEFT JOIN s USING (rideId) LEFT JOIN e USING (rideId) LEFT JOIN f USING (rideId)
"""


def fare_latest_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare with the ride that its taxi had started last."""
    return rides.fares_by_latest_start(ride_fares(spark, data_dir), ride_events(spark, data_dir))


FARE_LATEST_START_SQL = """
WITH s AS (SELECT taxiId, startTime, min(rideId) AS ride FROM ride_events WHERE isStart GROUP BY ALL)
SELECT f.rideId, f.taxiId, f.startTime AS fare_time, f.totalFare, s.ride AS started_ride, s.startTime AS started_at
FROM ride_fares f ASOF LEFT JOIN s ON f.taxiId = s.taxiId AND f.startTime >= s.startTime
"""


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides under way per hour, the most at the same moment, and their total time."""
    return rides.rides_in_progress(ride_events(spark, data_dir))


RIDES_IN_PROGRESS_SQL = """
WITH r AS (
  SELECT rideId, min(startTime) FILTER (WHERE isStart) AS a, min(endTime) FILTER (WHERE NOT isStart) AS b
  FROM ride_events GROUP BY rideId HAVING b > a
), h AS (
  SELECT rideId, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM r
), moments AS (
  SELECT hour, greatest(a, hour) AS moment, 1 AS change FROM h
  UNION ALL SELECT hour, b, -1 FROM h WHERE b < hour + INTERVAL 1 HOUR
), levels AS (
  SELECT hour, sum(change) OVER (PARTITION BY hour ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS level FROM moments
), peaks AS (SELECT hour, max(level)::BIGINT AS peak FROM levels GROUP BY hour)
SELECT hour AS hour_start, count(*)::BIGINT AS rides, any_value(peak) AS peak,
       sum(epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) / 1e6 AS ride_seconds
FROM h JOIN peaks USING (hour) GROUP BY hour
"""


def adaptive_density_map(spark: SparkSession, data_dir: str, max_events: int = 100) -> DataFrame:
    """Heat map of ride events in squares that are small where many events lie and large where few do."""
    return geo.adaptive_density(ride_events(spark, data_dir), max_events)


ADAPTIVE_DENSITY_MAP_SQL = f"""
WITH RECURSIVE cells AS (SELECT (cell_id % 250)::INTEGER AS cx, (cell_id // 250)::INTEGER AS cy, events FROM ({RIDE_POINT_GRID_DENSITY_SQL})),
squares AS (
  SELECT 0 AS x, 0 AS y, 512 AS size, (SELECT sum(events) FROM cells)::BIGINT AS events
  UNION ALL
  SELECT q.x, q.y, q.size, (SELECT sum(events) FROM cells WHERE cx BETWEEN q.x AND q.x + q.size - 1 AND cy BETWEEN q.y AND q.y + q.size - 1)::BIGINT
  FROM (SELECT s.x + dx * (s.size // 2) AS x, s.y + dy * (s.size // 2) AS y, s.size // 2 AS size
        FROM squares s, (VALUES (0), (1)) a(dx), (VALUES (0), (1)) b(dy) WHERE s.events > 100 AND s.size > 1) q
)
SELECT x, y, size, -74.05 + (x + size / 2) * 0.0014 AS lon, 41.0 - (y + size / 2) * 0.00125 AS lat, events
FROM squares WHERE events > 0 AND (events <= 100 OR size = 1)
"""


def dropoffs_near_pickups(spark: SparkSession, data_dir: str, radius_km: float = 1.0, minutes: int = 30) -> DataFrame:
    """For every pickup, the taxis that had dropped off passengers close by shortly before."""
    return geo.dropoffs_near_pickups(ride_events(spark, data_dir), radius_km, minutes)


DROPOFFS_NEAR_PICKUPS_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS id, rideId, startTime, startLon::DOUBLE AS lon0, startLat::DOUBLE AS lat0 FROM ride_events WHERE isStart
), d AS (SELECT taxiId, endTime, endLon::DOUBLE AS lon, endLat::DOUBLE AS lat FROM ride_events WHERE NOT isStart),
near AS (
  SELECT id, taxiId, 110.25 * sqrt((lat - lat0) * (lat - lat0) + ((lon - lon0) * cos(radians(lat0))) * ((lon - lon0) * cos(radians(lat0)))) AS km
  FROM p JOIN d ON endTime > startTime - INTERVAL 30 MINUTE AND endTime <= startTime
)
SELECT any_value(rideId) AS rideId, any_value(startTime) AS startTime, count(DISTINCT taxiId)::BIGINT AS taxis,
       first(taxiId ORDER BY km, taxiId) AS nearest_taxi, min(km) AS distance_km
FROM p LEFT JOIN (SELECT * FROM near WHERE km::VARCHAR <> 'nan' AND km <= 1.0) n USING (id) GROUP BY id
"""
