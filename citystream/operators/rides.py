"""Ride lifecycle and fare jobs in batch form.

The streaming jobs in :mod:`citystream.streaming` compute the same results
incrementally; these batch forms define them over a complete table and
serve replays and checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.numeric import to_cents
from citystream.operators.geo import event_time
from citystream.operators.relational import latest_at_or_before, order_limits, previous_in_order, with_global_position


def order_lifecycle_events(events: DataFrame) -> DataFrame:
    """All events in event-time order, START before END on ties, numbered from 1 without gaps."""
    base = events.select(
        "rideId", "isStart", event_time().alias("event_time"), "taxiId", "driverId"
    )
    order = [F.col("event_time").asc(), F.col("isStart").desc(), F.col("rideId").asc()]
    numbered = with_global_position(base, order, "position")
    return numbered.select("position", "rideId", "isStart", "event_time", "taxiId", "driverId")


def driver_changes(events: DataFrame) -> DataFrame:
    """The first ride of every run of consecutive rides by one driver, per taxi.

    Uses START rows with exact repeats removed, ordered by start time and ride
    id per taxi. A taxi's rides are split at quantiles of the start time, so that a taxi with a large share of all rides is spread over many tasks.
    """
    starts = events.where(F.col("isStart")).dropDuplicates()
    starts = starts.select("taxiId", "rideId", "startTime", "driverId")
    limits = order_limits(events, "startTime")
    prev = previous_in_order(starts, "taxiId", ["startTime", "rideId"], "driverId", limits, "prev_driver")
    keep = F.col("prev_driver").isNull() | (F.col("prev_driver") != F.col("driverId"))
    return prev.where(keep).select("taxiId", "rideId", "startTime", "driverId")


def hourly_distinct_taxis(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact START count and an estimate of distinct taxis starting rides."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("startTime")) / F.lit(3600)) * F.lit(3600))
    return (
        events.where(F.col("isStart"))
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.approx_count_distinct("taxiId", rsd).cast("bigint").alias("taxis"),
        )
    )


def long_ride_alerts(events: DataFrame, timeout: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Rides with a START and no END within ``timeout`` of it, judged on event time alone.

    One row per alerted ride with the values of its earliest START.
    """
    starts = events.where(F.col("isStart")).groupBy("rideId").agg(
        F.min(F.struct("startTime", "taxiId", "driverId", "startLon", "startLat")).alias("s")
    ).select("rideId", "s.*")
    ends = events.where(~F.col("isStart")).groupBy("rideId").agg(F.min("endTime").alias("first_end"))
    joined = starts.join(ends, "rideId", "left")
    deadline = F.col("startTime") + F.make_dt_interval(secs=F.lit(timeout.total_seconds()))
    alerted = joined.where(F.col("first_end").isNull() | (F.col("first_end") > deadline))
    return alerted.select("rideId", "startTime", "taxiId", "driverId", "startLon", "startLat")


def driver_hourly_fares(fares: DataFrame, window: str = "1 hour") -> DataFrame:
    """Total fare per driver per tumbling event-time window, each fare rounded to cents first."""
    return (
        fares.groupBy(F.window("startTime", window).alias("w"), "driverId")
        .agg(F.sum(to_cents(F.col("totalFare"))).cast("decimal(18,2)").alias("total_fare"))
        .select(F.col("w.end").alias("window_end"), "driverId", "total_fare")
    )


def top_driver_per_window(hourly: DataFrame) -> DataFrame:
    """Per window: the driver with the largest total (smallest id on ties), and how many drivers."""
    best = F.max_by(F.struct("driverId", "total_fare"), F.struct("total_fare", -F.col("driverId")))
    return (
        hourly.groupBy("window_end")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("drivers"))
        .select("window_end", "b.driverId", "b.total_fare", "drivers")
    )


def ride_fare_window_join(rides: DataFrame, fares: DataFrame, window: str = "2 milliseconds") -> DataFrame:
    """START rows joined to fares of the same ride whose event times share one tumbling window."""
    starts = rides.where(F.col("isStart")).select(
        "rideId",
        F.window("startTime", window).alias("w"),
        F.col("startTime").alias("ride_time"),
        "taxiId",
        "driverId",
    )
    fs = fares.select(
        F.col("rideId").alias("f_rideId"),
        F.window("startTime", window).alias("f_w"),
        F.col("startTime").alias("fare_time"),
        "paymentType",
        "totalFare",
    )
    joined = starts.join(fs, (F.col("rideId") == F.col("f_rideId")) & (F.col("w") == F.col("f_w")), "inner")
    return joined.select(
        "rideId",
        F.col("w.start").alias("window_start"),
        "ride_time",
        "fare_time",
        "taxiId",
        "driverId",
        "paymentType",
        "totalFare",
    )


def driver_profiles(events: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per driver of either table: rides and taxis started, last start, fares and their total.

    Both sides are aggregated first, so the join meets one row per driver however
    many rides one of them made. A fare that is no finite number adds nothing.
    """
    started = lambda column: F.when(F.col("isStart"), F.col(column))
    rides = events.groupBy("driverId").agg(
        F.count_distinct(started("rideId")).alias("rides"),
        F.count_distinct(started("taxiId")).alias("taxis"),
        F.max(started("startTime")).alias("last_start"),
    )
    finite = F.when(F.abs("totalFare") < F.lit(float("inf")), F.col("totalFare"))
    paid = fares.groupBy("driverId").agg(F.count("*").alias("fares"), F.sum(to_cents(finite)).alias("total_fare"))
    none = F.lit(0).cast("long")
    return rides.join(paid, "driverId", "full").select(
        "driverId",
        F.coalesce("rides", none).alias("rides"),
        F.coalesce("taxis", none).alias("taxis"),
        "last_start",
        F.coalesce("fares", none).alias("fares"),
        F.coalesce("total_fare", F.lit(0)).cast("decimal(18,2)").alias("total_fare"),
    )


def ride_ledger(events: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride of either table: its START, END, duration in seconds, and fares.

    The earliest START and END count, and fare rows that are equal in every column
    count once, so repeated deliveries change nothing. A fare that is no finite
    number adds 0. What a missing part would give is null.
    """
    started, ended = F.col("isStart") & F.col("startTime").isNotNull(), ~F.col("isStart")
    start = F.struct("startTime", F.col("taxiId").isNull(), "taxiId", F.col("driverId").isNull(), "driverId")
    rides = events.groupBy("rideId").agg(F.min(F.when(started, start)).alias("s"), F.min(F.when(ended, F.col("endTime"))).alias("end_time"))
    finite = F.when(F.abs("totalFare") < F.lit(float("inf")), F.col("totalFare")).otherwise(0.0)
    paid = fares.distinct().groupBy(F.col("rideId").alias("paid")).agg(F.count("*").alias("fares"), F.sum(to_cents(finite)).alias("total_fare"))
    return rides.join(paid, F.col("rideId").eqNullSafe(F.col("paid")), "full").select(
        F.coalesce("rideId", "paid").alias("rideId"),
        "s.taxiId",
        "s.driverId",
        F.col("s.startTime").alias("start_time"),
        "end_time",
        ((F.unix_micros("end_time") - F.unix_micros("s.startTime")) / 1e6).alias("duration_seconds"),
        F.coalesce("fares", F.lit(0).cast("long")).alias("fares"),
        F.col("total_fare").cast("decimal(18,2)").alias("total_fare"),
    )


def fares_by_latest_start(fares: DataFrame, events: DataFrame) -> DataFrame:
    """Every fare with the ride that its taxi had started last, however long ago (the smallest id if several)."""
    starts = events.where(F.col("isStart")).select("taxiId", F.col("rideId").alias("started_ride"), F.col("startTime").alias("started_at"))
    paid = fares.select("rideId", "taxiId", F.col("startTime").alias("fare_time"), "totalFare")
    limits = order_limits(paid, "fare_time")
    return latest_at_or_before(paid, starts, "taxiId", "fare_time", "started_at", ["started_ride", "started_at"], limits)


def rides_in_progress(events: DataFrame) -> DataFrame:
    """Per hour: rides under way, the most at the same moment, and their time in seconds.

    A ride counts from its earliest START up to its earliest END. Starts add one
    and ends take one away; each minute sums up its own changes, so a busy hour
    spreads over sixty groups, and only one row per minute and hour is carried on.
    """
    hour_us, minute_us = 3_600_000_000, 60_000_000
    times = events.groupBy("rideId").agg(
        F.unix_micros(F.min(F.when(F.col("isStart"), F.col("startTime")))).alias("start"),
        F.unix_micros(F.min(F.when(~F.col("isStart"), F.col("endTime")))).alias("end"),
    ).where("end > start")
    # A ride that ends with the hour is not under way in the next one.
    change = lambda at, within, by: F.struct(F.col(at).alias("at"), F.floor((F.col(at) - within) / minute_us).alias("minute"), F.lit(by).alias("by"))
    changes = times.select(F.inline(F.array(change("start", 0, 1), change("end", 1, -1))))
    hour = F.floor(F.col("minute") / 60)
    changes = changes.groupBy("minute", "at", "by").agg(F.sum("by").alias("n")).withColumn("hour", hour)
    inside = Window.partitionBy("minute").orderBy("at", "by").rowsBetween(Window.unboundedPreceding, 0)
    left = ((F.col("hour") + 1) * hour_us - F.col("at")) * F.col("n")
    minutes = changes.withColumn("level", F.sum("n").over(inside)).groupBy("hour", "minute").agg(
        F.sum("n").alias("net"), F.max("level").alias("top"), F.sum(F.when(F.col("n") > 0, F.col("n")).otherwise(0)).alias("starts"), F.sum(left).alias("time")
    )
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    hours = minutes.withColumn("top", F.col("top") + before).groupBy("hour").agg(
        F.sum("net").alias("net"), F.max("top").alias("top"), F.sum("starts").alias("starts"), F.sum("time").alias("time")
    )
    # One row per hour with a change: as many as the time span has hours, so one task orders them.
    in_order = Window.orderBy("hour")
    carried = F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    hours = hours.select("*", carried.alias("after"), F.lead("hour").over(in_order).alias("next")).withColumn("before", F.col("after") - F.col("net"))
    busy = hours.select(
        "hour", (F.col("before") + F.col("starts")).alias("rides"), F.greatest("before", F.col("before") + F.col("top")).alias("peak"), (F.col("before") * hour_us + F.col("time")).alias("time")
    )
    quiet = hours.where("after > 0 and next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("rides"), F.col("after").alias("peak"), (F.col("after") * hour_us).alias("time")
    )
    return busy.unionByName(quiet).select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rides", "peak", (F.col("time") / 1e6).alias("ride_seconds"))
