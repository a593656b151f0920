"""Operators on small hand-built tables, including odd rows."""

import datetime as dt
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from citystream.functions.geo import CITY_GRID, cell_id, heading_degrees, route_cells
from citystream.operators import documents, geo, logs

UTC = dt.timezone.utc


def test_grid_corners_and_nan(spark):
    pts = spark.createDataFrame(
        [(-74.05, 41.0), (-73.7, 41.0), (-74.05, 40.5), (-73.7, 40.5), (float("nan"), 40.7), (-73.9, None), (-80.0, 40.7)],
        "lon DOUBLE, lat DOUBLE",
    )
    out = [r.c for r in pts.select(cell_id("lon", "lat").alias("c")).collect()]
    assert out == [0, 249, 99750, 99999, None, None, None]


def test_heading_compass_points(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, -1.0), (0.0, 0.0, -1.0, 0.0), (0.0, 0.0, 0.0, 1.0), (1.0, 1.0, 1.0, 1.0)],
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
    )
    assert [r.h for r in df.select(heading_degrees("a", "b", "c", "d").alias("h")).collect()] == [0, 90, 180, 270, 0]


def _brute_cells(x0, y0, x1, y1, columns=250):
    """Cells whose open square meets the centre-to-centre segment, by exact rational clipping."""
    ax, ay = Fraction(2 * x0 + 1, 2), Fraction(2 * y0 + 1, 2)
    bx, by = Fraction(2 * x1 + 1, 2), Fraction(2 * y1 + 1, 2)
    cells = set()
    for x in range(min(x0, x1), max(x0, x1) + 1):
        for y in range(min(y0, y1), max(y0, y1) + 1):
            lo, hi = Fraction(0), Fraction(1)
            ok = True
            for a, d, lo_edge, hi_edge in ((ax, bx - ax, x, x + 1), (ay, by - ay, y, y + 1)):
                if d == 0:
                    if not (lo_edge < a < hi_edge):
                        ok = False
                    continue
                t1, t2 = (lo_edge - a) / d, (hi_edge - a) / d
                lo, hi = max(lo, min(t1, t2)), min(hi, max(t1, t2))
            if ok and lo < hi:
                cells.add(y * columns + x)
    return cells


def test_route_cells_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    pairs = [(0, 1, 1, 0), (0, 0, 0, 0), (3, 3, 3, 9), (2, 5, 9, 5), (0, 0, 4, 4), (5, 1, 0, 3)]
    pairs += [tuple(rnd.randint(0, 12) for _ in range(4)) for _ in range(60)]
    df = spark.createDataFrame(pairs, "x0 INT, y0 INT, x1 INT, y1 INT")
    got = df.select(route_cells(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1")).alias("c")).collect()
    for (x0, y0, x1, y1), row in zip(pairs, got):
        assert set(row.c) == _brute_cells(x0, y0, x1, y1), (x0, y0, x1, y1)
        assert len(row.c) == len(set(row.c))
    assert set(got[0].c) == {250, 1}


def _ride_events(spark, rows):
    return spark.createDataFrame(
        rows,
        "rideId BIGINT, isStart BOOLEAN, startTime TIMESTAMP, endTime TIMESTAMP, startLon FLOAT, startLat FLOAT, "
        "endLon FLOAT, endLat FLOAT, passengerCnt SMALLINT, taxiId BIGINT, driverId BIGINT",
    )


def test_route_traffic_counts_distinct_rides(spark):
    t = dt.datetime(2025, 3, 3, tzinfo=UTC)
    lon0, lat0 = -74.05 + 0.0007, 41.0 - 0.000625 * 3  # cell (0, 1)
    lon1, lat1 = -74.05 + 0.0014 * 1.5, 41.0 - 0.000625  # cell (1, 0)
    rows = [
        (1, False, t, t, lon0, lat0, lon1, lat1, 1, 1, 1),
        (1, False, t, t, lon0, lat0, lon1, lat1, 1, 1, 1),
        (2, False, t, t, lon0, lat0, lon1, lat1, 1, 1, 1),
        (3, True, t, t, lon0, lat0, lon1, lat1, 1, 1, 1),
        (4, False, t, t, float("nan"), lat0, lon1, lat1, 1, 1, 1),
    ]
    out = {r.cell_id: r.rides for r in geo.route_cell_traffic(_ride_events(spark, rows)).collect()}
    assert out == {250: 2, 1: 2}


def test_last_n_per_partition(spark):
    log = spark.createDataFrame([(3, o, f"v{o}") for o in range(7)] + [(1, 0, None)], "partition INT, offset BIGINT, value STRING")
    out = logs.last_n_per_partition(log, 5).orderBy("partition", "rank").collect()
    assert [(r.partition, r.offset, r.rank) for r in out] == [(1, 0, 1)] + [(3, 6 - i, i + 1) for i in range(5)]


def test_drop_consecutive_repeats_keeps_first_row(spark):
    df = spark.createDataFrame([("u", i, v) for i, v in enumerate([0, 0, 1, 3, 3, 1])], "k STRING, i INT, v INT")
    out = logs.drop_consecutive_repeats(df, "k", ["i"], "v").orderBy("i").collect()
    assert [r.v for r in out] == [0, 1, 3, 1]


def test_top_k_documents_truncates_and_breaks_ties(spark):
    docs = spark.createDataFrame(
        [
            ("A", {"common": "a", "official": "Beta"}, ["x"], "R", None, 10.9, None),
            ("B", {"common": "b", "official": "Alpha"}, [], "R", None, 10.1, None),
            ("C", {"common": "c", "official": None}, None, "R", None, None, None),
            ("D", {"common": "d", "official": "Zed"}, ["y"], "r", None, 99.0, None),
        ],
        documents.COUNTRY_SCHEMA,
    )
    out = documents.top_k_documents(docs, "R", 10).collect()
    assert [(r["rank"], r["name"], r["capital"], r["area"]) for r in out] == [
        (1, "Alpha", None, 10),
        (2, "Beta", "x", 10),
        (3, None, None, 0),
    ]


def test_code_columns_fill_missing_with_empty_text(spark):
    docs = spark.createDataFrame(
        [("A", {"cca2": "AA", "other": "z"}), ("B", None)], "code STRING, codes MAP<STRING, STRING>"
    )
    out = documents.attributes_to_columns(docs).orderBy("code").collect()
    assert [tuple(r) for r in out] == [("A", "AA", "", ""), ("B", "", "", "")]


def test_flat_distance_is_zero_at_the_point(spark):
    df = spark.createDataFrame([(-73.98, 40.75)], "lon DOUBLE, lat DOUBLE")
    from citystream.functions.geo import flat_distance_km

    assert df.select(flat_distance_km("lon", "lat", -73.98, 40.75)).first()[0] == 0.0
    assert math.isclose(
        spark.createDataFrame([(-73.98, 40.76)], "lon DOUBLE, lat DOUBLE").select(flat_distance_km("lon", "lat", -73.98, 40.75)).first()[0],
        1.1025,
        rel_tol=1e-6,
    )


def test_grid_defaults():
    assert (CITY_GRID.columns, CITY_GRID.rows) == (250, 400)


def test_on_error_modes(spark):
    from pyspark.errors import PySparkException

    # Made-up payloads: one valid, one cut off, one with a 12-hour style time.
    log = spark.createDataFrame(
        [
            (0, 1, None, '{"number":"9000000001","date":"2025-07-01 13:00:00"}'),
            (0, 2, None, '{"number":"9000000001","date":"2025-07-01'),
            (0, 3, None, '{"number":"9000000001","date":"2025/07/01 01:00:00"}'),
        ],
        "partition INT, offset BIGINT, log_time TIMESTAMP, value STRING",
    )
    assert logs.ingest_json(log, "message", "drop").count() == 1
    kept = logs.ingest_json(log, "message", "keep").orderBy("offset").collect()
    assert [r.valid for r in kept] == [True, False, False] and kept[1].raw.endswith("2025-07-01")
    with pytest.raises(Exception) as err:
        logs.ingest_json(log, "message", "fail").collect()
    assert "offset 2" in str(err.value) or isinstance(err.value, PySparkException)


def test_delimited_measurements(spark):
    # Made-up measurement payloads, including short and non-numeric rows.
    log = spark.createDataFrame(
        [(0, 1, None, '"5.4","3.5","4.3","1.4"'), (0, 2, None, "5.1,3.9,1.3,0.3,Iris-x"), (0, 3, None, '"5.8","2.5","4.2"'),
         (0, 4, None, '"n/a","3.0","1.0","0.2"'), (0, 5, None, None)],
        "partition INT, offset BIGINT, log_time TIMESTAMP, value STRING",
    )
    out = logs.ingest_delimited(log, on_error="keep").orderBy("offset").collect()
    assert [r.valid for r in out] == [True, True, False, False, False]
    assert (out[1].sepal_length, out[1].petal_width) == (5.1, 0.3)


def test_plain_decimal_text(spark):
    from citystream.streaming.species import plain_decimal

    df = spark.createDataFrame([(5.0,), (5.4,), (0.00001,), (123456.25,), (0.1,)], "x DOUBLE")
    assert [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()] == ["5.0", "5.4", "0.00001", "123456.25", "0.1"]


def test_click_time_format_is_a_parameter(spark):
    # Made-up click payloads with a 12-hour clock and no AM/PM marker.
    log = spark.createDataFrame(
        [(0, 1, None, '{"timestamp":"04-03-2025 01:00:00:000","page":"/home"}')],
        "partition INT, offset BIGINT, log_time TIMESTAMP, value STRING",
    )
    hh = logs.decode_clicks(log, "dd-MM-yyyy hh:mm:ss:SSS").first()
    HH = logs.decode_clicks(log).first()
    assert hh.valid and HH.valid and hh.event_time.hour == 1 == HH.event_time.hour


def test_fare_totals_round_each_fare_to_cents_first(spark):
    from citystream.operators.rides import driver_hourly_fares

    t = dt.datetime(2025, 3, 4, 8, 30, tzinfo=UTC)
    fares = spark.createDataFrame([(7, t, 0.125), (7, t, 0.125), (7, t, 1.004)], "driverId BIGINT, startTime TIMESTAMP, totalFare FLOAT")
    row = driver_hourly_fares(fares).first()
    assert str(row.total_fare) == "1.26" and row.window_end.replace(tzinfo=None) == dt.datetime(2025, 3, 4, 9, 0)


def test_cluster_sessions_need_a_shared_checkpoint_folder():
    from citystream.session import checkpoint_root

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError):
        checkpoint_root(Session())
