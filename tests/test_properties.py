"""Property checks of column expressions against plain Python statements of the same rules."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


def python_canonical(raw):
    if raw is None:
        return None
    compact = re.sub(r"[ ()\-]", "", raw)
    m = re.fullmatch(r"(?:\+7|8)?([0-9]{10})", compact)
    return m.group(1) if m else raw


def python_ratio(a, b):
    if b == 0:
        return None
    return float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


# Made-up phone-like strings built from digits, prefixes, punctuation and letters.
phone_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+()- 8x", max_size=18),
    st.builds(lambda p, d: p + d, st.sampled_from(["+7", "8", "", "+44", "+7 ", "8 ("]), st.text(alphabet="0123456789 -)", min_size=8, max_size=14)),
)


def python_cell(lon, lat):
    if lon is None or lat is None or math.isnan(lon) or math.isnan(lat):
        return None
    if not (-74.05 <= lon <= -73.7 and 40.5 <= lat <= 41.0):
        return None
    x = min(math.floor((lon + 74.05) / 0.0014), 249)
    y = min(math.floor((41.0 - lat) / 0.00125), 399)
    return x + 250 * y


def python_heading(x0, y0, x1, y1):
    angle = math.degrees(math.atan2(-(y1 - y0), (x1 - x0) * math.cos(math.radians(y0))))
    return math.floor(angle) % 360


coordinate = st.floats(min_value=-74.2, max_value=-73.5, allow_nan=False)
latitude = st.floats(min_value=40.3, max_value=41.2, allow_nan=False)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(coordinate, latitude), min_size=300, max_size=300))
def test_grid_cell_matches_python(spark, points):
    from citystream.functions.geo import cell_id

    points = points + [(-74.05, 41.0), (-73.7, 40.5), (float("nan"), 40.7)]
    df = spark.createDataFrame(points, "lon DOUBLE, lat DOUBLE")
    got = [r[0] for r in df.select(cell_id("lon", "lat")).collect()]
    assert got == [python_cell(a, b) for a, b in points]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.large_base_example])
@given(st.lists(st.tuples(coordinate, latitude, coordinate, latitude), min_size=100, max_size=100))
def test_heading_matches_python(spark, rows):
    from citystream.functions.geo import heading_degrees

    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r[0] for r in df.select(heading_degrees("a", "b", "c", "d")).collect()]
    assert got == [python_heading(*r) for r in rows]
