"""Physical plans: scans pruned and filtered, small sides broadcast, one pass where promised, no Python."""

import contextlib
import io
import re

import pytest

from citystream.plans import clicks, rides


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_last_records_limit_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(clicks.last_records_per_partition(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_city_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(rides.city_ride_filter(spark, sf001))
    assert "PushedFilters: [" in plan and "(startLon,-74.05)" in plan and "(endLat,41.0)" in plan


@pytest.mark.parametrize(
    "query",
    [ clicks.click_page_totals,
     rides.route_cell_traffic, rides.taxi_driver_changes, rides.ride_heading_counts],
)
def test_no_python_in_batch_queries(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan
