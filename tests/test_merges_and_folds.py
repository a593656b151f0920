"""Merged tables, cross-validation, stored summaries and the last start before a fare."""

import datetime as dt

from pyspark.sql import functions as F
from citystream.ml import species as ml
from citystream.plans import publish
from citystream.sources.merged import MergedTable

from conftest import rows_of, sql_rows


def test_deliveries_in_any_order_and_number_give_one_report(spark, sf001, duck, tmp_path):
    sent = spark.read.parquet(f"{sf001}/spend_transactions.parquet").where("txTime < timestamp_ntz'2025-03-05'")
    table = publish.hourly_spend_table(spark, str(tmp_path / "spend"))
    assert table.read().count() == 0
    day = F.dayofmonth("txTime")
    for each in (3, 1, 2, 4, 2, 4):
        publish.refresh_spend_report(table, sent.where(day == each))
    _, expected = sql_rows(duck, f"SELECT * FROM ({publish.SPEND_BY_HOUR_SQL}) WHERE log_ts < TIMESTAMPTZ '2025-03-05 00:00:00+00'")
    assert rows_of(table.read().drop("log_day")) == expected


def test_a_merge_leaves_other_rows_and_unfinished_merges_alone(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "k LONG, v STRING, part INT", ["k"], "part")
    rows = lambda *values: spark.createDataFrame(values, "k LONG, v STRING, part INT")
    table.merge(rows((1, "a", 0), (2, "b", 0), (3, "c", 1)))
    table.merge(rows((2, "B", 0), (4, "d", 2)))
    assert rows_of(table.read()) == [(1, "a", 0), (2, "B", 0), (3, "c", 1), (4, "d", 2)]
    assert {p.name for p in (tmp_path / "merge=2").glob("part=*")} == {"part=0", "part=2"}
    # A merge that stopped half way has no mark of success.
    rows((1, "broken", 0)).write.partitionBy("part").parquet(str(tmp_path / "merge=3"))
    (tmp_path / "merge=3" / "_SUCCESS").unlink()
    table.merge(rows((5, "e", 0)))
    assert rows_of(table.read()) == [(1, "a", 0), (2, "B", 0), (3, "c", 1), (4, "d", 2), (5, "e", 0)]


def test_folds_score_every_row_once_by_a_model_that_never_saw_it(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/flower_samples.parquet")
    table = ml.cross_validate(samples, 3).collect()
    training = ml.complete_rows(samples)
    totals = dict(training.groupBy("species").count().collect())
    assert {(r.species, r.predicted) for r in table} == {(a, b) for a in totals for b in totals}
    for name, n in totals.items():
        assert {r.species_rows for r in table if r.species == name} == {n}
        assert sum(r["rows"] for r in table if r.species == name) == n
    assert sum(r["rows"] for r in table if r.species == r.predicted) >= 0.9 * sum(totals.values())


def test_labels_that_follow_from_nothing_cannot_be_predicted(spark):
    # Each made-up measurement has its own label; a model that had seen it would name it.
    rows = [(float(i), 0.0, 0.0, -0.0 if i % 2 else 0.0, f"s{i % 5}{i}") for i in range(8)] * 2
    table = ml.cross_validate(spark.createDataFrame(rows, "sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, petal_width DOUBLE, species STRING"), 4)
    assert table.where("species = predicted").agg(F.sum("rows")).first()[0] == 0
    assert table.agg(F.sum("rows")).first()[0] == len(rows)
    same = spark.createDataFrame(rows[:1] * 3, table.sparkSession.createDataFrame(rows, "sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, petal_width DOUBLE, species STRING").schema)
    assert [tuple(r) for r in ml.cross_validate(same).collect()] == [("s00", "s00", 3, 0)]
