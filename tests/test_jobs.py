"""Jobs without an SQL statement: round trips, brute-force comparisons, bounds and held-out checks."""

import json
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from citystream.ml import species as ml
from citystream.plans import publish, rides, species
from citystream.plans.tables import stream_table
from citystream.session import run_folder
from citystream.sources.files import EXACT_CSV, scan_csv, sink_csv
from citystream.sources.compaction import compact_partitions, files_per_directory, read_compacted
from citystream.streaming.runner import run_available
from citystream.streaming.species import prediction_writer


def _folder():
    return tempfile.mkdtemp(prefix="citystream-test-")


def test_csv_keeps_texts_exactly(spark):
    # Made-up texts that plain CSV would change.
    rows = [("a\nb", 1), ("", 2), (None, 3), (' "q", ', 4), ("\\", 5)]
    folder = _folder()
    sink_csv(spark.createDataFrame(rows, "t STRING, n INT").repartition(2), f"{folder}/csv")
    back = scan_csv(spark, f"{folder}/csv", multiLine=True, **EXACT_CSV)
    assert sorted(((r.t, int(r.n)) for r in back.collect()), key=lambda r: r[1]) == rows


def test_compaction_merges_into_one_file_per_directory(spark, sf0001):
    folder = _folder()
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    old = log.where(F.col("offset") < 20)
    new = log.where(F.col("offset") >= 20)
    old.where(F.col("partition") < 3).repartition("partition").write.partitionBy("partition").parquet(f"{folder}/dst")
    new.unionByName(old.where(F.col("partition") >= 3)).repartition(5).write.partitionBy("partition").parquet(f"{folder}/src")
    result = compact_partitions(spark, f"{folder}/src", f"{folder}/dst", "partition", retire_source=True)
    files = {name: os.listdir(f"{folder}/dst/{name}") for name in files_per_directory(spark, f"{folder}/dst", "partition")}
    assert compact_partitions(spark, f"{folder}/src", f"{folder}/dst", "partition", retire_source=True).records == 0
    assert files == {name: os.listdir(f"{folder}/dst/{name}") for name in files}
    out = read_compacted(spark, f"{folder}/dst").select(*log.columns)
    key = lambda r: (r.partition, r.offset)
    assert sorted(map(key, out.collect())) == sorted(map(key, log.collect()))
    assert set(files_per_directory(spark, f"{folder}/dst", "partition").values()) == {1}
    assert result.records == log.count()
    assert os.path.isdir(f"{folder}/src")


def test_species_classifier_accuracy_reload_and_stream(spark, sf001):
    path = species.trained_model_path(spark, sf001)
    model = ml.load_pipeline(path)
    assert ml.model_labels(model) == sorted(ml.model_labels(model))
    scored = species.species_batch_scoring(spark, sf001, model_path=path)
    known = scored.where(F.col("species").isin("Iris-ventosa", "Iris-pallidula", "Iris-saxicola"))
    accuracy = known.where(F.col("predicted") == F.col("species")).count() / known.count()
    assert accuracy >= 0.9
    same = species.species_batch_scoring(spark, sf001, model_path=path)
    assert scored.exceptAll(same).count() == 0
    stream = species.species_stream_scoring(spark, sf001, model_path=path)
    batch_like = ml.score(model, stream.select(*ml.FEATURES), list(ml.FEATURES)).withColumnRenamed("predicted", "species")
    assert stream.select(*ml.FEATURES, "species").exceptAll(batch_like).count() == 0
    first = stream.first()
    assert first.message.split(",")[-1] == first.species

    folder = run_folder(spark, "published_predictions")
    run_available(prediction_writer(stream_table(spark, sf001, "measurement_log"), model, f"{folder}/checkpoint", f"{folder}/out"))
    assert sorted(r.value for r in spark.read.text(f"{folder}/out").collect()) == sorted(r.message for r in stream.collect())


def test_label_index_is_alphabetical_and_skips_nulls(spark):
    df = spark.createDataFrame([("z",), ("z",), ("z",), ("a",), ("m",), (None,)], "species STRING")
    out = {r.species: (r.label_index, r.rows) for r in ml.label_index_table(df).collect()}
    assert out == {"a": (0, 1), "m": (1, 1), "z": (2, 3)}


def test_timeline_positions_follow_the_order(spark, sf001):
    out = rides.ride_event_timeline(spark, sf001).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    keys = [(r.event_time, not r.isStart, r.rideId) for r in out]
    assert keys == sorted(keys)


def test_records_to_topic_round_trip(spark, sf001):
    out = publish.records_to_topic(spark, sf001).collect()
    zones = {r.LocationID: r.asDict() for r in spark.read.parquet(f"{sf001}/taxi_zones.parquet").collect()}
    assert len(out) == len(zones)
    for r in out:
        parsed = json.loads(r.value)
        assert r.value == json.dumps(parsed, separators=(",", ":"), ensure_ascii=False)
        assert list(parsed) == [k for k, v in zones[r.LocationID].items() if v is not None]
        assert parsed == {k: v for k, v in zones[r.LocationID].items() if v is not None}


def test_route_traffic_matches_brute_force_on_real_rides(spark, sf0001):
    from test_operators import _brute_cells

    from citystream.plans import rides as ride_plans

    got = {r.cell_id: r.rides for r in ride_plans.route_cell_traffic(spark, sf0001).collect()}
    x0, y0 = F.floor((F.col("startLon").cast("double") + 74.05) / 0.0014), F.floor((41.0 - F.col("startLat").cast("double")) / 0.00125)
    x1, y1 = F.floor((F.col("endLon").cast("double") + 74.05) / 0.0014), F.floor((41.0 - F.col("endLat").cast("double")) / 0.00125)
    from citystream.functions.geo import in_box

    ends = spark.read.parquet(f"{sf0001}/ride_events.parquet").where(~F.col("isStart"))
    ends = ends.where(in_box("startLon", "startLat") & in_box("endLon", "endLat"))
    rows = ends.select("rideId", F.least(x0, F.lit(249)), F.least(y0, F.lit(399)), F.least(x1, F.lit(249)), F.least(y1, F.lit(399))).collect()
    per_cell = {}
    seen = set()
    for ride, a, b, c, d in rows:
        for cell in _brute_cells(int(a), int(b), int(c), int(d)):
            if (ride, cell) not in seen:
                seen.add((ride, cell))
                per_cell[cell] = per_cell.get(cell, 0) + 1
    assert got == per_cell


def test_species_classifier_held_out_accuracy(spark, sf001):
    samples = ml.complete_rows(spark.read.parquet(f"{sf001}/flower_samples.parquet"))
    train, held_out = samples.randomSplit([0.8, 0.2], seed=11)
    model = ml.train_classifier(train)
    scored = ml.score(model, held_out, [ml.LABEL])
    known = scored.where(F.col("species").isin("Iris-ventosa", "Iris-pallidula", "Iris-saxicola"))
    assert known.count() > 50
    assert known.where(F.col("predicted") == F.col("species")).count() / known.count() >= 0.9


def test_largest_countries_job_writes_json_lines(spark, sf0001):
    from citystream.plans.documents import largest_countries_job

    folder = _folder()
    docs = spark.read.parquet(f"{sf0001}/country_docs.parquet")
    # One JSON array per file, as multi-line JSON.
    docs.select(F.to_json(F.struct(*docs.columns)).alias("j")).agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("j"), ","), F.lit("]")).alias("value")
    ).write.text(f"{folder}/docs")
    out = largest_countries_job(spark, f"{folder}/docs", f"{folder}/top").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1)) and len(out) <= 10
    written = [json.loads(line.value) for line in spark.read.text(f"{folder}/top").collect()]
    assert sorted(w["rank"] for w in written) == [r["rank"] for r in out]
