"""Species classifier queries over a data folder holding ``flower_samples`` and ``measurement_log``.

Scoring queries train the classifier on the labelled samples, save it to a
new folder below the checkpoint root, load it back and score with the loaded
pipeline, so every score comes from a saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.ml import species as ml
from citystream.plans.tables import read_table, stream_table
from citystream.session import run_folder
from citystream.streaming.species import score_measurement_stream


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples")


def species_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null species labels numbered alphabetically from 0, with their row counts."""
    return ml.label_index_table(samples(spark, data_dir))


SPECIES_LABEL_INDEX_SQL = """
SELECT species, (row_number() OVER (ORDER BY species) - 1)::INTEGER AS label_index, "rows"
FROM (SELECT species, count(*)::BIGINT AS "rows" FROM flower_samples WHERE species IS NOT NULL GROUP BY species)
"""


# Saved models by (application, data folder): training runs once per session and input.
_TRAINED: dict[tuple[str, str], str] = {}


def remember_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Let the scoring queries of this session use a pipeline already trained on ``data_dir``."""
    _TRAINED[(spark.sparkContext.applicationId, data_dir)] = path


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Train on the labelled samples and save the scoring pipeline; returns its folder.

    The folder is remembered for the session, so the scoring queries share
    one fitted model per data folder.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _TRAINED:
        path = run_folder(spark, "species_model") + "/pipeline"
        model = ml.train_classifier(ml.complete_rows(samples(spark, data_dir)))
        ml.save_pipeline(model, path)
        _TRAINED[key] = path
    return _TRAINED[key]


def species_batch_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every sample with four features, with the species the saved classifier predicts."""
    model = ml.load_pipeline(model_path or trained_model_path(spark, data_dir))
    rows = ml.complete_rows(samples(spark, data_dir), label=None)
    return ml.score(model, rows, [*ml.FEATURES, ml.LABEL])


def species_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """True against predicted species of measurements that the scoring model was not trained on."""
    return ml.cross_validate(samples(spark, data_dir), k)


def species_stream_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions for the measurement stream, published as comma-separated lines."""
    model = ml.load_pipeline(model_path or trained_model_path(spark, data_dir))
    folder = run_folder(spark, "species_stream_scoring")
    score_measurement_stream(
        stream_table(spark, data_dir, "measurement_log"),
        model,
        topic_dir=f"{folder}/predictions",
        quarantine_dir=f"{folder}/quarantine",
        checkpoint=f"{folder}/checkpoint",
    )
    out = spark.read.parquet(f"{folder}/predictions")
    return out.select("partition", "offset", *ml.FEATURES, "species", "message")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/quarantine").select("partition", "offset", "raw")
