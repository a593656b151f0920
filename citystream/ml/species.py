"""Species classifier: label indexing, training, saving, and batch and stream scoring.

The saved scoring pipeline holds the feature packing (vector assembler), the
fitted multinomial logistic regression and the label names (an index-to-label
converter), so a scorer needs nothing but the saved folder. Label indexing
happens only at training time; scoring never drops rows for unknown labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.sources.files import EXACT_CSV, scan_csv_inferred

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL = "species"
PREDICTED = "predicted"
#: Different measurements that one task of a cross-validation fit takes.
ROWS_PER_TASK = 50_000


def complete_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Rows with every feature (and, when given, the label) present.

    With a label, rows are meant for training, and those with a NaN feature are
    left out too: no model can be fitted to them. They can still be scored.
    """
    cond = F.lit(True)
    for c in list(features) + ([label] if label else []):
        cond = cond & F.col(c).isNotNull()
    for c in features if label else []:
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def fit_label_indexer(df: DataFrame, label: str = LABEL):
    """Distinct non-null labels numbered from 0 in code-point order."""
    return StringIndexer(
        inputCol=label, outputCol="label_index", stringOrderType="alphabetAsc", handleInvalid="skip"
    ).fit(df)


def label_index_table(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per distinct non-null label: its index and how many rows carry it."""
    indexer = fit_label_indexer(df, label)
    labels = indexer.labelsArray[0]
    index = df.sparkSession.createDataFrame(
        [(name, i) for i, name in enumerate(labels)], f"{label} STRING, label_index INT"
    )
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return F.broadcast(index).join(counts, label, "inner").select(label, "label_index", "rows")


def train_classifier(
    training: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_iter: int = 100,
    tol: float = 1e-6,
    weight: str | None = None,
) -> PipelineModel:
    """Fit multinomial logistic regression (with intercept, no regularisation) on all given rows.

    ``weight`` names a column that says how many equal rows one row stands for.

    Returns the scoring pipeline: feature packing, the fitted model and the
    conversion of the predicted index back to the label name. A row with a NaN
    feature favours no label and is given the first one.
    """
    indexer = fit_label_indexer(training, label)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label_index",
        family="multinomial",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=tol,
        fitIntercept=True,
    )
    if weight:
        lr.setWeightCol(weight)
    # The optimiser passes over the data once per iteration; keep the packed rows in memory.
    packed = assembler.transform(indexer.transform(training)).select("features", "label_index", *filter(None, [weight])).persist()
    try:
        lr_model = lr.fit(packed)
    finally:
        packed.unpersist()
    to_label = IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=indexer.labelsArray[0])
    return PipelineModel(stages=[assembler, lr_model, to_label])


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Save the scoring pipeline, replacing anything at ``path``."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_labels(model: PipelineModel) -> list[str]:
    """Label names stored in a saved scoring pipeline."""
    return list(model.stages[-1].getLabels())


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the predicted label name of every row."""
    return model.transform(df).select(*keep, PREDICTED)


def training_report(model: PipelineModel, training: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label of the training rows: index, rows and rows predicted as their own label."""
    scored = model.transform(training).select(label, PREDICTED)
    per_label = scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(PREDICTED) == F.col(label)).alias("correct"),
    )
    labels = [(name, i) for i, name in enumerate(model_labels(model))]
    index = training.sparkSession.createDataFrame(labels, f"{label} STRING, label_index INT")
    return per_label.join(F.broadcast(index), label, "inner").select(label, "label_index", "rows", "correct")


def train_from_csv(spark, csv_path: str, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Train from a labelled CSV (header, inferred types), save the pipeline, and report on it.

    Rows with a missing feature or label are set aside. Returns the model and
    its report on the training rows.
    """
    raw = scan_csv_inferred(spark, csv_path, multiLine=True, **EXACT_CSV)
    training = complete_rows(raw.select(*[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(LABEL)))
    model = train_classifier(training)
    save_pipeline(model, model_path)
    return model, training_report(model, training)


def cross_validate(samples: DataFrame, folds: int = 5, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """How the classifier does on rows it was not trained on: true against predicted labels.

    Rows are dealt to ``folds`` parts by a hash of their features, so equal
    measurements never lie on both sides, and each part is scored by a model of the
    others. Equal rows are counted first and trained on with their number as a
    weight, which gives the same model from far fewer rows. Returns one row per
    pair of labels: ``species``, ``predicted``, ``species_rows`` and ``rows``.

    With fewer different measurements than it takes to fill two parts there is
    nothing to learn from, and ``rows`` stays 0.
    """
    # Adding 0.0 turns -0.0 into 0.0, which is equal but has another hash.
    part = F.pmod(F.xxhash64(*[F.col(c) + F.lit(0.0) for c in features]), F.lit(folds))
    counted = complete_rows(samples, features, label).groupBy(*features, label).agg(F.count("*").cast("double").alias("n")).withColumn("part", part).persist()
    try:
        sizes = counted.groupBy(label, "part").agg(F.sum("n"), F.count("*")).collect()
        totals = {name: int(sum(n for other, _, n, _ in sizes if other == name)) for name in {row[0] for row in sizes}}
        parts = sorted({row.part for row in sizes})
        # Every step of the optimiser is a job of its own; a few different rows need few tasks.
        tasks = 1 + sum(row[3] for row in sizes) // ROWS_PER_TASK

        def score_part(held_out: int) -> dict[tuple[str, str], int]:
            model = train_classifier(counted.where(F.col("part") != held_out).coalesce(tasks), features, label, weight="n")
            scored = model.transform(counted.where(F.col("part") == held_out)).groupBy(label, PREDICTED).agg(F.sum("n"))
            return {(true, predicted): int(n) for true, predicted, n in scored.collect()}

        with ThreadPoolExecutor(folds) as pool:
            found = list(pool.map(score_part, parts if len(parts) > 1 else []))
    finally:
        counted.unpersist()
    table = [(true, guess, totals[true], sum(each.get((true, guess), 0) for each in found)) for true in totals for guess in totals]
    return samples.sparkSession.createDataFrame(table, f"{label} STRING, predicted STRING, species_rows LONG, rows LONG")
