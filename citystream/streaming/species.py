"""Scoring the measurement stream with a saved species classifier.

The pipeline is loaded once, before the stream starts. Every micro-batch
decodes its records, scores the valid ones and publishes each prediction as
a comma-separated line; invalid records go to a quarantine folder. Outputs
are written per micro-batch id with overwrite, so a replayed batch replaces
its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from citystream.ml.species import FEATURES, PREDICTED
from citystream.operators.logs import decode_measurements
from citystream.streaming.runner import StreamRun, run_available, stream_to_log

PREDICTION_COLUMNS = ("partition", "offset", *FEATURES, "species", "message")


def shortest_text(col):
    """The shortest text that is read back as the same double.

    Older Java versions write some doubles with more digits than that takes (2e23
    as 1.9999999999999998E23). Long texts are therefore tried with fewer digits.
    """
    text = col.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_replace(text, "E.*", ""), r"[^0-9]|^-?0[.]0*", ""))
    tries = [F.regexp_replace(F.format_string(f"%.{n}e", col), "^(-?[0-9])e", "$1.0e") for n in range(17)]
    tries.insert(16, F.when(digits == 17, F.regexp_replace(text, "[0-9](E-?[0-9]+)?$", "$1")))
    fewer = F.coalesce(*[F.when(t.try_cast("double") == col, t) for t in tries])
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(fewer, "e[+]?0*", "E"), "E-0*", "E-"), "E-?$", "E0")
    return F.when((digits >= 16) | (F.abs(col) < 1e-300), F.coalesce(F.regexp_replace(plain, "([.][0-9]+?)0+E", "$1E"), text)).otherwise(text)


def plain_decimal(col):
    """A double as its shortest decimal text with at least one digit after the point, never in E notation."""
    text = shortest_text(col)
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    exponent = F.coalesce(part(4).try_cast("int"), F.lit(0))
    whole = F.rpad(digits, F.greatest(exponent + 1, F.lit(1)), "0")
    rest = F.substr(digits, exponent + 2)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(text.contains("E"), F.concat(part(1), F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def prediction_message(features=FEATURES, label: str = "species"):
    """The published line: the features in shortest decimal form, then the label, joined by commas."""
    return F.concat_ws(",", *[plain_decimal(F.col(c)) for c in features], F.col(label))


def score_batch(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Predictions for the valid decoded records of one batch."""
    valid = decoded.where(F.col("valid")).select("partition", "offset", *FEATURES)
    scored = model.transform(valid).select("partition", "offset", *FEATURES, F.col(PREDICTED).alias("species"))
    return scored.withColumn("message", prediction_message())


def score_measurement_stream(
    log_stream: DataFrame, model: PipelineModel, topic_dir: str, quarantine_dir: str, checkpoint: str
) -> StreamRun:
    """Score everything available on the measurement stream, then stop (resumable)."""
    decoded = decode_measurements(log_stream)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            score_batch(model, batch).write.mode("overwrite").parquet(f"{topic_dir}/batch_id={int(batch_id)}")
            batch.where(~F.col("valid")).select("partition", "offset", "raw").write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={int(batch_id)}"
            )
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return run_available(writer)


def prediction_writer(
    log_stream: DataFrame, model: PipelineModel, checkpoint: str, path: str | None = None, kafka_options: dict[str, str] | None = None
) -> DataStreamWriter:
    """A writer that publishes the prediction lines of a measurement stream, to Kafka or to a file-backed log.

    Records that do not decode are skipped. Delivery is that of :func:`stream_to_log`.
    """
    messages = score_batch(model, decode_measurements(log_stream)).select("message")
    return stream_to_log(messages, checkpoint, path, "delimited", kafka_options)
