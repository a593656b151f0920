"""Running streams, and closing them when a bounded input ends.

Event-time operators (windowed aggregates in append mode, state timeouts)
emit a result only once the watermark has passed it. A live stream never
ends, so the watermark keeps moving. When a stream replays a bounded input
(a stored log read with ``availableNow``), the last windows and deadlines
would never close; :func:`with_end_of_input` adds an end-of-input marker row
whose event time lies far in the future, the way a bounded source ends with
a final maximal watermark. The marker only moves the watermark: it is removed
right after the watermark operator and never reaches a result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import NumericType, StringType, StructType

# Event time of the end-of-input marker in seconds: the year 33658, later than any time that data can write with a four-digit year.
END_OF_INPUT_SECONDS = 10**12
# Tells marker rows from data between the source and the watermark.
MARKER = "__end_of_input"

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_end_of_input(stream: DataFrame, ts: str, marker_dir: str) -> DataFrame:
    """``stream`` united with an end-of-input marker source read from ``marker_dir``.

    The marker source is part of the query from its first run, so a query
    stopped and restarted from its checkpoint always has the same sources.
    It stays empty until :func:`close_input` writes the markers, after the
    data has been drained: the first marker moves the watermark to the far
    future, the second makes one more micro-batch run under that watermark,
    which closes every window and fires every pending deadline (a run with
    ``availableNow`` stops without a trailing empty batch). :func:`watermarked`
    removes the markers right after the watermark operator. They hold zeros, as a
    join pushes "key is not null" below the watermark. Row filters belong before
    this call, since they would be pushed there too and could drop the markers.

    Raises ``ValueError`` when the input was declared ended before: the
    checkpoint's watermark then lies in the far future, and every new row would
    be dropped as late. Such a stream starts anew with new folders.
    """
    spark = stream.sparkSession
    fs, markers = _folder(spark, f"{marker_dir}/markers")
    fs.mkdirs(markers)
    if len(fs.listStatus(markers)):
        raise ValueError(f"the input of {marker_dir} has ended; start with a new checkpoint and marker folder")
    ends = spark.readStream.schema("time TIMESTAMP").option("maxFilesPerTrigger", 1).parquet(f"{marker_dir}/markers/*")
    filler = lambda kind: F.lit(0 if isinstance(kind, (NumericType, StringType)) else None).cast(kind)
    others = [filler(f.dataType).alias(f.name) for f in stream.schema.fields if f.name != ts]
    marked = ends.select(F.col("time").alias(ts), *others, F.lit(True).alias(MARKER))
    return stream.withColumn(MARKER, F.lit(False)).unionByName(marked)


def close_input(spark: SparkSession, marker_dir: str) -> None:
    """Declare the input of a stream built with :func:`with_end_of_input` ended."""
    marker = spark.range(1).coalesce(1).select(F.timestamp_seconds(F.lit(END_OF_INPUT_SECONDS)).alias("time"))
    for _ in range(2):
        marker.write.mode("errorifexists").parquet(f"{marker_dir}/markers/{uuid.uuid4().hex}")


def run_to_end(
    writer: DataStreamWriter,
    spark: SparkSession,
    marker_dir: str,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> StreamRun:
    """Drain the available input, then close it and run once more so every window and deadline closes."""
    first = run_available(writer, state_partitions=state_partitions, state_on_disk=state_on_disk)
    close_input(spark, marker_dir)
    second = run_available(writer, state_partitions=state_partitions, state_on_disk=state_on_disk)
    return StreamRun(
        second.query_id,
        first.batches + second.batches,
        first.rows_in + second.rows_in,
        first.rows_dropped_late + second.rows_dropped_late,
        first.progress + second.progress,
    )


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def watermarked(stream: DataFrame, ts: str, delay: str) -> DataFrame:
    """Apply the event-time watermark, then drop any end-of-input marker rows.

    The condition names the event time, which keeps the optimizer from moving it
    below the watermark, where it would hide the markers.
    """
    marked = stream.withWatermark(ts, delay)
    if MARKER not in stream.columns:
        return marked
    return marked.where(~F.col(MARKER) | (F.col(ts) < F.timestamp_seconds(F.lit(END_OF_INPUT_SECONDS)))).drop(MARKER)


@dataclass
class StreamRun:
    """What a finished run of a stream produced."""

    query_id: str
    batches: int
    rows_in: int
    rows_dropped_late: int
    progress: list[dict] = field(default_factory=list)


def _start(writer: DataStreamWriter, settings: dict[str, str]) -> StreamingQuery:
    """Start a query under ``settings``, and restore the session's own values.

    A stream captures the session's configuration when it starts, and keeps its
    state partitioning and store in the checkpoint afterwards.
    """
    spark = SparkSession.getActiveSession()
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(
    writer: DataStreamWriter,
    timeout_s: float | None = None,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> StreamRun:
    """Process everything available now, in as many micro-batches as needed, then stop.

    ``state_partitions`` sets the shuffle and state partitions of the first run.
    With ``state_on_disk`` state lives in RocksDB instead of on the heap, for
    streams that keep single rows, such as joins.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    query = _start(writer.trigger(availableNow=True), settings | (DISK_STATE if state_on_disk else {}))
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if finished is False:
            query.stop()
            raise TimeoutError(f"stream {query.id} did not finish within {timeout_s} s")
    finally:
        exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    progress = [p for p in query.recentProgress if p]
    dropped = 0
    rows = 0
    for p in progress:
        rows += int(p.get("numInputRows", 0) or 0)
        for op in p.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return StreamRun(str(query.id), len(progress), rows, dropped, progress)


def run_continuously(writer: DataStreamWriter, every: str = "1 second") -> StreamingQuery:
    """Start a stream that runs a micro-batch every ``every`` until stopped."""
    return writer.trigger(processingTime=every).start()


def read_back(spark: SparkSession, fmt: str, path: str, schema: StructType | None = None) -> DataFrame:
    """A stream's file-sink output as a batch DataFrame (only committed files are read)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# Times in published JSON keep their microseconds.
RECORD_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_records(df: DataFrame, encoding: str = "json", sep: str = ",") -> DataFrame:
    """One text ``value`` per row: a compact JSON object, or the values joined by ``sep``."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    if encoding == "json":
        return df.select(F.to_json(F.struct(*cols), {"timestampFormat": RECORD_TIME}).alias("value"))
    if encoding == "delimited":
        return df.select(F.concat_ws(sep, *[c.cast("string") for c in cols]).alias("value"))
    raise ValueError(f"encoding must be json or delimited, not {encoding!r}")


def stream_to_log(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    encoding: str = "json",
    kafka_options: dict[str, str] | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """A writer that publishes a stream's rows as text records, to Kafka or to a file-backed log.

    Kafka delivery is at least once; the file sink commits each micro-batch
    once through its metadata log. Its files are compressed, as records repeat
    their field names in every line, and Spark's text readers unpack them. Start it with :func:`run_available` or
    :func:`run_continuously`.
    """
    records = encode_records(df, encoding)
    writer = records.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if kafka_options is not None:
        return writer.format("kafka").options(**kafka_options)
    return writer.format("text").option("compression", "gzip").option("path", path)
