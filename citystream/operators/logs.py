"""Operators on message-log shaped tables (``partition, offset, log_time, value``).

The same functions serve batch reads of a stored log and streaming reads of
a live one, because decoding is a projection of native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.decode import (
    CLICK_TIME_FORMAT,
    MESSAGE_TIME_FORMAT,
    decode_delimited_numbers,
    json_text,
    json_values,
    strict_time,
)
from citystream.operators.relational import order_limits, previous_in_order

MEASUREMENT_FIELDS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def _staged(log: DataFrame, text: str, time: str, time_format: str, keep: Sequence[str], barrier: bool = False) -> DataFrame:
    """Payloads as ``__text`` and ``__time``, from their fields ``text`` and ``time``; null what does not decode.

    One projection per step: parse, check that the payload is one value, take
    the fields, their texts, the time. Each intermediate column is used more
    than once above it, so the optimizer keeps the projections apart instead of
    repeating a step for every use. With ``barrier`` the parse projection
    also carries the task's partition id, a non-deterministic column: the
    optimizer does not push filters through such a projection, so a validity
    filter stays above the parse instead of parsing every payload a second
    time below it. No filter on the payloads could reach the scan anyway.
    """
    extra = [F.spark_partition_id().alias("__pid")] if barrier else []
    carried = [*keep, "__pid"] if barrier else keep
    field = lambda name: F.try_variant_get("__doc", f"$.{name}", "variant")
    return (
        log.select(*keep, json_values(F.col("value")).alias("__values"), *extra)
        .select(*carried, F.when(F.size("__values") == 2, F.get("__values", F.lit(0))).alias("__doc"))
        .select(*carried, field(text).alias("__text"), field(time).alias("__time"))
        .select(*carried, json_text(F.col("__text")).alias("__text"), json_text(F.col("__time")).alias("__time"))
        .select(*carried, "__text", strict_time(F.col("__time"), time_format).alias("__time"))
    )


def _present() -> Column:
    return F.coalesce(F.col("__text").isNotNull() & F.col("__time").isNotNull(), F.lit(False))


def _valid_above_barrier() -> Column:
    # The partition id is never negative; referring to it keeps the filter above the parse.
    return _present() & (F.col("__pid") >= 0)


def decode_clicks(log: DataFrame, time_format: str = CLICK_TIME_FORMAT) -> DataFrame:
    """Every click record with its position, decoded time and page (null when invalid) and raw value."""
    typed = _staged(log, "page", "timestamp", time_format, ("partition", "offset", "value"))
    valid = _present()
    return typed.select(
        "partition",
        "offset",
        valid.alias("valid"),
        F.when(valid, F.col("__time")).alias("event_time"),
        F.when(valid, F.col("__text")).alias("page"),
        F.col("value").alias("raw"),
    )


def valid_clicks(
    log: DataFrame, keep: Sequence[str] = ("partition", "offset", "log_time"), time_format: str = CLICK_TIME_FORMAT
) -> DataFrame:
    """Only the clicks that decode, as ``event_time`` and ``page`` plus the ``keep`` columns."""
    typed = _staged(log, "page", "timestamp", time_format, tuple(keep), barrier=True)
    return typed.where(_valid_above_barrier()).select(
        *keep, F.col("__time").alias("event_time"), F.col("__text").alias("page")
    )


def decode_messages(log: DataFrame) -> DataFrame:
    """Every phone-message record with its position, validity, number, date and raw value."""
    typed = _staged(log, "number", "date", MESSAGE_TIME_FORMAT, ("partition", "offset", "value"))
    valid = _present()
    return typed.select(
        "partition",
        "offset",
        valid.alias("valid"),
        F.when(valid, F.col("__text")).alias("number"),
        F.when(valid, F.col("__time")).alias("date"),
        F.col("value").alias("raw"),
    )


def valid_messages(log: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Only the messages that decode, as ``number`` (as sent) and ``date`` plus the ``keep`` columns."""
    typed = _staged(log, "number", "date", MESSAGE_TIME_FORMAT, tuple(keep), barrier=True)
    return typed.where(_valid_above_barrier()).select(*keep, F.col("__text").alias("number"), F.col("__time").alias("date"))


def decode_measurements(log: DataFrame, names: Sequence[str] = MEASUREMENT_FIELDS) -> DataFrame:
    """Every measurement record with its validity and decoded numbers."""
    valid, numbers = decode_delimited_numbers(F.col("value"), len(names))
    return log.select(
        "partition",
        "offset",
        valid.alias("valid"),
        *[n.alias(name) for n, name in zip(numbers, names)],
        F.col("value").alias("raw"),
    )


def last_n_per_partition(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest records (largest offsets) of every log partition, ranked from 1.

    ``row_number`` with a rank filter is planned as a group limit that keeps
    only ``n`` rows per partition inside each task before the shuffle, so a
    partition that holds most of the log still ships ``n`` rows per task.
    """
    w = Window.partitionBy("partition").orderBy(F.desc("offset"))
    ranked = log.select("partition", "offset", "value").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("partition", "offset", "rank", "value")


def drop_consecutive_repeats(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Keep the first row of each run of equal ``value`` per ``key`` in ``order`` (nulls compare equal).

    The first column of ``order`` is a number or a time; see
    :func:`~citystream.operators.relational.previous_in_order`.
    """
    tagged = df.withColumn("__value", F.struct(F.col(value)))
    before = previous_in_order(tagged, key, order, "__value", order_limits(df, order[0]), "__previous")
    return before.where(~F.col("__previous").eqNullSafe(F.col("__value"))).drop("__value", "__previous")


def page_totals(clicks: DataFrame) -> DataFrame:
    """Per page: valid clicks and the first and last click time."""
    return clicks.groupBy("page").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("event_time").alias("first_click"),
        F.max("event_time").alias("last_click"),
    )


def apply_on_error(decoded: DataFrame, on_error: str = "drop", what: str = "record") -> DataFrame:
    """Treat undecodable records: ``drop`` them, ``keep`` them (flagged, with their raw value) or ``fail``.

    ``fail`` stops the job at the first invalid record with an error that
    names its log position; the check runs inside the tasks.
    """
    if on_error == "keep":
        return decoded
    if on_error == "drop":
        return decoded.where(F.col("valid")).drop("valid", "raw")
    if on_error == "fail":
        message = F.concat(
            F.lit(f"invalid {what} at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"),
        )
        # A filter that is true for valid records and raises for the others; a
        # projected check could be pruned away when its column is unused.
        checked = decoded.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))
        return checked.drop("valid", "raw")
    raise ValueError(f"on_error must be fail, drop or keep, not {on_error!r}")


def ingest_json(log: DataFrame, kind: str = "message", on_error: str = "drop") -> DataFrame:
    """Typed records from a log of JSON payloads (``message`` or ``click``), batch or stream."""
    decoders = {"message": decode_messages, "click": decode_clicks}
    return apply_on_error(decoders[kind](log), on_error, kind)


def ingest_delimited(log: DataFrame, names: Sequence[str] = MEASUREMENT_FIELDS, on_error: str = "drop") -> DataFrame:
    """Numeric columns from a log of comma-separated payloads, batch or stream."""
    return apply_on_error(decode_measurements(log, names), on_error, "measurement")
