"""Access to the named input tables of a data folder.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``. Batch jobs read them lazily; streaming jobs read the same
files as a file stream (a glob keeps a single-file table readable as a
stream source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.session import pin_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream with the table's own schema."""
    pin_utc(spark)
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
