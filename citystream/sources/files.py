"""File sources and sinks.

Readers return lazy DataFrames so that Catalyst can push filters and column
pruning into the scan. Sinks write, then read the written result back, so
that callers get a DataFrame backed by the files just written (the plan that
produced them does not run a second time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet file or directory with its own schema."""
    return spark.read.parquet(path)


def table_profile(df: DataFrame) -> DataFrame:
    """Schema, non-null count per column and total row count, one row per column.

    All counts come from one aggregation pass (``count(col)`` for every column
    plus ``count(*)``), which Spark computes with partial aggregation, so the
    shuffle carries one row per task regardless of the table size.
    """
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("rows")).select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        F.col("non_null").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


#: How CSV files are written so that :func:`scan_csv` returns every text as it was: blanks stay,
#: quotes double, line breaks are quoted, and a null differs from an empty text.
EXACT_CSV = {
    "header": True,
    "nullValue": "\\N",
    "emptyValue": "",
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(spark: SparkSession, path: str, header: bool = True, **options) -> DataFrame:
    """CSV with every column as a string; without a header, columns are _c0, _c1, ...

    ``options`` are those of Spark's CSV reader. With ``multiLine=True`` values may
    hold line breaks; each file is then read by one task.
    """
    return spark.read.options(**{"header": header, "inferSchema": False} | options).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header line and types inferred from the data."""
    return scan_csv(spark, path, **{"inferSchema": True} | options)


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that keep every text exactly (see :data:`EXACT_CSV`)."""
    df.write.options(**EXACT_CSV).csv(path)


def scan_text_fields(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Split each text line on ``sep`` (no quote handling) into named fields.

    Missing trailing fields are null; quotes stay part of the values. This is
    the raw-line reading used when a file is treated as plain text.
    """
    parts = F.split(F.col("value"), _literal_regex(sep), -1)
    return spark.read.text(path).select(
        *[F.get(parts, i).alias(name) for i, name in enumerate(names)]
    )


def _literal_regex(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def scan_json_documents(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read JSON documents with a declared schema.

    ``multi_line=True`` reads files that hold pretty-printed documents or one
    top-level array of documents (each array element becomes a row); every file
    is parsed by one task, so many files read in parallel. JSON Lines input
    (``multi_line=False``) splits inside files and suits very large inputs.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet result and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def sink_text(df: DataFrame, path: str, sep: str = " ", single_file: bool = False) -> DataFrame:
    """Write rows as text lines of their values joined by ``sep``, replacing earlier output.

    Rows are written in the DataFrame's order; with ``single_file`` the lines
    go to one file (only for results of bounded size, such as a mart).
    Returns the written lines read back as a ``value`` column.
    """
    lines = df.select(
        F.concat_ws(sep, *[F.col(f"`{c}`").cast("string") for c in df.columns]).alias("value")
    )
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path)


def sink_json(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write rows as compact JSON Lines, replacing earlier output; null fields are omitted."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
