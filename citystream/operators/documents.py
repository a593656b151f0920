"""Nested country documents: ranking by area and flattening of code maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

# Declared schema of a country document.
COUNTRY_SCHEMA = StructType(
    [
        StructField("code", StringType()),
        StructField(
            "name", StructType([StructField("common", StringType()), StructField("official", StringType())])
        ),
        StructField("capital", ArrayType(StringType())),
        StructField("region", StringType()),
        StructField("subregion", StringType()),
        StructField("area", DoubleType()),
        StructField("codes", MapType(StringType(), StringType())),
    ]
)

# Code fields turned into columns.
CODE_FIELDS = ("cca2", "ccn3", "cioc")


def flatten_documents(docs: DataFrame, region: str) -> DataFrame:
    """Documents of ``region`` (exact match) as code, official name, first capital and whole area.

    The area is truncated toward zero; a missing or unusable area counts 0.
    """
    area_int = F.coalesce(F.col("area").try_cast("int"), F.lit(0))
    return docs.where(F.col("region") == F.lit(region)).select(
        "code",
        F.col("name.official").alias("name"),
        F.get(F.col("capital"), 0).alias("capital"),
        area_int.alias("area"),
    )


def top_k_documents(docs: DataFrame, region: str = "Africa", k: int = 10) -> DataFrame:
    """The ``k`` largest documents of a region, ranked by area, then name (nulls last), then code.

    ``orderBy`` followed by ``limit`` is planned as a per-task bounded top-k
    merged on the driver side of one small exchange; only ``k`` rows per task
    move, and the final numbering runs over those ``k`` rows.
    """
    order = [F.col("area").desc(), F.col("name").asc_nulls_last(), F.col("code").asc()]
    top = flatten_documents(docs, region).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "name", "capital", "area").orderBy("rank")


def attributes_to_columns(df: DataFrame, attrs: str = "codes", fields: Sequence[str] = CODE_FIELDS, key: str = "code") -> DataFrame:
    """One column per listed map key: its value, or ``""`` when the key or the whole map is missing."""
    m = F.col(attrs)
    cols = [
        F.when(F.coalesce(F.array_contains(F.map_keys(m), F.lit(f)), F.lit(False)), F.element_at(m, F.lit(f)))
        .otherwise(F.lit(""))
        .alias(f)
        for f in fields
    ]
    return df.select(key, *cols)
