"""Country document queries over a data folder holding ``country_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators import documents
from citystream.plans.tables import read_table
from citystream.sources.files import scan_json_documents, sink_json


def largest_countries_job(
    spark: SparkSession, docs_path: str, out_path: str, region: str = "Africa", k: int = 10
) -> DataFrame:
    """Read multi-line JSON documents with the declared schema, rank, and write JSON Lines.

    Returns the written rows read back, in rank order.
    """
    docs = scan_json_documents(spark, docs_path, documents.COUNTRY_SCHEMA, multi_line=True)
    top = documents.top_k_documents(docs, region, k)
    return sink_json(top, out_path, single_file=True).orderBy("rank")


LARGEST_COUNTRIES_IN_REGION_SQL = """
SELECT row_number() OVER (ORDER BY area DESC, name ASC NULLS LAST, code)::INTEGER AS rank, name, capital, area
FROM (
  SELECT code, name.official AS name, capital[1] AS capital, coalesce(trunc(area)::INTEGER, 0) AS area
  FROM country_docs WHERE region = 'Africa'
)
ORDER BY rank LIMIT 10
"""


def country_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's code map as fixed cca2, ccn3 and cioc columns ("" when missing)."""
    return documents.attributes_to_columns(read_table(spark, data_dir, "country_docs"))


COUNTRY_CODE_COLUMNS_SQL = """
SELECT code,
       CASE WHEN codes IS NOT NULL AND map_contains(codes, 'cca2') THEN codes['cca2'] ELSE '' END AS cca2,
       CASE WHEN codes IS NOT NULL AND map_contains(codes, 'ccn3') THEN codes['ccn3'] ELSE '' END AS ccn3,
       CASE WHEN codes IS NOT NULL AND map_contains(codes, 'cioc') THEN codes['cioc'] ELSE '' END AS cioc
FROM country_docs
"""
