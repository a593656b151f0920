"""Publishing tables to message logs, and the spend dashboard.

Records go to a log sink: a Kafka topic in production, or a log-shaped file
folder. The registered forms publish to a file-backed log in a new folder
below the checkpoint root and return the published records read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.operators.marts import spend_by_account, spend_by_account_hour
from citystream.plans.tables import read_table
from citystream.session import run_folder
from citystream.sources.logs import LogSink, publish_json_records, publish_keyed_records
from citystream.sources.merged import MergedTable

# Report time of the registered spend dashboard: the end of the data's month.
SPEND_REPORT_TIME = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def records_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone row published as a compact JSON object keyed by the column names."""
    folder = run_folder(spark, "records_to_topic")
    zones = read_table(spark, data_dir, "taxi_zones")
    publish_json_records(zones, LogSink("parquet", f"{folder}/topic"), key="LocationID")
    published = spark.read.parquet(f"{folder}/topic")
    return published.select(F.col("key").alias("LocationID"), "value")


RECORDS_TO_TOPIC_SQL = """
SELECT LocationID,
       '{' || concat_ws(',',
         CASE WHEN LocationID IS NOT NULL THEN '"LocationID":' || to_json(LocationID) END,
         CASE WHEN Borough IS NOT NULL THEN '"Borough":' || to_json(Borough) END,
         CASE WHEN Zone IS NOT NULL THEN '"Zone":' || to_json(Zone) END,
         CASE WHEN service_zone IS NOT NULL THEN '"service_zone":' || to_json(service_zone) END) || '}' AS value
FROM taxi_zones
"""


def transaction_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions published keyed by account, with the event time in the value text."""
    folder = run_folder(spark, "transaction_publish")
    tx = read_table(spark, data_dir, "spend_transactions")
    publish_keyed_records(tx, LogSink("parquet", f"{folder}/topic"))
    return spark.read.parquet(f"{folder}/topic").select("key", "value", "event_time")


TRANSACTION_PUBLISH_SQL = """
SELECT accountId::VARCHAR AS key,
       accountId::VARCHAR || ', ' || coalesce(amount::VARCHAR, 'null') || ', ' || strftime(txTime, '%Y-%m-%d %H:%M:%S') AS value,
       timezone('UTC', txTime) AS event_time
FROM spend_transactions
"""


def spend_report(spark: SparkSession, data_dir: str, report_time: dt.datetime = SPEND_REPORT_TIME) -> DataFrame:
    """Total amount per account at the report time, the account shown as text."""
    return spend_by_account(read_table(spark, data_dir, "spend_transactions"), report_time)


SPEND_REPORT_SQL = """
SELECT timezone('UTC', TIMESTAMP '2025-04-01 00:00:00') AS time, accountId::VARCHAR AS metric,
       sum(amount)::BIGINT AS value
FROM spend_transactions GROUP BY accountId
"""


def hourly_spend_table(spark: SparkSession, path: str) -> MergedTable:
    """The table behind the spend dashboard: amounts by account and hour, stored by day."""
    schema = "account_id LONG, log_ts TIMESTAMP, amount LONG, log_day DATE"
    return MergedTable(spark, path, schema, keys=["account_id", "log_ts"], partition="log_day")


def refresh_spend_report(table: MergedTable, delivery: DataFrame) -> None:
    """Bring the hourly spend table up to date with a delivery of transactions.

    The delivery's totals take the place of those of the same account and hour, so
    a delivery that arrives twice counts once.
    """
    table.merge(spend_by_account_hour(delivery))


SPEND_BY_HOUR_SQL = """
SELECT accountId AS account_id, timezone('UTC', date_trunc('hour', txTime)) AS log_ts, sum(amount)::BIGINT AS amount
FROM spend_transactions WHERE amount IS NOT NULL GROUP BY ALL
"""
