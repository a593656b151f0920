"""Batch click queries over a data folder holding ``click_log``.

A click record is valid when its payload is a JSON object with a string
``page`` and a string ``timestamp`` of the exact form
``dd-MM-yyyy HH:mm:ss:SSS`` (24-hour clock, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citystream.operators.logs import decode_clicks, last_n_per_partition, page_totals, valid_clicks
from citystream.plans.tables import read_table

# Every click record decoded, in SQL.
DECODED_CLICKS_SQL = r"""
WITH docs AS (
  SELECT partition, "offset", value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM click_log
), fields AS (
  SELECT partition, "offset", value,
         CASE WHEN json_type(doc, '$.page') = 'VARCHAR' THEN json_extract_string(doc, '$.page') END AS page,
         CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.timestamp') END AS ts_text
  FROM docs
), typed AS (
  SELECT partition, "offset", value, page,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
              THEN timezone('UTC', try_strptime(ts_text, '%d-%m-%Y %H:%M:%S:%g')) END AS event_time
  FROM fields
), flagged AS (
  SELECT *, coalesce(page IS NOT NULL AND event_time IS NOT NULL, false) AS valid FROM typed
)
SELECT partition, "offset", valid,
       CASE WHEN valid THEN event_time END AS event_time,
       CASE WHEN valid THEN page END AS page,
       value AS raw
FROM flagged
"""


def clicks_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def click_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click record: position, validity, decoded time and page, raw payload."""
    return decode_clicks(clicks_log(spark, data_dir))


CLICK_LOG_DECODE_SQL = DECODED_CLICKS_SQL


def click_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks per page with the first and last click time."""
    return page_totals(valid_clicks(clicks_log(spark, data_dir), keep=()))


CLICK_PAGE_TOTALS_SQL = f"""
WITH d AS ({DECODED_CLICKS_SQL})
SELECT page, count(*)::BIGINT AS clicks, min(event_time) AS first_click, max(event_time) AS last_click
FROM d WHERE valid GROUP BY page
"""


def last_records_per_partition(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` newest records of every partition of the click log, newest first."""
    return last_n_per_partition(clicks_log(spark, data_dir), n)


LAST_RECORDS_PER_PARTITION_SQL = """
SELECT partition, "offset", rank::INTEGER AS rank, value FROM (
  SELECT partition, "offset", value,
         row_number() OVER (PARTITION BY partition ORDER BY "offset" DESC) AS rank
  FROM click_log
) WHERE rank <= 5
"""


CLICK_WINDOW_COUNTS_SQL = f"""
WITH d AS ({DECODED_CLICKS_SQL}),
w AS (SELECT epoch_us(event_time) // 15000000 AS k, page FROM d WHERE valid)
SELECT timezone('UTC', make_timestamp(k * 15000000)) AS windowStart,
       timezone('UTC', make_timestamp((k + 1) * 15000000)) AS windowEnd,
       page, count(*)::BIGINT AS "count"
FROM w GROUP BY k, page
"""


def click_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks whose page differs from the previous valid click of the same log partition.

    Consecutive clicks on one page collapse to their first click, leaving the
    navigation path of each log partition in offset order. The previous click
    is found per part of a log partition, split at quantiles of the offset,
    so a log partition holding most of the log still spreads over many tasks.
    """
    from pyspark.sql import functions as F

    from citystream.operators.relational import order_limits, previous_in_order

    log = clicks_log(spark, data_dir)
    clicks = valid_clicks(log, keep=("partition", "offset"))
    prev = previous_in_order(clicks, "partition", ["offset"], "page", order_limits(log, "offset"), "previous_page")
    changed = F.col("previous_page").isNull() | (F.col("previous_page") != F.col("page"))
    return prev.where(changed).select("partition", "offset", "event_time", "page", "previous_page")


CLICK_PAGE_TRANSITIONS_SQL = f"""
WITH d AS ({DECODED_CLICKS_SQL}),
l AS (
  SELECT partition, "offset", event_time, page,
         lag(page) OVER (PARTITION BY partition ORDER BY "offset") AS previous_page
  FROM d WHERE valid
)
SELECT * FROM l WHERE previous_page IS NULL OR previous_page <> page
"""


CLICK_COUNTS_PROCESSING_TIME_SQL = f"""
WITH d AS ({DECODED_CLICKS_SQL}),
a AS (
  SELECT epoch_us(c.log_time) // 15000000 AS k, d.page
  FROM d JOIN click_log c ON c.partition = d.partition AND c."offset" = d."offset"
  WHERE d.valid
)
SELECT timezone('UTC', make_timestamp(k * 15000000)) AS windowStart,
       timezone('UTC', make_timestamp((k + 1) * 15000000)) AS windowEnd,
       page, count(*)::BIGINT AS "count"
FROM a GROUP BY k, page
"""

LATE_CLICK_ACCOUNTING_SQL = f"""
WITH d AS ({DECODED_CLICKS_SQL}),
v AS (
  SELECT d.partition, d."offset", c.log_time, d.event_time, d.page
  FROM d JOIN click_log c ON c.partition = d.partition AND c."offset" = d."offset"
  WHERE d.valid
),
s AS (
  SELECT *, epoch_us(event_time) // 15000000 AS k,
         max(epoch_us(event_time)) OVER (ORDER BY log_time, partition, "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM v
),
j AS (SELECT k, page, coalesce((k + 1) * 15000000 <= seen - 200000, false) AS late FROM s)
SELECT timezone('UTC', make_timestamp(k * 15000000)) AS windowStart,
       timezone('UTC', make_timestamp((k + 1) * 15000000)) AS windowEnd,
       page, count(*)::BIGINT AS arrived,
       count(*) FILTER (WHERE NOT late)::BIGINT AS counted,
       count(*) FILTER (WHERE late)::BIGINT AS dropped
FROM j GROUP BY k, page
"""
