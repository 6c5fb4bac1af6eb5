"""Delivery checks on the statement: lines delivered again in later files, and lines that arrived late.

Both are grouped aggregates with map-side partial aggregation, so a file or a
line delivered very many times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.plans.common import statement

# Statement columns that describe the transaction itself; the delivering file and
# its arrival time are left out, so a re-delivered line groups with its original.
BUSINESS_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "description",
    "amount",
    "balance",
    "reference_number",
    "transaction_type",
    "channel",
    "currency",
    "account_id",
]
LATE_AFTER_DAYS = 3


def redeliveries(df: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Lines whose business columns arrived in more than one file.

    One row per such line: its business columns, ``deliveries`` (files that
    carried it), ``copies`` (rows), and the first and last file and arrival.
    NULLs group together, as copies of a line share them.
    """
    grouped = df.groupBy(*columns).agg(
        F.count_distinct("upload_id").cast("long").alias("deliveries"),
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.min("upload_id").alias("first_upload_id"),
        F.max("upload_id").alias("last_upload_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return grouped.where(F.col("deliveries") > 1)


def statement_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines delivered again by a later upload."""
    return redeliveries(statement(spark, folder))


def late_arrivals(df: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per upload: lines, lines that arrived more than ``late_after_days`` after their date, and the worst delay."""
    delay = F.datediff(F.to_date("received_at"), F.col("transaction_date"))
    late = delay > late_after_days
    return df.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(late).cast("long").alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def statement_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late statement lines per delivering upload."""
    return late_arrivals(statement(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.

_KEYS = ", ".join(BUSINESS_COLUMNS)

REDELIVERIES_SQL = f"""
SELECT {_KEYS}, count(DISTINCT upload_id)::BIGINT AS deliveries, count(*)::BIGINT AS copies,
       min(upload_id) AS first_upload_id, max(upload_id) AS last_upload_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM bank_statement GROUP BY {_KEYS} HAVING count(DISTINCT upload_id) > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT upload_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE date_diff('day', transaction_date, CAST(received_at AS DATE)) > {LATE_AFTER_DAYS})::BIGINT AS late_lines,
       CAST(max(date_diff('day', transaction_date, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM bank_statement GROUP BY upload_id
"""

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "statement_redeliveries": (statement_redeliveries, REDELIVERIES_SQL),
    "statement_late_arrivals": (statement_late_arrivals, LATE_ARRIVALS_SQL),
}
