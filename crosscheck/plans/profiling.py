"""Profiling jobs over the statement and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.operators import profile
from crosscheck.plans.common import LEDGER, STATEMENT, ledger, statement



def statement_order():
    """The statement's fixed display order: arrival, then file, then id (NULL last)."""
    return [F.col(c).asc_nulls_last() for c in ("received_at", "upload_id", "transaction_id")]


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {STATEMENT: statement(spark, folder), LEDGER: ledger(spark, folder)}


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and every column's name and type, per table."""
    return profile.schema_profile(_tables(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and share per column, one read of each table."""
    return profile.null_profile(_tables(spark, folder))


def profile_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Type, NULL count and share per column, with the table's shape."""
    return profile.null_profile(_tables(spark, folder), with_schema=True)


def profile_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement column's values in the first three rows of the display order."""
    return profile.sample_values(statement(spark, folder), statement_order(), 3)


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every statement column."""
    return profile.distinct_estimates(statement(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 statement rows of the display order."""
    return profile.preview(statement(spark, folder), statement_order(), 100)


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.


def _null_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count,"
        f" CASE WHEN count(*) = 0 THEN 0.0 ELSE round(count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*), 1) END::DOUBLE"
        f" AS null_percentage FROM {table}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


_BANK_COLUMNS = [
    "transaction_id", "transaction_date", "description", "amount", "balance", "reference_number",
    "transaction_type", "channel", "currency", "account_id", "upload_id", "received_at",
]
_LEDGER_COLUMNS = [
    "gl_transaction_id", "posting_date", "account_code", "account_name", "debit_amount", "credit_amount",
    "description", "reference_number", "currency", "source_document", "upload_id", "entered_at",
]

NULLS_SQL = _null_sql("bank_statement", _BANK_COLUMNS) + " UNION ALL " + _null_sql("ledger_entries", _LEDGER_COLUMNS)

PREVIEW_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY received_at NULLS LAST, upload_id NULLS LAST, transaction_id NULLS LAST) AS INTEGER)
       AS row_rank
FROM bank_statement
ORDER BY received_at NULLS LAST, upload_id NULLS LAST, transaction_id NULLS LAST
LIMIT 100
"""


def _as_text(c: str) -> str:
    if c in ("transaction_date",):
        return f"strftime({c}, '%Y-%m-%d')"
    if c in ("received_at",):
        return f"rtrim(rtrim(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
    return f"CAST({c} AS VARCHAR)"


SAMPLES_SQL = (
    "WITH h AS (SELECT *, CAST(row_number() OVER (ORDER BY received_at NULLS LAST, upload_id NULLS LAST, "
    "transaction_id NULLS LAST) AS INTEGER) AS sample_rank FROM bank_statement "
    "ORDER BY received_at NULLS LAST, upload_id NULLS LAST, transaction_id NULLS LAST LIMIT 3) "
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, sample_rank, {_as_text(c)} AS value FROM h" for c in _BANK_COLUMNS)
)

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "profile_nulls": (profile_nulls, NULLS_SQL),
    "preview": (preview, PREVIEW_SQL),
    "profile_samples": (profile_samples, SAMPLES_SQL),
}
