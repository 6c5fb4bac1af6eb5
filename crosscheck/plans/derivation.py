"""Jobs that derive test ledgers and defective statements from the statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.operators import derive
from crosscheck.plans.common import ledger, statement
from crosscheck.sources.sinks import export
from crosscheck.workspace import run_path

MATCH_SHARE = 0.85


def ledger_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines posted in ledger form."""
    return derive.post_to_ledger(statement(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 85% of statement rows, chosen by transaction id."""
    return derive.sample_rows(statement(spark, folder), "transaction_id", MATCH_SHARE)


def perturb_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger postings with repeatable small amount and date changes."""
    return derive.perturb_values(ledger(spark, folder).select(*derive.LEDGER_COLUMNS))


def inject_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger plus manual entries that match no statement line."""
    return derive.inject_unmatched(ledger(spark, folder), statement(spark, folder))


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The statement with some ids and amounts set to NULL."""
    return derive.inject_nulls(statement(spark, folder))


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The statement with some rows given the first transaction id."""
    return derive.inject_duplicates(statement(spark, folder))


def statement_defects(df: DataFrame) -> DataFrame:
    """NULL some ids and amounts, then give some rows the first id.

    Both choices hash the original transaction id.
    """
    cols = df.columns
    with_key = df.withColumn("_original_id", F.col("transaction_id"))
    nulled = derive.inject_nulls(with_key, key="_original_id")
    duped = derive.inject_duplicates(nulled, key="transaction_id", hash_key=F.col("_original_id"))
    return duped.select(*cols)


def inject_statement_defects(spark: SparkSession, folder: str) -> DataFrame:
    """A defective copy of the statement, written as a table and read back."""
    path = run_path(spark, "defective_statement")
    export(statement_defects(statement(spark, folder)), path, "parquet")
    return spark.read.parquet(path)


def test_ledger(bank: DataFrame) -> DataFrame:
    """Sample, post and perturb statement lines, then append unmatched manual entries."""
    posted = derive.perturb_values(derive.post_to_ledger(derive.sample_rows(bank, "transaction_id", MATCH_SHARE)))
    return posted.unionByName(derive.manual_entries(bank))


def derive_test_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A test ledger derived from the statement, written as a table and read back."""
    path = run_path(spark, "test_ledger")
    export(test_ledger(statement(spark, folder)), path, "parquet")
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.


def _u(key: str, salt: str) -> str:
    """``unit_hash`` in SQL: first eight hex digits of md5('42:salt:key') over 2^32."""
    return f"(('0x' || substr(md5('42:{salt}:' || coalesce(CAST({key} AS VARCHAR), '')), 1, 8))::UBIGINT / 4294967296.0)"


_STATEMENT_COLUMNS = (
    "transaction_id, transaction_date, description, amount, balance, reference_number, transaction_type, "
    "channel, currency, account_id, upload_id, received_at"
)

_POSTINGS = """
SELECT 'GL' || substr(transaction_id, 4) AS gl_transaction_id, transaction_date AS posting_date,
       CAST(CASE WHEN transaction_type = 'DEBIT' THEN abs(amount) ELSE 0 END AS DECIMAL(18,2)) AS debit_amount,
       CAST(CASE WHEN transaction_type = 'CREDIT' THEN abs(amount) ELSE 0 END AS DECIMAL(18,2)) AS credit_amount,
       description, reference_number, currency,
       'BANK_STMT_' || strftime(transaction_date, '%Y-%m') AS source_document
FROM {source}
"""

LEDGER_POSTINGS_SQL = _POSTINGS.format(source="bank_statement")

SAMPLE_ROWS_SQL = f"SELECT * FROM bank_statement WHERE {_u('transaction_id', 'sample')} < 0.85"


def _perturbed(source: str) -> str:
    k = "gl_transaction_id"
    step = f"CAST((10 + floor({_u(k, 'amount_size')} * 991)) / 100 AS DECIMAL(18,2))"
    bump = f"{_u(k, 'amount')} < 0.10"
    return f"""
SELECT gl_transaction_id,
       CASE WHEN {_u(k, 'date')} < 0.05
            THEN CAST(posting_date + CAST(1 + floor({_u(k, 'days')} * 3) AS INTEGER) AS DATE)
            ELSE posting_date END AS posting_date,
       CAST(CASE WHEN {bump} AND debit_amount > 0 THEN debit_amount + {step} ELSE debit_amount END AS DECIMAL(18,2)) AS debit_amount,
       CAST(CASE WHEN {bump} AND NOT coalesce(debit_amount > 0, FALSE) AND credit_amount > 0
                 THEN credit_amount + {step} ELSE credit_amount END AS DECIMAL(18,2)) AS credit_amount,
       description, reference_number, currency, source_document
FROM {source}
"""


PERTURB_VALUES_SQL = _perturbed("ledger_entries")

_MANUAL = f"""
SELECT 'GLX' || transaction_id AS gl_transaction_id, transaction_date AS posting_date,
       CAST(coalesce(abs(amount), 0) AS DECIMAL(18,2)) AS debit_amount, CAST(0 AS DECIMAL(18,2)) AS credit_amount,
       'Manual entry' AS description, 'MAN' || transaction_id AS reference_number, 'USD' AS currency,
       'MANUAL_ENTRY' AS source_document
FROM bank_statement WHERE transaction_id IS NOT NULL AND {_u('transaction_id', 'extra')} < 0.10
"""

INJECT_UNMATCHED_SQL = (
    "SELECT gl_transaction_id, posting_date, debit_amount, credit_amount, description, reference_number, currency, "
    "source_document FROM ledger_entries UNION ALL " + _MANUAL
)

_NULLED = f"""
SELECT CASE WHEN {_u('transaction_id', 'null_id')} < 0.05 THEN NULL ELSE transaction_id END AS transaction_id,
       transaction_date, description,
       CASE WHEN {_u('transaction_id', 'null_amount')} < 0.03 THEN NULL ELSE amount END AS amount,
       balance, reference_number, transaction_type, channel, currency, account_id, upload_id, received_at,
       transaction_id AS original_id
FROM bank_statement
"""

INJECT_NULLS_SQL = f"SELECT {_STATEMENT_COLUMNS} FROM ({_NULLED})"

INJECT_DUPLICATES_SQL = f"""
SELECT CASE WHEN {_u('transaction_id', 'dup')} < 0.02 THEN (SELECT min(transaction_id) FROM bank_statement)
            ELSE transaction_id END AS transaction_id,
       transaction_date, description, amount, balance, reference_number, transaction_type, channel, currency,
       account_id, upload_id, received_at
FROM bank_statement
"""

INJECT_STATEMENT_DEFECTS_SQL = f"""
WITH n AS ({_NULLED})
SELECT CASE WHEN {_u('original_id', 'dup')} < 0.02 THEN (SELECT min(transaction_id) FROM n)
            ELSE transaction_id END AS transaction_id,
       transaction_date, description, amount, balance, reference_number, transaction_type, channel, currency,
       account_id, upload_id, received_at
FROM n
"""

DERIVE_TEST_LEDGER_SQL = (
    "WITH p AS ("
    + _POSTINGS.format(source=f"(SELECT * FROM bank_statement WHERE {_u('transaction_id', 'sample')} < 0.85)")
    + ") "
    + _perturbed("p")
    + " UNION ALL "
    + _MANUAL
)

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "ledger_postings": (ledger_postings, LEDGER_POSTINGS_SQL),
    "sample_rows": (sample_rows, SAMPLE_ROWS_SQL),
    "perturb_values": (perturb_values, PERTURB_VALUES_SQL),
    "inject_unmatched": (inject_unmatched, INJECT_UNMATCHED_SQL),
    "inject_nulls": (inject_nulls, INJECT_NULLS_SQL),
    "inject_duplicates": (inject_duplicates, INJECT_DUPLICATES_SQL),
    "inject_statement_defects": (inject_statement_defects, INJECT_STATEMENT_DEFECTS_SQL),
    "derive_test_ledger": (derive_test_ledger, DERIVE_TEST_LEDGER_SQL),
}
