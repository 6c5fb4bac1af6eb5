"""Consistency checks inside one table: ledger account names against their codes,
and statement transaction types against the sign of the amount.

Both are grouped aggregates with map-side partial aggregation; a code or an
upload holding most rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.plans.common import ledger, statement


def account_consistency(df: DataFrame, code: str = "account_code", name: str = "account_name") -> DataFrame:
    """Per account code: its usual name (the most frequent), rows, and rows naming another account.

    Ties between equally frequent names go to the smallest name: the minimum
    of (minus count, name) picks it in one partial aggregate per code.
    """
    pairs = df.groupBy(code, name).agg(F.count(F.lit(1)).alias("_n"))
    per_code = pairs.groupBy(code).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(name).alias("name"))).alias("_best"),
    )
    return per_code.select(
        code,
        F.col("_best.name").alias("usual_name"),
        "rows",
        (F.col("rows") + F.col("_best.neg")).cast("long").alias("other_name_rows"),
    )


def ledger_account_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger account codes with their usual name and the rows that name another account."""
    return account_consistency(ledger(spark, folder))


def sign_mismatches(df: DataFrame, group: str = "upload_id") -> DataFrame:
    """Per ``group``: lines, DEBIT lines with a positive amount and CREDIT lines with a negative one.

    Money out is negative, so a debit should not be positive nor a credit negative;
    types are compared exactly and zero amounts agree with both.
    """
    t, a = F.col("transaction_type"), F.col("amount")
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if((t == "DEBIT") & (a > 0)).cast("long").alias("positive_debits"),
        F.count_if((t == "CREDIT") & (a < 0)).cast("long").alias("negative_credits"),
    )


def statement_sign_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload, statement lines whose type disagrees with the sign of their amount."""
    return sign_mismatches(statement(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.

ACCOUNT_CONSISTENCY_SQL = """
WITH p AS (SELECT account_code, account_name, count(*) AS n FROM ledger_entries GROUP BY 1, 2),
t AS (SELECT account_code, max(n) AS top_n, sum(n) AS rows FROM p GROUP BY 1)
SELECT t.account_code, min(p.account_name) AS usual_name, t.rows::BIGINT AS rows, (t.rows - t.top_n)::BIGINT AS other_name_rows
FROM t JOIN p ON p.account_code = t.account_code AND p.n = t.top_n
GROUP BY t.account_code, t.rows, t.top_n
"""

SIGN_MISMATCHES_SQL = """
SELECT upload_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE transaction_type = 'DEBIT' AND amount > 0)::BIGINT AS positive_debits,
       count(*) FILTER (WHERE transaction_type = 'CREDIT' AND amount < 0)::BIGINT AS negative_credits
FROM bank_statement GROUP BY upload_id
"""

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "ledger_account_consistency": (ledger_account_consistency, ACCOUNT_CONSISTENCY_SQL),
    "statement_sign_mismatches": (statement_sign_mismatches, SIGN_MISMATCHES_SQL),
}
