"""Likely counterparts for rows whose reference number matches nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscheck.plans.reconciliation import reconcile_missing_left, reconcile_missing_right
from crosscheck.workspace import materialize

LATEST_POSTING_DAYS = 3


def match_without_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of unmatched statement and ledger rows that agree in amount and date.

    Amounts agree up to a cent, whatever their sign, and the posting follows
    the transaction within three days. ``sole_candidate`` marks pairs whose
    rows are in no other pair. Every ledger row is listed under each day and
    amount it could belong to, so the join is on equal values.
    """
    # Written once, so that the row numbers stay what they are.
    left = reconcile_missing_right(spark, folder).select(
        F.monotonically_increasing_id().alias("left_row"),
        F.col("transaction_id").alias("bank_transaction_id"),
        F.col("reference_number").alias("bank_reference_number"),
        F.col("amount").alias("bank_amount"),
        F.col("transaction_date").alias("day"),
        F.abs("amount").cast("decimal(20,2)").alias("size"),
    )
    net = F.col("debit_amount") - F.col("credit_amount")
    right = reconcile_missing_left(spark, folder).select(
        F.monotonically_increasing_id().alias("right_row"),
        F.col("gl_transaction_id").alias("gl_gl_transaction_id"),
        F.col("reference_number").alias("gl_reference_number"),
        net.cast("decimal(19,2)").alias("gl_net_amount"),
        "posting_date",
    )
    left, right = materialize(left, "unmatched-statement"), materialize(right, "unmatched-ledger")
    right = right.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(LATEST_POSTING_DAYS))))
    right = right.withColumn("cent", F.explode(F.expr("array(-0.01BD, 0.00BD, 0.01BD)")))
    right = right.withColumn("day", F.date_sub("posting_date", F.col("days_later")))
    right = right.withColumn("size", (F.abs("gl_net_amount") + F.col("cent")).cast("decimal(20,2)"))
    partners = [F.count("*").over(Window.partitionBy(row)) for row in ("left_row", "right_row")]
    return left.join(right, ["day", "size"]).select(
        "bank_transaction_id",
        "gl_gl_transaction_id",
        "bank_reference_number",
        "gl_reference_number",
        "bank_amount",
        "gl_net_amount",
        "days_later",
        ((partners[0] == 1) & (partners[1] == 1)).alias("sole_candidate"),
    )


REFERENCE_SQL = {
    "match_without_reference": (
        match_without_reference,
        """
        WITH l AS (SELECT row_number() OVER () AS i, * FROM bank_statement s
                   WHERE NOT EXISTS (SELECT 1 FROM ledger_entries g WHERE g.reference_number = s.reference_number)),
        r AS (SELECT row_number() OVER () AS j, *, debit_amount - credit_amount AS net FROM ledger_entries g
              WHERE NOT EXISTS (SELECT 1 FROM bank_statement s WHERE g.reference_number = s.reference_number)),
        pairs AS (SELECT i, j, l.transaction_id, r.gl_transaction_id, l.reference_number AS left_ref, r.reference_number AS right_ref,
                         amount, net, posting_date - transaction_date AS days
                  FROM l JOIN r ON abs(abs(amount) - abs(net)) <= 0.01 AND posting_date - transaction_date BETWEEN 0 AND 3)
        SELECT transaction_id AS bank_transaction_id, gl_transaction_id AS gl_gl_transaction_id, left_ref AS bank_reference_number,
               right_ref AS gl_reference_number, amount AS bank_amount, net AS gl_net_amount, days AS days_later,
               count(*) OVER (PARTITION BY i) = 1 AND count(*) OVER (PARTITION BY j) = 1 AS sole_candidate
        FROM pairs
        """,
    )
}
