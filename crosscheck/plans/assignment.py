"""Counterparts that can be booked: each unmatched row gets at most one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.operators.assignment import assign
from crosscheck.plans.proposals import LATEST_POSTING_DAYS
from crosscheck.plans.reconciliation import reconcile_missing_left, reconcile_missing_right


def assign_by_amount_and_date(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pair statement lines with postings of the same size up to a cent, at most three days later.

    The closest amounts go first, then the fewest days, then the rows' values in
    column order with NULL last. Every row is used once at most; equal rows are
    separate rows.
    """
    left = statement.select(
        F.struct(
            F.col("transaction_date").alias("bank_transaction_date"),
            F.col("transaction_id").alias("bank_transaction_id"),
            F.col("reference_number").alias("bank_reference_number"),
            F.col("amount").alias("bank_amount"),
        ).alias("left")
    )
    right = ledger.select(
        F.struct(
            F.col("posting_date").alias("gl_posting_date"),
            F.col("gl_transaction_id").alias("gl_gl_transaction_id"),
            F.col("reference_number").alias("gl_reference_number"),
            (F.col("debit_amount") - F.col("credit_amount")).cast("decimal(19,2)").alias("gl_net_amount"),
        ).alias("right")
    )
    left = left.groupBy("left").agg(F.count("*").alias("left_copies"))
    left = left.withColumns({"day": F.col("left.bank_transaction_date"), "size": F.abs("left.bank_amount").cast("decimal(20,2)")})
    right = right.groupBy("right").agg(F.count("*").alias("right_copies"))
    # A posting is listed under every day and amount it could belong to, so the join is on equal values.
    right = right.withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(LATEST_POSTING_DAYS))))
    right = right.withColumn("cent", F.explode(F.expr("array(-0.01BD, 0.00BD, 0.01BD)")))
    right = right.withColumn("day", F.date_sub("right.gl_posting_date", F.col("days")))
    right = right.withColumn("size", (F.abs("right.gl_net_amount") + F.col("cent")).cast("decimal(20,2)"))
    pairs = left.join(right, ["day", "size"])
    values = [F.col(f"{side}.{name}") for side in ("left", "right") for name in pairs.schema[side].dataType.names]
    in_order = [part for i, v in enumerate(values) for part in (v.isNull().alias(f"null{i}"), v.alias(f"value{i}"))]
    taken = assign(pairs.withColumn("rank", F.struct(F.abs("cent").alias("difference"), "days", *in_order)))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("left.*", "right.*")


def assign_counterparts(spark: SparkSession, folder: str) -> DataFrame:
    """At most one counterpart for each statement line and posting that the reference number left unmatched."""
    return assign_by_amount_and_date(reconcile_missing_right(spark, folder), reconcile_missing_left(spark, folder))
