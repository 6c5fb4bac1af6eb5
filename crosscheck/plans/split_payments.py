"""Postings that several statement lines pay together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscheck.operators.subset_sums import sets_with_total

LARGEST_SPLIT = 3


def split_payments(statement: DataFrame, postings: DataFrame, largest: int = LARGEST_SPLIT) -> DataFrame:
    """For each posting, every set of up to ``largest`` lines of its account and day that adds up to its total.

    ``postings`` have ``account_id``, ``posting_date``, ``channel`` and ``total``.
    A posting without such a set has no row. The ids and amounts of a set are each
    sorted by themselves, NULL last.
    """
    lines = statement.select("account_id", F.col("transaction_date").alias("posting_date"), "transaction_id", "amount")
    group = ["account_id", "posting_date"]
    sets = sets_with_total(lines, postings, group, largest)
    ids = F.sort_array(F.filter("lines.transaction_id", lambda x: x.isNotNull()))
    unnamed = F.filter("lines.transaction_id", lambda x: x.isNull())
    return postings.withColumn("total", F.col("total").cast("decimal(38,2)")).join(sets, [*group, "total"]).select(
        *group,
        "channel",
        "total",
        F.size("lines").alias("line_count"),
        F.concat(ids, unnamed).alias("transaction_ids"),
        F.sort_array("lines.amount").alias("amounts"),
    )
