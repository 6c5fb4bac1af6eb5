"""Counterparts whose reference number was mistyped by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscheck.operators.near_keys import one_edit_apart
from crosscheck.plans.common import KEY
from crosscheck.workspace import materialize


def near_references(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """References without an equal one on the other side, paired if one character apart.

    One row per pair of texts, with the rows that have them on their side.
    ``sole_candidate`` marks pairs whose references are in no other pair, which
    can be corrected without a look at the amounts. NULL is no reference.
    """
    sides = statement.select(F.col(KEY).alias("text"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        ledger.select(F.col(KEY).alias("text"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    counts = sides.where("text IS NOT NULL").groupBy("text").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    left_over = materialize(counts.where("l = 0 OR r = 0"), "unmatched-references")
    left, right = left_over.where("l > 0"), left_over.where("r > 0")
    pairs = one_edit_apart(left, right)
    pairs = pairs.join(left.select(F.col("text").alias("left_text"), "l"), "left_text")
    pairs = pairs.join(right.select(F.col("text").alias("right_text"), "r"), "right_text")
    partners = [F.count("*").over(Window.partitionBy(text)) for text in ("left_text", "right_text")]
    return pairs.select(
        F.col("left_text").alias("bank_reference_number"),
        F.col("right_text").alias("gl_reference_number"),
        F.col("l").alias("statement_rows"),
        F.col("r").alias("ledger_rows"),
        ((partners[0] == 1) & (partners[1] == 1)).alias("sole_candidate"),
    )
