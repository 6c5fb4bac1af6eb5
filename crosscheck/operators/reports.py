"""Reports over rule results and reconciliation counts.

Rule results are small tables (one row per rule), so these are cheap
DataFrame steps over them; none of them reads the data again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscheck.operators.topk import top_k

GREEN_AT = 90.0
ORANGE_AT = 70.0


def detail(results: DataFrame) -> DataFrame:
    """Rule results with ``violation_percentage = violations / total_rows * 100`` (0 if empty)."""
    pct = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(F.col("violations") / F.col("total_rows") * 100.0)
    return results.withColumn("violation_percentage", pct.cast("double"))


def scorecard(results: DataFrame, datasets: DataFrame | None = None) -> DataFrame:
    """Per dataset: rows, rules applied, passed and failed, violations and score.

    ``validation_score = rules_passed / rules_applied * 100``, 0.0 with no rules.
    ``datasets`` (``dataset, total_rows, dataset_pos``) adds datasets that have no rules.
    """
    per = results.groupBy("dataset").agg(
        F.first("total_rows").cast("long").alias("_rows"),
        F.count(F.lit(1)).cast("long").alias("rules_applied"),
        F.count_if(F.col("passed")).cast("long").alias("rules_passed"),
        F.count_if(~F.col("passed")).cast("long").alias("rules_failed"),
        F.sum("violations").cast("long").alias("total_violations"),
        F.min("dataset_pos").alias("_pos"),
    )
    if datasets is not None:
        per = datasets.join(per, "dataset", "left").select(
            "dataset",
            F.coalesce(F.col("total_rows"), F.col("_rows")).cast("long").alias("_rows"),
            F.coalesce("rules_applied", F.lit(0)).cast("long").alias("rules_applied"),
            F.coalesce("rules_passed", F.lit(0)).cast("long").alias("rules_passed"),
            F.coalesce("rules_failed", F.lit(0)).cast("long").alias("rules_failed"),
            F.coalesce("total_violations", F.lit(0)).cast("long").alias("total_violations"),
            F.coalesce(F.col("dataset_pos"), F.col("_pos")).alias("_pos"),
        )
    score = F.when(F.col("rules_applied") == 0, F.lit(0.0)).otherwise(
        F.col("rules_passed") / F.col("rules_applied") * 100.0
    )
    return per.select(
        "dataset",
        F.col("_rows").alias("total_rows"),
        "rules_applied",
        "rules_passed",
        "rules_failed",
        "total_violations",
        score.cast("double").alias("validation_score"),
        F.col("_pos").alias("dataset_pos"),
    )


def band(score_col: str = "validation_score"):
    """Green at 90 or more, orange at 70 or more, otherwise red."""
    s = F.col(score_col)
    return F.when(s >= GREEN_AT, F.lit("green")).when(s >= ORANGE_AT, F.lit("orange")).otherwise(F.lit("red"))


def totals(results: DataFrame) -> DataFrame:
    """Rules passed, failed and violations per dataset, plus a grand-total row (dataset NULL)."""
    sums = (
        F.count_if(F.col("passed")).cast("long").alias("rules_passed"),
        F.count_if(~F.col("passed")).cast("long").alias("rules_failed"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("total_violations"),
    )
    # A rollup would have no total row without results.
    total = results.agg(*sums).select(F.lit(None).cast("string").alias("dataset"), "*")
    return results.groupBy("dataset").agg(*sums).unionByName(total)


def failed_rules(results: DataFrame) -> DataFrame:
    """Rule results that did not pass, including rules in error."""
    return detail(results).where(~F.col("passed"))


def top_failing(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` failed rules with most violations; ties keep definition order."""
    order = [F.col("violations").desc(), F.col("dataset_pos").asc(), F.col("position").asc(), F.col("rule_id").asc()]
    return top_k(failed_rules(results), order, k)


def threshold_gate(df: DataFrame, value: str, threshold: float) -> DataFrame:
    """Add ``threshold`` and ``gate_passed = value >= threshold``."""
    return df.withColumn("threshold", F.lit(float(threshold))).withColumn(
        "gate_passed", F.coalesce(F.col(value) >= F.col("threshold"), F.lit(False))
    )


def distribution(counts: DataFrame) -> DataFrame:
    """Count and share of matched, each missing class and total missing."""
    total = F.col("matched_records") + F.col("missing_in_source1") + F.col("missing_in_source2")
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("matched").alias("outcome"), F.col("matched_records").alias("record_count"), total.alias("_t")),
                F.struct(F.lit("missing_in_source1").alias("outcome"), F.col("missing_in_source1").alias("record_count"), total.alias("_t")),
                F.struct(F.lit("missing_in_source2").alias("outcome"), F.col("missing_in_source2").alias("record_count"), total.alias("_t")),
                F.struct(
                    F.lit("total_missing").alias("outcome"),
                    (F.col("missing_in_source1") + F.col("missing_in_source2")).alias("record_count"),
                    total.alias("_t"),
                ),
            )
        )
    )
    share = F.when(F.col("_t") == 0, F.lit(0.0)).otherwise(F.col("record_count") / F.col("_t"))
    return rows.select("outcome", F.col("record_count").cast("long"), share.cast("double").alias("share"))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)
