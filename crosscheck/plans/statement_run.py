"""The end-to-end statement-to-ledger run.

Load both tables with declared schemas, validate each with its rules, derive
``net_amount`` on the ledger, reconcile on ``reference_number``, write the
classified rows and record every step in the audit table.

Each input is scanned once by its validation, which also yields the row
counts the audit events and the summary need. The reconciliation joins once:
its classified rows are written partitioned by ``status`` and the summary
counts are observed during that write, so the join runs once and nothing is
read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crosscheck.operators import lineage
from crosscheck.operators.derive import net_amount
from crosscheck.operators.reconcile import DISCREPANT, MATCHED, MISSING_LEFT, MISSING_RIGHT, detect_hot_keys, reconcile
from crosscheck.operators.validate import validate
from crosscheck.plans.common import KEY, LEDGER, LEFT_PREFIX, RIGHT_PREFIX, STATEMENT, ledger, statement, suite_specs
from crosscheck.plans.reconciliation import HOT_KEY_ROWS
from crosscheck.plans.validation import load_rules
from crosscheck.sources.sinks import export
from crosscheck.sources.tables import table_path
from crosscheck.workspace import in_parallel, run_path

SUMMARY_COLUMNS = [
    "total_records_source1",
    "total_records_source2",
    "matched_records",
    "missing_in_source1",
    "missing_in_source2",
    "discrepancies",
    "match_rate",
]


def _tally(results: DataFrame) -> tuple[int, int, int, int]:
    """Rows, rules applied, passed and failed from a small rule-result table."""
    row = results.agg(
        F.max("total_rows").alias("rows"),
        F.count(F.lit(1)).alias("applied"),
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
    ).collect()[0]
    return int(row["rows"] or 0), int(row["applied"]), int(row["passed"]), int(row["failed"])


def run_statement_to_ledger(
    spark: SparkSession,
    folder: str,
    out_folder: str,
    suite: str = "cli",
    run_id: str | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Run the whole job; results go under ``out_folder``. Returns the one summary row."""
    log = lineage.AuditLog(spark, f"{out_folder}/audit", run_id=run_id, clock=clock)
    rules = load_rules(spark, folder)
    bank, gl = statement(spark, folder), ledger(spark, folder)

    def tally(name: str, df: DataFrame):
        return _tally(validate(df, [r for r in rules if r.dataset == name], dataset=name))

    counted = in_parallel([lambda: tally(STATEMENT, bank), lambda: tally(LEDGER, gl)])
    tallies = {STATEMENT: counted[0], LEDGER: counted[1]}

    source_ids = {}
    for name, df in ((STATEMENT, bank), (LEDGER, gl)):
        source_ids[name], _ = log.source(df, table_path(folder, name), "parquet", row_count=tallies[name][0])
    for name in (STATEMENT, LEDGER):
        rows, applied, passed, failed = tallies[name]
        score = spark.range(1).select(
            F.lit(rows).cast("long").alias("total_rows"),
            F.lit(applied).alias("rules_applied"),
            F.lit(passed).alias("rules_passed"),
            F.lit(failed).alias("rules_failed"),
        )
        log.validation(name, score, [source_ids[name]])

    gl_net = net_amount(gl)
    transform_id, _ = log.transformation(
        source_ids[LEDGER],
        "net_amount",
        {"column": "net_amount", "expression": "debit_amount - credit_amount"},
        gl_net,
        output_rows=tallies[LEDGER][0],
    )

    split_left, split_right = detect_hot_keys(bank, gl_net, KEY, HOT_KEY_ROWS)
    rec = reconcile(
        bank,
        gl_net,
        [KEY],
        suite_specs(spark, folder, suite),
        LEFT_PREFIX,
        RIGHT_PREFIX,
        hot_keys=split_left,
        hot_right_keys=split_right,
    )
    rows_path = f"{out_folder}/reconciliation"
    # The counts are observed while the classified rows are written: one join,
    # one pass, no second read.
    observation = Observation("reconciliation_counts")
    status = F.col("status")
    observed = rec.classified.observe(
        observation,
        F.count_if(status.isin(MATCHED, DISCREPANT)).cast("long").alias("matched_records"),
        F.count_if(status == MISSING_LEFT).cast("long").alias("missing_in_source1"),
        F.count_if(status == MISSING_RIGHT).cast("long").alias("missing_in_source2"),
        F.count_if(status == DISCREPANT).cast("long").alias("discrepancies"),
    )
    export(observed, rows_path, "parquet", partition_by=["status"])
    counts = observation.get
    t1, t2 = tallies[STATEMENT][0], tallies[LEDGER][0]
    denominator = t1 + counts["missing_in_source1"]
    summary = spark.range(1).select(
        F.lit(t1).cast("long").alias("total_records_source1"),
        F.lit(t2).cast("long").alias("total_records_source2"),
        *[F.lit(counts[c]).cast("long").alias(c) for c in ("matched_records", "missing_in_source1", "missing_in_source2", "discrepancies")],
        F.lit(0.0 if denominator == 0 else counts["matched_records"] / denominator).cast("double").alias("match_rate"),
    )
    _, ev = log.reconciliation([source_ids[STATEMENT], transform_id], summary)
    log.flush()
    return ev.select(
        *[F.col(f"reconciliation.{c}").alias(c) for c in SUMMARY_COLUMNS],
        F.lit(tallies[STATEMENT][2]).cast("long").alias("bank_rules_passed"),
        F.lit(tallies[STATEMENT][3]).cast("long").alias("bank_rules_failed"),
        F.lit(tallies[LEDGER][2]).cast("long").alias("gl_rules_passed"),
        F.lit(tallies[LEDGER][3]).cast("long").alias("gl_rules_failed"),
    )


def reconcile_statement_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end run over a folder of landing tables, writing under the shared folder."""
    return run_statement_to_ledger(spark, folder, run_path(spark, "statement_to_ledger"))
