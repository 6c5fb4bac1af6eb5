"""Data-quality jobs: rule suites over the statement and the ledger, and reports on them.

Rules come from the ``quality_rules`` table; each rule runs on the table its
``dataset`` names. Each table is read once for all of its rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.functions.rules import Rule, rules_from_rows
from crosscheck.operators import reports
from crosscheck.operators.incremental import IncrementalValidation
from crosscheck.operators.lineage import AuditLog
from crosscheck.operators.profile import null_profile
from crosscheck.operators.validate import validate, validate_all, validate_groups, violating_rows
from crosscheck.plans.common import LEDGER, STATEMENT, ledger, statement
from crosscheck.sources.files import read_csv
from crosscheck.sources.sinks import export
from crosscheck.sources.tables import read_table
from crosscheck.workspace import job_path, run_path

VALIDATION_THRESHOLD = 0.95
# Order in which each table's rows arrived, for quarantine lists.
ARRIVAL_ORDER = {
    STATEMENT: (["received_at", "upload_id", "transaction_id"], "transaction_id"),
    LEDGER: (["entered_at", "upload_id", "gl_transaction_id"], "gl_transaction_id"),
}
VIOLATING_ROWS_CAP = 1000

RULE_COLUMNS = ["dataset", "rule_id", "rule_name", "violations", "passed", "error"]


def load_rules(spark: SparkSession, folder: str) -> list[Rule]:
    """All rules of the rule table, in dataset and position order.

    Rules are configuration (a few rows), read once into the plan.
    """
    table = read_table(spark, folder, "quality_rules")
    rows = table.orderBy("dataset", "position", "rule_id").collect()
    return rules_from_rows(rows)


def datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables rules can name, in report order."""
    return {STATEMENT: statement(spark, folder), LEDGER: ledger(spark, folder)}


def rule_results(spark: SparkSession, folder: str, rule_types: tuple[str, ...] | None = None) -> DataFrame:
    """Results of the rule table's rules (optionally of some types) on both tables."""
    rules = load_rules(spark, folder)
    if rule_types is not None:
        rules = [r for r in rules if r.rule_type in rule_types]
    return validate_all(datasets(spark, folder), rules)


def _of_type(spark: SparkSession, folder: str, rule_type: str) -> DataFrame:
    return rule_results(spark, folder, (rule_type,)).select(*RULE_COLUMNS)


def rule_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every not-null rule."""
    return _of_type(spark, folder, "not_null")


def rule_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows of every uniqueness rule."""
    return _of_type(spark, folder, "unique")


def rule_range(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-bounds counts of every range rule."""
    return _of_type(spark, folder, "range")


def rule_format(spark: SparkSession, folder: str) -> DataFrame:
    """Non-matching texts of every format rule."""
    return _of_type(spark, folder, "format")


def rule_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing every custom SQL rule."""
    return _of_type(spark, folder, "custom")


def rule_custom_template(spark: SparkSession, folder: str) -> DataFrame:
    """Custom rules written against the ``column_name`` placeholder, with the condition they ran."""
    rules = [r for r in load_rules(spark, folder) if r.rule_type == "custom" and r.condition and r.resolved_condition != r.condition]
    results = validate_all(datasets(spark, folder), rules)
    resolved = spark.createDataFrame(
        [(r.rule_id, r.resolved_condition) for r in rules],
        T.StructType([T.StructField("rule_id", T.LongType()), T.StructField("resolved_condition", T.StringType())]),
    )
    return results.join(F.broadcast(resolved), "rule_id").select(*RULE_COLUMNS, "resolved_condition")


def validate_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The statement's whole rule list in one pass, one row per rule."""
    rules = [r for r in load_rules(spark, folder) if r.dataset == STATEMENT]
    out = validate(statement(spark, folder), rules, dataset=STATEMENT)
    return out.select("rule_id", "position", "rule_name", "rule_type", "column", "passed", "violations", "error", "total_rows")


def validate_rule_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that cannot be evaluated, as failed rows with their error."""
    return rule_results(spark, folder).where(F.col("error").isNotNull()).select(
        "dataset", "rule_id", "rule_name", "rule_type", "passed", "violations", "error"
    )


def validate_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset's rules on its own table, labelled by dataset."""
    return rule_results(spark, folder).select(
        "dataset", "rule_id", "position", "rule_name", "rule_type", "column", "passed", "violations", "error", "total_rows"
    )


DETAIL_COLUMNS = ["dataset", "rule_id", "rule_name", "rule_type", "column", "passed", "violations", "violation_percentage", "error"]


def validation_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule with its violations as a share of its table's rows."""
    return reports.detail(rule_results(spark, folder)).select(*DETAIL_COLUMNS)


def dataset_scores(spark: SparkSession, folder: str, results: DataFrame | None = None) -> DataFrame:
    """Score rows of every dataset, also those without rules, from rule results (computed if not given)."""
    tables = datasets(spark, folder)
    results = rule_results(spark, folder) if results is None else results
    # Datasets without rules still get a row; their sizes come from one count each.
    counted = {r["dataset"] for r in results.select("dataset").distinct().collect()}
    extra = [(name, pos, df) for pos, (name, df) in enumerate(tables.items()) if name not in counted]
    known = results.select("dataset", "total_rows", "dataset_pos").dropDuplicates(["dataset"])
    parts = [known]
    for name, pos, df in extra:
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(
            F.lit(name).alias("dataset"), "total_rows", F.lit(pos).alias("dataset_pos")
        ))
    all_sets = parts[0]
    for p in parts[1:]:
        all_sets = all_sets.unionByName(p)
    return reports.scorecard(results, all_sets)


SCORE_COLUMNS = ["dataset", "total_rows", "rules_applied", "rules_passed", "rules_failed", "total_violations", "validation_score"]


def validation_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: rules applied, passed, failed, violations and score."""
    return dataset_scores(spark, folder).orderBy("dataset_pos").select(*SCORE_COLUMNS)


def validation_score_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's score and colour band."""
    return dataset_scores(spark, folder).select("dataset", "validation_score", reports.band().alias("band"))


def validation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rules passed and failed and violations per dataset, plus the grand total."""
    return reports.totals(rule_results(spark, folder))


def validation_failed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that failed, with violations and shares."""
    return reports.failed_rules(rule_results(spark, folder)).select(
        "dataset", "rule_id", "rule_name", "violations", "violation_percentage", "error"
    )


def validation_top_failing(spark: SparkSession, folder: str) -> DataFrame:
    """The ten failed rules with the most violations."""
    top = reports.top_failing(rule_results(spark, folder), 10)
    return top.select(F.col("rank").cast("int"), "dataset", "rule_name", "violations", "violation_percentage")


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each dataset's share of passing rules reaches the threshold."""
    scores = dataset_scores(spark, folder)
    share = F.when(F.col("rules_applied") == 0, F.lit(0.0)).otherwise(F.col("rules_passed") / F.col("rules_applied"))
    gated = reports.threshold_gate(scores.withColumn("pass_share", share.cast("double")), "pass_share", VALIDATION_THRESHOLD)
    return gated.select("dataset", "pass_share", "threshold", "gate_passed")


def violating_rows_by_dataset(spark: SparkSession, folder: str, cap: int = VIOLATING_ROWS_CAP) -> DataFrame:
    """The first ``cap`` rows breaking each rule, per dataset, in arrival order."""
    rules = load_rules(spark, folder)
    parts = []
    for name, df in datasets(spark, folder).items():
        order, row_id = ARRIVAL_ORDER[name]
        own = [r for r in rules if r.dataset == name]
        rows = violating_rows(df, own, order, row_id, cap, extra=("reference_number",))
        parts.append(rows.select(F.lit(name).alias("dataset"), "rule_name", "row_rank", "row_id", "reference_number", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_violating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list written to a table and read back."""
    path = run_path(spark, "quarantine_violations")
    export(violating_rows_by_dataset(spark, folder), path, "parquet")
    return spark.read.parquet(path).select("dataset", "rule_name", "row_rank", "row_id", "reference_number", "value")


def validate_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rules per arrival day, with running totals kept between runs.

    Each run takes in the days after the last one taken in, so run it when a day
    is complete. The state lies below the shared folder, apart for every landing
    folder, and only the new days' rows are read.
    """
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    rules = [r for r in load_rules(spark, folder) if r.dataset == STATEMENT]
    state = IncrementalValidation(spark, rules, job_path(spark, "incremental", STATEMENT, digest), F.to_date("received_at"))
    rows = statement(spark, folder)
    last = state.taken().agg(F.max("last_day")).first()[0]
    if last is not None:
        rows = rows.where(F.col("received_at") >= F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    newest = rows.agg(F.max(F.to_date("received_at"))).first()[0]
    if newest is not None:
        state.take_in(rows, f"up to {newest}")
    return state.results().withColumnRenamed("day", "arrival_date").select(
        "arrival_date", "rule_id", "rule_name", "day_rows", "day_violations", "total_rows", "total_violations", "passed", "error"
    )


def validate_per_upload(spark: SparkSession, folder: str) -> DataFrame:
    """The statement rules applied to the rows of every upload separately."""
    rules = [r for r in load_rules(spark, folder) if r.dataset == STATEMENT]
    return validate_groups(statement(spark, folder), rules, "upload_id")


def run_stamp(now: dt.datetime | None = None) -> tuple[str, str]:
    """Run time as a timestamp text and as a file-name suffix."""
    now = (now or dt.datetime.now()).replace(microsecond=0)
    return now.isoformat(sep=" "), now.strftime("%Y%m%d_%H%M%S")


def _stamped_export(df: DataFrame, spark: SparkSession, name: str, now: dt.datetime | None) -> DataFrame:
    stamp, suffix = run_stamp(now)
    stamped = df.withColumn("timestamp", F.lit(stamp).cast("timestamp_ntz"))
    path = os.path.join(run_path(spark, "exports"), f"{name}_{suffix}.csv")
    export(stamped, path, "csv", single_file=True)
    return read_csv(spark, path, schema=stamped.schema, multi_line=True)


def export_validation_summary(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Dataset scores stamped with the run time, written as CSV and read back."""
    return _stamped_export(validation_score(spark, folder), spark, "validation_summary", now)


def export_validation_detail(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Rule details stamped with the run time, written as CSV and read back."""
    return _stamped_export(validation_detail(spark, folder), spark, "validation_detail", now)


def validate_and_score_datasets(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Validate both tables, score and band them, export the reports and audit the run."""
    results = rule_results(spark, folder).cache()
    try:
        scores = dataset_scores(spark, folder, results).cache()
        stamp_now = now or dt.datetime.now()
        _stamped_export(reports.detail(results).select(*DETAIL_COLUMNS), spark, "validation_detail", stamp_now)
        _stamped_export(scores.orderBy("dataset_pos").select(*SCORE_COLUMNS), spark, "validation_summary", stamp_now)
        log = AuditLog(spark, job_path(spark, "audit"))
        for name in datasets(spark, folder):
            log.validation(name, scores.where(F.col("dataset") == name), parent_ids=[])
        log.flush()
        profile = null_profile(datasets(spark, folder))
        export(profile, run_path(spark, "exports", "null_profile"), "parquet")
        out = scores.orderBy("dataset_pos").select(*SCORE_COLUMNS, reports.band().alias("band"))
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        results.unpersist()

