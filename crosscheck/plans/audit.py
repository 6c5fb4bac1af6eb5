"""Audit-lineage jobs: recording the steps of a run and querying the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.operators import lineage
from crosscheck.operators.derive import net_amount
from crosscheck.plans.common import DEFAULT_SUITE, LEDGER, STATEMENT, ledger, statement
from crosscheck.plans.reconciliation import statement_to_ledger
from crosscheck.plans.validation import dataset_scores, rule_results
from crosscheck.sources.sinks import export
from crosscheck.sources.files import load
from crosscheck.sources.tables import AUDIT_EVENTS, read_table, table_path
from crosscheck.workspace import job_path, run_path


def audit_path(spark: SparkSession) -> str:
    """The audit table jobs append their events to."""
    return job_path(spark, "audit")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The appended lineage log of past runs."""
    return read_table(spark, folder, "audit_events")


def _source_events(log: lineage.AuditLog, spark: SparkSession, folder: str) -> dict[str, tuple[str, DataFrame]]:
    out = {}
    for name, df in ((STATEMENT, statement(spark, folder)), (LEDGER, ledger(spark, folder))):
        out[name] = log.source(df, table_path(folder, name), "parquet")
    return out


def _source_rows(name: str, ev: DataFrame) -> DataFrame:
    return ev.select(
        F.lit(name).alias("dataset"),
        "event_id",
        "event_type",
        "event_time",
        F.col("source.source_type").alias("source_type"),
        F.col("source.column_count").alias("column_count"),
        F.col("source.row_count").alias("row_count"),
        F.size("parent_event_ids").cast("int").alias("parent_count"),
    )


def lineage_source(spark: SparkSession, folder: str) -> DataFrame:
    """One SOURCE event per table read, appended to the audit table."""
    log = lineage.AuditLog(spark, audit_path(spark))
    sources = _source_events(log, spark, folder)
    log.flush()
    rows = [_source_rows(name, ev) for name, (_, ev) in sources.items()]
    return rows[0].unionByName(rows[1])


def _net_amount_step(log: lineage.AuditLog, spark: SparkSession, folder: str, ledger_source: str):
    derived = net_amount(ledger(spark, folder))
    return log.transformation(ledger_source, "net_amount", {"column": "net_amount", "expression": "debit_amount - credit_amount"}, derived)


def lineage_transformation(spark: SparkSession, folder: str) -> DataFrame:
    """The net_amount step on the ledger, with its source event as parent."""
    log = lineage.AuditLog(spark, audit_path(spark))
    ledger_id, _ = log.source(ledger(spark, folder), table_path(folder, LEDGER), "parquet")
    _, ev = _net_amount_step(log, spark, folder, ledger_id)
    log.flush()
    return ev.select(
        "event_id",
        "event_type",
        "event_time",
        F.col("transformation.transformation_type").alias("transformation_type"),
        F.col("transformation.details").alias("details"),
        F.col("transformation.output_row_count").alias("output_row_count"),
        F.size("parent_event_ids").cast("int").alias("parent_count"),
    )


def lineage_validation(spark: SparkSession, folder: str) -> DataFrame:
    """One VALIDATION event per dataset, parented by its SOURCE event."""
    log = lineage.AuditLog(spark, audit_path(spark))
    sources = _source_events(log, spark, folder)
    scores = dataset_scores(spark, folder, rule_results(spark, folder)).cache()
    parts = []
    for name, (source_id, _) in sources.items():
        _, ev = log.validation(name, scores.where(F.col("dataset") == name), [source_id])
        parts.append(
            ev.select(
                F.col("validation.dataset_name").alias("dataset_name"),
                "event_id",
                "event_type",
                "event_time",
                F.col("validation.total_rows").alias("total_rows"),
                F.col("validation.rules_applied").alias("rules_applied"),
                F.col("validation.rules_passed").alias("rules_passed"),
                F.col("validation.rules_failed").alias("rules_failed"),
                F.size("parent_event_ids").cast("int").alias("parent_count"),
            )
        )
    scores.unpersist()
    log.flush()
    return parts[0].unionByName(parts[1])


RECONCILIATION_METRICS = [
    "total_records_source1",
    "total_records_source2",
    "matched_records",
    "missing_in_source1",
    "missing_in_source2",
    "discrepancies",
    "match_rate",
]


def lineage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """A RECONCILIATION event parented by the statement's source and the net_amount step."""
    log = lineage.AuditLog(spark, audit_path(spark))
    sources = _source_events(log, spark, folder)
    transform_id, _ = _net_amount_step(log, spark, folder, sources[LEDGER][0])
    rec = statement_to_ledger(spark, folder, suite=DEFAULT_SUITE)
    _, ev = log.reconciliation([sources[STATEMENT][0], transform_id], rec.summary())
    log.flush()
    return ev.select(
        "event_id",
        "event_type",
        "event_time",
        F.col("reconciliation.reconciliation_type").alias("reconciliation_type"),
        F.size("parent_event_ids").cast("int").alias("parent_count"),
        *[F.col(f"reconciliation.{m}").alias(m) for m in RECONCILIATION_METRICS],
    )


def lineage_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One RULE_CREATION event per rule of the rule table."""
    log = lineage.AuditLog(spark, audit_path(spark))
    rules = read_table(spark, folder, "quality_rules")
    ev = log.rules(rules)
    log.flush()
    ids = rules.select("rule_id", lineage.derived_uuid(F.lit(log.run_id), F.col("rule_id")).alias("event_id"))
    return ev.join(ids, "event_id").select(
        "rule_id",
        "event_id",
        "event_type",
        "event_time",
        F.col("rule.rule_name").alias("rule_name"),
        F.col("rule.rule_type").alias("rule_type"),
        F.col("rule.column_name").alias("column_name"),
        F.size("parent_event_ids").cast("int").alias("parent_count"),
    )


def lineage_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with its fixed schema, each event once, with its parent count."""
    return lineage.event_log(events(spark, folder))


def lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total events and events per type."""
    return lineage.summary(events(spark, folder))


def lineage_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's latest event; on equal times the first appended."""
    return lineage.latest(events(spark, folder))


def lineage_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: event counts by kind, time span and reported match rate."""
    return lineage.run_summary(events(spark, folder))


def lineage_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with all the events it derives from and the fewest links to each."""
    return lineage.ancestors(events(spark, folder))


def rebuild_audit_table(log: DataFrame, path: str) -> None:
    """Write each event once, partitioned by ``event_date``, replacing ``path``.

    Replacing the whole table makes a rerun or a resumed run leave the same rows.
    """
    # Copies collapse in a map-side partial aggregate first, however many there
    # are; range partitioning the survivors on (date, id) then spreads a busy
    # date over several tasks and leaves each task few dates, so files stay few.
    once = lineage.distinct_events(log).withColumn("event_date", F.to_date("event_time"))
    once = once.repartitionByRange("event_date", "event_id")
    export(once, path, "parquet", partition_by=["event_date"])


def audit_log_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table rebuilt from the appended log, each event once."""
    path = run_path(spark, "audit_rebuilt")
    rebuild_audit_table(events(spark, folder), path)
    back = spark.read.parquet(path)
    return back.select(*lineage.EVENT_COLUMNS, "event_date")


def export_lineage(log: DataFrame, path: str) -> bool:
    """Write the log as JSON Lines, replacing ``path``; write nothing if the log is empty."""
    once = lineage.distinct_events(log)
    if once.isEmpty():
        return False
    export(once, path, "json")
    return True


def lineage_export(spark: SparkSession, folder: str) -> DataFrame:
    """The log exported as JSON Lines and read back with the audit schema."""
    path = run_path(spark, "lineage_export")
    if not export_lineage(events(spark, folder), path):
        return spark.createDataFrame([], AUDIT_EVENTS).select(*lineage.EVENT_COLUMNS)
    return load(spark, path, "json", schema=AUDIT_EVENTS).select(*lineage.EVENT_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.

_ONCE = "(SELECT DISTINCT ON (event_id) * FROM audit_events)"

LOG_SQL = f"""
SELECT run_id, seq, event_id, event_type, event_time, parent_event_ids,
       CAST(len(parent_event_ids) AS INTEGER) AS parent_count
FROM {_ONCE}
"""

SUMMARY_SQL = f"""
SELECT event_type, count(*)::BIGINT AS event_count FROM {_ONCE} GROUP BY ROLLUP (event_type)
"""

LATEST_SQL = """
SELECT run_id, event_id, event_type, event_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, seq ASC) AS rn FROM audit_events)
WHERE rn = 1
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'SOURCE')::BIGINT AS sources,
       count(*) FILTER (WHERE event_type = 'VALIDATION')::BIGINT AS validations,
       count(*) FILTER (WHERE event_type = 'RECONCILIATION')::BIGINT AS reconciliations,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CAST(arg_max(reconciliation.match_rate, seq) FILTER (WHERE event_type = 'RECONCILIATION') AS DOUBLE) AS match_rate
FROM {_ONCE} GROUP BY run_id
"""

REBUILD_SQL = f"""
SELECT run_id, seq, event_id, event_type, event_time, parent_event_ids, CAST(event_time AS DATE) AS event_date
FROM {_ONCE}
"""

EXPORT_SQL = f"SELECT run_id, seq, event_id, event_type, event_time, parent_event_ids FROM {_ONCE}"

ANCESTORS_SQL = f"""
WITH RECURSIVE e AS {_ONCE},
edges AS (SELECT DISTINCT event_id AS child, unnest(parent_event_ids) AS parent FROM e),
walk(event_id, ancestor_event_id, depth) AS (
  SELECT child, parent, 1 FROM edges
  UNION
  SELECT w.event_id, x.parent, w.depth + 1 FROM walk w JOIN edges x ON w.ancestor_event_id = x.child
  WHERE w.depth < 64
)
SELECT w.event_id, w.ancestor_event_id, CAST(min(w.depth) AS INTEGER) AS depth,
       bool_or(k.event_id IS NOT NULL) AS ancestor_in_log
FROM walk w LEFT JOIN (SELECT DISTINCT event_id FROM e) k ON k.event_id = w.ancestor_event_id
GROUP BY w.event_id, w.ancestor_event_id
"""

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "lineage_log": (lineage_log, LOG_SQL),
    "lineage_summary": (lineage_summary, SUMMARY_SQL),
    "lineage_latest": (lineage_latest, LATEST_SQL),
    "lineage_run_summary": (lineage_run_summary, RUN_SUMMARY_SQL),
    "audit_log_rebuild": (audit_log_rebuild, REBUILD_SQL),
    "lineage_export": (lineage_export, EXPORT_SQL),
    "lineage_ancestors": (lineage_ancestors, ANCESTORS_SQL),
}
