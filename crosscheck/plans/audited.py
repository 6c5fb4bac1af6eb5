"""An audited reconciliation of any two tables: load, validate, compare, and record every step."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.functions.compare import Comparison
from crosscheck.functions.rules import Rule
from crosscheck.operators import lineage
from crosscheck.operators.reconcile import Reconciliation, reconcile
from crosscheck.operators.validate import validate
from crosscheck.sources.tables import table_path
from crosscheck.workspace import in_parallel, job_path


@dataclass(frozen=True)
class Side:
    """One of the two tables: its rows, key columns and quality rules."""

    name: str
    path: str
    rows: DataFrame
    keys: Sequence[str]
    rules: Sequence[Rule] = field(default=())


def run_audited(log: lineage.AuditLog, left: Side, right: Side, comparisons: Sequence[Comparison | str]) -> tuple[Reconciliation, DataFrame]:
    """Validate and reconcile two tables and append five events to the audit table.

    Returns the reconciliation, whose ``classified`` has every joined row, and
    the events. The right table's keys take the left one's names.
    """
    sides = (left, right)
    results = in_parallel([lambda s=s: validate(s.rows, s.rules, dataset=s.name).collect() for s in sides])
    totals = [r[0]["total_rows"] if r else s.rows.count() for r, s in zip(results, sides)]
    loaded = [log.source(s.rows, s.path, "parquet", row_count=n) for s, n in zip(sides, totals)]
    events = [event for _, event in loaded]
    for side, rows, n, (source_id, _) in zip(sides, results, totals, loaded):
        passed = sum(r["passed"] for r in rows)
        columns = "total_rows long, rules_applied int, rules_passed int, rules_failed int"
        score = log.spark.createDataFrame([(n, len(rows), passed, len(rows) - passed)], columns)
        events.append(log.validation(side.name, score, [source_id])[1])
    renamed = right.rows.withColumnsRenamed(dict(zip(right.keys, left.keys)))
    rec = reconcile(left.rows, renamed, left.keys, comparisons, f"{left.name}_", f"{right.name}_")
    events.append(log.reconciliation([source_id for source_id, _ in loaded], rec.summary())[1])
    log.flush()
    all_events = events[0]
    for event in events[1:]:
        all_events = all_events.unionByName(event)
    return rec, all_events


def steps(events: DataFrame) -> DataFrame:
    """One row per event of a run with its figures, parents given as step numbers."""
    numbers = {r["event_id"]: r["seq"] for r in events.select("event_id", "seq").collect()}
    step_of = F.create_map(*(F.lit(x) for item in numbers.items() for x in item))
    parents = F.transform("parent_event_ids", lambda e: F.element_at(step_of, e).cast("int"))
    r = "reconciliation"
    return events.select(
        F.col("seq").cast("int").alias("step"),
        "event_type",
        F.coalesce(F.regexp_extract("source.source_path", r"([^/]+?)(\.parquet)?/?$", 1), "validation.dataset_name").alias("dataset"),
        parents.cast(T.ArrayType(T.IntegerType())).alias("parent_steps"),
        F.coalesce("source.row_count", "validation.total_rows").alias("total_rows"),
        "validation.rules_passed",
        "validation.rules_failed",
        *(f"{r}.{c}" for c in ("matched_records", "missing_in_source1", "missing_in_source2", "discrepancies", "match_rate")),
    )


def audited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers against their lines, with one row per recorded step."""
    path = {name: table_path(folder, name) for name in ("orders", "lineitem")}
    orders = Side(
        "orders",
        path["orders"],
        spark.read.parquet(path["orders"]),
        ["o_orderkey"],
        [Rule("unique", "o_orderkey"), Rule("not_null", "o_custkey"), Rule("range", "o_totalprice", min_value=0.0)],
    )
    lines = Side(
        "lineitem",
        path["lineitem"],
        spark.read.parquet(path["lineitem"]),
        ["l_orderkey"],
        [
            Rule("not_null", "l_shipdate"),
            Rule("range", "l_quantity", min_value=1.0, max_value=50.0),
            Rule("format", "l_returnflag", pattern="^[ANR]$"),
        ],
    )
    log = lineage.AuditLog(spark, job_path(spark, "audit"))
    return steps(run_audited(log, orders, lines, ["o_orderstatus:l_linestatus"])[1])
