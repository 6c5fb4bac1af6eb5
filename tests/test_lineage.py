"""The end-to-end run records its steps, and the audit log queries hold on made-up events."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from crosscheck.operators import lineage
from crosscheck.plans.statement_run import run_statement_to_ledger
from crosscheck.sources.tables import AUDIT_EVENTS


def test_statement_run_records_six_events(spark, sf001):
    out = tempfile.mkdtemp(prefix="statement-run-")
    clock = dt.datetime(2026, 1, 2, 3, 4, 5)
    summary = run_statement_to_ledger(spark, sf001, out, run_id="run-1", clock=clock).collect()[0]
    log = lineage.read_log(spark, os.path.join(out, "audit")).orderBy("seq").collect()
    assert [e["event_type"] for e in log] == ["SOURCE", "SOURCE", "VALIDATION", "VALIDATION", "TRANSFORMATION", "RECONCILIATION"]
    assert [e["seq"] for e in log] == [1, 2, 3, 4, 5, 6]
    by_id = {e["event_id"]: e for e in log}
    rec = log[-1]
    left_parent, right_parent = rec["parent_event_ids"]
    assert by_id[left_parent]["source"]["source_path"].endswith("bank_statement.parquet")
    assert by_id[right_parent]["event_type"] == "TRANSFORMATION"
    assert by_id[right_parent]["parent_event_ids"] == [log[1]["event_id"]]
    assert rec["reconciliation"]["matched_records"] == summary["matched_records"]
    assert all(e["event_time"] == clock and e["run_id"] == "run-1" for e in log)
    rows = spark.read.parquet(os.path.join(out, "reconciliation"))
    assert rows.where(F.col("status").isin("matched", "discrepant")).count() == summary["matched_records"]


def _events(spark, rows):
    full = []
    for run, seq, eid, etype, minute, parents in rows:
        full.append((run, seq, eid, etype, dt.datetime(2026, 1, 1, 0, minute), parents, None, None, None, None, None))
    return spark.createDataFrame(full, AUDIT_EVENTS)


def test_log_queries_on_made_up_events(spark):
    # Events made up for the test: a run appended its last event twice, two events share a time,
    # and one parent is not in the log.
    ev = _events(
        spark,
        [
            ("r1", 1, "a", "SOURCE", 0, []),
            ("r1", 2, "b", "SOURCE", 1, []),
            ("r1", 3, "c", "TRANSFORMATION", 1, ["b"]),
            ("r1", 4, "d", "RECONCILIATION", 2, ["a", "c"]),
            ("r1", 4, "d", "RECONCILIATION", 2, ["a", "c"]),
            ("r2", 1, "e", "RECONCILIATION", 5, ["zz"]),
            ("r2", 2, "f", "VALIDATION", 5, []),
        ],
    )
    summary = {r["event_type"]: r["event_count"] for r in lineage.summary(ev).collect()}
    assert summary[None] == 6 and summary["RECONCILIATION"] == 2
    latest = {r["run_id"]: r["event_id"] for r in lineage.latest(ev).collect()}
    assert latest == {"r1": "d", "r2": "e"}
    anc = {(r["event_id"], r["ancestor_event_id"]): (r["depth"], r["ancestor_in_log"]) for r in lineage.ancestors(ev).collect()}
    assert anc == {
        ("c", "b"): (1, True),
        ("d", "a"): (1, True),
        ("d", "c"): (1, True),
        ("d", "b"): (2, True),
        ("e", "zz"): (1, False),
    }
    runs = {r["run_id"]: r for r in lineage.run_summary(ev).collect()}
    assert runs["r1"]["events"] == 4 and runs["r1"]["sources"] == 2 and runs["r1"]["match_rate"] is None
