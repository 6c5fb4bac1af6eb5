"""Outputs of profiling, export and audit jobs against direct counts."""

import os

import pytest
from pyspark.sql import functions as F

from crosscheck.plans import audit, profiling, reconciliation, statement_run, validation
from crosscheck.sources.tables import read_table

from .oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_estimates_within_ten_percent(spark, folder):
    df = read_table(spark, folder, "bank_statement")
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).collect()[0].asDict()
    for row in profiling.profile_distinct_approx(spark, folder).collect():
        want = exact[row["column_name"]]
        assert abs(row["distinct_estimate"] - want) <= 0.1 * want, row


def test_schema_and_null_profiles_agree(spark, folder):
    con = duck(folder)
    shape = {(r["table_name"], r["column_position"]): r for r in profiling.profile_schema(spark, folder).collect()}
    full = {(r["table_name"], r["column_position"]): r for r in profiling.profile_datasets(spark, folder).collect()}
    assert set(shape) == set(full)
    for table in ("bank_statement", "ledger_entries"):
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        cols = read_table(spark, folder, table).columns
        for pos, name in enumerate(cols, start=1):
            s, f = shape[(table, pos)], full[(table, pos)]
            assert (s["column_name"], s["row_count"], s["column_count"]) == (name, rows, len(cols))
            assert (f["column_name"], f["data_type"], f["row_count"]) == (name, s["data_type"], rows)
            nulls = con.execute(f"SELECT count(*) FILTER (WHERE {name} IS NULL) FROM {table}").fetchall()[0][0]
            assert f["null_count"] == nulls


def test_stamped_exports_round_trip(spark, folder):
    detail = validation.validation_detail(spark, folder)
    back = validation.export_validation_detail(spark, folder)
    assert back.select("timestamp").distinct().count() == 1
    cols = detail.columns
    assert sorted(map(tuple, back.select(cols).collect()), key=str) == sorted(map(tuple, detail.collect()), key=str)
    summary = validation.export_validation_summary(spark, folder)
    scores = validation.validation_score(spark, folder)
    assert sorted(map(tuple, summary.select(scores.columns).collect())) == sorted(map(tuple, scores.collect()))


def test_scored_datasets_carry_bands(spark, folder):
    scored = {r["dataset"]: r for r in validation.validate_and_score_datasets(spark, folder).collect()}
    bands = {r["dataset"]: r["band"] for r in validation.validation_score_band(spark, folder).collect()}
    assert {k: v["band"] for k, v in scored.items()} == bands


def test_audit_events_measure_the_tables(spark, folder):
    con = duck(folder)
    counts = {t: con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in ("bank_statement", "ledger_entries")}
    sources = {r["dataset"]: r for r in audit.lineage_source(spark, folder).collect()}
    assert {k: (v["row_count"], v["column_count"], v["parent_count"]) for k, v in sources.items()} == {
        "bank_statement": (counts["bank_statement"], 12, 0),
        "ledger_entries": (counts["ledger_entries"], 12, 0),
    }
    (t,) = audit.lineage_transformation(spark, folder).collect()
    assert (t["transformation_type"], t["output_row_count"], t["parent_count"]) == ("net_amount", counts["ledger_entries"], 1)
    (rec,) = audit.lineage_reconciliation(spark, folder).collect()
    (summary,) = reconciliation.reconcile_summary(spark, folder).collect()
    assert {k: rec[k] for k in summary.asDict()} == summary.asDict() and rec["parent_count"] == 2
    rules = audit.lineage_rules(spark, folder).collect()
    assert len(rules) == con.execute("SELECT count(*) FROM quality_rules").fetchall()[0][0]
    assert all(r["rule_name"] for r in rules)
    vals = {r["dataset_name"]: r for r in audit.lineage_validation(spark, folder).collect()}
    scores = {r["dataset"]: r for r in validation.validation_score(spark, folder).collect()}
    for ds, v in vals.items():
        assert (v["total_rows"], v["rules_applied"], v["rules_passed"]) == (
            scores[ds]["total_rows"],
            scores[ds]["rules_applied"],
            scores[ds]["rules_passed"],
        )


def test_end_to_end_matches_summary(spark, folder):
    (run,) = statement_run.reconcile_statement_to_ledger(spark, folder).collect()
    (summary,) = reconciliation.reconcile_summary(spark, folder).collect()
    assert {k: run[k] for k in summary.asDict()} == summary.asDict()
    scores = {r["dataset"]: r for r in validation.validation_score(spark, folder).collect()}
    assert (run["bank_rules_passed"], run["bank_rules_failed"]) == (
        scores["bank_statement"]["rules_passed"],
        scores["bank_statement"]["rules_failed"],
    )
