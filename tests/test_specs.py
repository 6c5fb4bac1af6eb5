"""Comparison specs and suites against counts DuckDB computes for each spec."""

import os

import pytest

from crosscheck.plans import reconciliation as R

from .oracle import duck

MODES = {"abs": "abs", "absolute": "abs", "opposite": "opp", "reverse": "opp", "inv": "opp", "exact": "exact"}
LEFT = ["transaction_id", "transaction_date", "description", "amount", "balance", "reference_number",
        "transaction_type", "channel", "currency", "account_id", "upload_id", "received_at"]
RIGHT = ["gl_transaction_id", "posting_date", "account_code", "account_name", "debit_amount", "credit_amount",
         "description", "reference_number", "currency", "source_document", "upload_id", "entered_at", "net_amount"]
NUMERIC = {"amount", "balance", "upload_id", "account_code", "debit_amount", "credit_amount", "net_amount"}


def _side(name, columns, prefix):
    if name.startswith(prefix) and name[len(prefix):] in columns:
        return name[len(prefix):]
    return name if name in columns else None


def _predicate(spec):
    """DuckDB predicate for a failing pair, or None when a column is missing."""
    parts = spec.split(":")
    left, rest = parts[0], parts[1:]
    right = left
    if rest and rest[0].lower() not in MODES and not rest[0].replace(".", "", 1).isdigit():
        right = rest.pop(0)
    mode, tol = "exact", None
    for t in rest:
        if t.lower() in MODES:
            mode = MODES[t.lower()]
        else:
            tol = t
    lc, rc = _side(left, LEFT, "bank_"), _side(right, RIGHT, "gl_")
    if lc is None or rc is None:
        return None
    a, b = f"l.{lc}", f"r.{rc}"
    if (lc in NUMERIC) != (rc in NUMERIC):
        if lc in NUMERIC:
            b = f"TRY_CAST({b} AS DOUBLE)"
        else:
            a = f"TRY_CAST({a} AS DOUBLE)"
    numeric = lc in NUMERIC or rc in NUMERIC
    if mode == "abs":
        a, b = f"abs({a})", f"abs({b})"
    if mode == "opp":
        pred = f"{a} <> -{b}" if tol is None else f"abs({a} + {b}) > {tol}"
    elif tol is not None and numeric:
        pred = f"abs({a} - {b}) > {tol}"
    else:
        pred = f"{a} <> {b}"
    return f"coalesce({a} IS NOT NULL AND {b} IS NOT NULL AND ({pred}), FALSE)"


JOIN = """
FROM bank_statement l JOIN (SELECT *, debit_amount - credit_amount AS net_amount FROM ledger_entries) r
  ON l.reference_number = r.reference_number
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_specs_and_suites(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck(folder)
    specs = con.execute("SELECT spec_id, suite, spec FROM comparison_specs").fetchall()
    got = {r["spec_id"]: r for r in R.compare_mapped_columns(spark, folder).collect()}
    suites = {}
    for spec_id, suite, spec in specs:
        pred = _predicate(spec)
        row = got[spec_id]
        if pred is None:
            assert row["discrepancies"] is None and row["error"]
            suites.setdefault(suite, []).append(None)
            continue
        want = con.execute(f"SELECT count(*) FILTER (WHERE {pred}) {JOIN}").fetchall()[0][0]
        assert (row["discrepancies"], row["error"]) == (want, None), spec
        suites.setdefault(suite, []).append(pred)
    matched = con.execute(f"SELECT count(*) {JOIN}").fetchall()[0][0]
    for r in R.reconcile_suites(spark, folder).collect():
        preds = suites[r["suite"]]
        assert r["matched_records"] == matched
        if None in preds:
            assert r["discrepancies"] is None and r["error"]
        else:
            want = con.execute(f"SELECT count(*) FILTER (WHERE {' OR '.join(preds)}) {JOIN}").fetchall()[0][0]
            assert r["discrepancies"] == want, r["suite"]
