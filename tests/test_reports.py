"""Validation reports and quarantine lists against plain Python over the rule results and rows."""

import os
from collections import Counter

import pytest

from crosscheck.functions.rules import substitute_placeholder
from crosscheck.operators.validate import usable_rules
from crosscheck.plans import validation as V
from crosscheck.sources.tables import read_table

from .oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return [r.asDict() for r in V.validate_multi(spark, folder).collect()]


def test_scores(spark, folder, results):
    got = {r["dataset"]: r.asDict() for r in V.validation_score(spark, folder).collect()}
    for ds in ("bank_statement", "ledger_entries"):
        own = [r for r in results if r["dataset"] == ds]
        passed = sum(r["passed"] for r in own)
        want = {
            "dataset": ds,
            "total_rows": own[0]["total_rows"],
            "rules_applied": len(own),
            "rules_passed": passed,
            "rules_failed": len(own) - passed,
            "total_violations": sum(r["violations"] for r in own),
            "validation_score": passed / len(own) * 100 if own else 0.0,
        }
        assert got[ds] == pytest.approx(want)
    bands = {r["dataset"]: r["band"] for r in V.validation_score_band(spark, folder).collect()}
    for ds, row in got.items():
        s = row["validation_score"]
        assert bands[ds] == ("green" if s >= 90 else "orange" if s >= 70 else "red")
    gates = {r["dataset"]: r for r in V.validation_gate(spark, folder).collect()}
    for ds, row in got.items():
        share = row["rules_passed"] / row["rules_applied"]
        assert gates[ds]["pass_share"] == pytest.approx(share) and gates[ds]["gate_passed"] == (share >= 0.95)


def test_totals_and_failed(spark, folder, results):
    totals = {r["dataset"]: r.asDict() for r in V.validation_totals(spark, folder).collect()}
    assert totals[None]["rules_passed"] == sum(r["passed"] for r in results)
    assert totals[None]["total_violations"] == sum(r["violations"] for r in results)
    failed = {r["rule_id"] for r in V.validation_failed_rules(spark, folder).collect()}
    assert failed == {r["rule_id"] for r in results if not r["passed"]}
    top = V.validation_top_failing(spark, folder).collect()
    order = {"bank_statement": 0, "ledger_entries": 1}
    want = sorted((r for r in results if not r["passed"]), key=lambda r: (-r["violations"], order[r["dataset"]], r["position"]))[:10]
    assert [(t["dataset"], t["rule_name"], t["violations"]) for t in top] == [
        (w["dataset"], w["rule_name"], w["violations"]) for w in want
    ]
    assert [t["rank"] for t in top] == list(range(1, len(top) + 1))


ORDER = {"bank_statement": ("received_at", "upload_id", "transaction_id"), "ledger_entries": ("entered_at", "upload_id", "gl_transaction_id")}


def _violators(con, rule, dataset):
    c = rule.column
    order = ", ".join(f"{o} NULLS LAST" for o in ORDER[dataset])
    row_id = ORDER[dataset][2]
    value = f"CAST({c} AS VARCHAR)" if c else "NULL"
    if rule.rule_type == "unique":
        sql = (
            f"SELECT {row_id}, reference_number, {value}, {', '.join(ORDER[dataset])} FROM ("
            f" SELECT *, row_number() OVER (PARTITION BY {c} ORDER BY {order}) AS rn FROM {dataset}) WHERE rn > 1"
            f" ORDER BY {order}"
        )
    else:
        if rule.rule_type == "not_null":
            pred = f"{c} IS NULL"
        elif rule.rule_type == "range":
            parts = ([f"{c} < {rule.min_value!r}"] if rule.min_value is not None else []) + (
                [f"{c} > {rule.max_value!r}"] if rule.max_value is not None else []
            )
            pred = " OR ".join(parts)
        elif rule.rule_type == "format":
            pred = f"NOT regexp_matches(CAST({c} AS VARCHAR), '{rule.pattern}')"
        else:
            pred = f"NOT ({substitute_placeholder(rule.condition, c, quote=False)})"
        sql = f"SELECT {row_id}, reference_number, {value}, {', '.join(ORDER[dataset])} FROM {dataset} WHERE coalesce({pred}, FALSE) ORDER BY {order}"
    return con.execute(sql).fetchall()


def test_violating_rows_against_brute_force(spark, folder):
    con = duck(folder)
    rules = V.load_rules(spark, folder)
    got = V.violating_rows_by_dataset(spark, folder).collect()
    for dataset in ("bank_statement", "ledger_entries"):
        df = read_table(spark, folder, dataset)
        ok, _ = usable_rules(df, [r for r in rules if r.dataset == dataset])
        for rule in ok:
            want = _violators(con, rule, dataset)[:1000]
            mine = sorted((r for r in got if r["dataset"] == dataset and r["rule_name"] == rule.rule_name), key=lambda r: r["row_rank"])
            assert [r["row_rank"] for r in mine] == list(range(1, len(want) + 1)), rule.rule_name
            if len(want) < 1000:
                # Rows tied on every order column are interchangeable, so other columns may differ.
                assert Counter((r["row_id"], r["value"]) for r in mine) == Counter((w[0], w[2]) for w in want), rule.rule_name


def test_no_usable_rules_gives_an_empty_list(spark):
    from crosscheck.functions.rules import Rule
    from crosscheck.operators.validate import violating_rows

    df = spark.createDataFrame([("a", "r1")], "id string, reference_number string")
    out = violating_rows(df, [Rule("regex", "id")], ["id"], "id")
    assert out.columns == ["rule_name", "row_rank", "row_id", "reference_number", "value"] and out.count() == 0
