"""Rule semantics on small hand-built rows, and every rule of the rule table against a brute-force count."""

import os

import pytest
from pyspark.sql import types as T

from crosscheck.functions.rules import Rule, substitute_placeholder
from crosscheck.operators.validate import validate
from crosscheck.plans.validation import load_rules
from crosscheck.sources.tables import read_table

from .oracle import duck

CASES = [
    (1, "T1", 5.0, "REF000001"),
    (2, "T1", None, "REF12"),
    (3, None, 50.0, None),
    (4, None, -1.0, "xREF000004"),
    (5, "T2", float("nan"), "REF000005"),
    (6, "T3", 10.0, ""),
]
SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("txn", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ref", T.StringType()),
    ]
)


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(CASES, SCHEMA)


def _violations(df, rules):
    return {r["rule_name"]: (r["violations"], r["passed"], r["error"]) for r in validate(df, rules).collect()}


@pytest.mark.parametrize("ansi", [True, False])
def test_rule_edge_cases(spark, cases, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", str(ansi).lower())
    try:
        rules = [
            Rule("not_null", "txn", name="nn_txn"),
            Rule("not_null", "amount", name="nn_amount"),
            Rule("unique", "txn", name="uq_txn"),
            Rule("range", "amount", name="range_0_10", min_value=0.0, max_value=10.0),
            Rule("range", "amount", name="range_min0", min_value=0.0),
            Rule("format", "ref", name="fmt_anchored", pattern="^REF[0-9]{6}$"),
            Rule("format", "ref", name="fmt_search", pattern="REF[0-9]{6}"),
            Rule("custom", "amount", name="custom_pos", condition="amount > 0"),
            Rule("custom", "amount", name="custom_template", condition="column_name > 0"),
            Rule("not_null", "missing_col", name="missing"),
            Rule("regex", "ref", name="unknown_type"),
            Rule("format", "ref", name="bad_pattern", pattern="("),
            Rule("format", "ref", name="no_pattern"),
        ]
        got = _violations(cases, rules)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got["nn_txn"][:2] == (2, False)
    assert got["nn_amount"][:2] == (1, False)  # NaN is a value
    assert got["uq_txn"][:2] == (2, False)  # one surplus T1, one surplus NULL
    assert got["range_0_10"][:2] == (3, False)  # 50, -1 and NaN; 10 and NULL pass
    assert got["range_min0"][:2] == (1, False)
    assert got["fmt_anchored"][:2] == (3, False)
    assert got["fmt_search"][:2] == (2, False)
    assert got["custom_pos"][:2] == (1, False)
    assert got["custom_template"][:2] == (1, False)
    for bad in ("missing", "unknown_type", "bad_pattern", "no_pattern"):
        violations, passed, error = got[bad]
        assert (violations, passed) == (0, False) and error


def test_default_name_and_placeholder():
    assert Rule("unique", "txn").rule_name == "unique_txn"
    assert substitute_placeholder("column_name > 0 AND column_name_x = 1", "amount", quote=False) == (
        "amount > 0 AND column_name_x = 1"
    )
    assert substitute_placeholder("column_name IN (1, 2)", "a.b") == "`a.b` IN (1, 2)"


def test_fused_suite_equals_rules_alone(spark, cases):
    rules = [
        Rule("not_null", "txn", name="a"),
        Rule("unique", "ref", name="b"),
        Rule("range", "amount", name="c", max_value=9.0),
        Rule("custom", None, name="d", condition="id % 2 = 0"),
    ]
    fused = _violations(cases, rules)
    for r in rules:
        assert _violations(cases, [r])[r.rule_name] == fused[r.rule_name]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    got = validate(empty, [Rule("not_null", "txn"), Rule("unique", "txn")]).collect()
    assert [(r["violations"], r["passed"], r["total_rows"]) for r in got] == [(0, True, 0), (0, True, 0)]


def _brute_sql(rule: Rule, table: str) -> str:
    c = rule.column
    if rule.rule_type == "not_null":
        pred = f"{c} IS NULL"
    elif rule.rule_type == "range":
        parts = []
        if rule.min_value is not None:
            parts.append(f"{c} < {rule.min_value!r}")
        if rule.max_value is not None:
            parts.append(f"{c} > {rule.max_value!r}")
        pred = " OR ".join(parts)
    elif rule.rule_type == "format":
        pred = f"NOT regexp_matches(CAST({c} AS VARCHAR), '{rule.pattern}')"
    elif rule.rule_type == "custom":
        pred = f"NOT ({substitute_placeholder(rule.condition, c, quote=False)})"
    else:
        return (
            f"SELECT count(*) - count(DISTINCT {c}) - CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END"
            f" FROM {table}"
        )
    return f"SELECT count(*) FILTER (WHERE coalesce({pred}, FALSE)) FROM {table}"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rule_table_against_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck(folder)
    for dataset in ("bank_statement", "ledger_entries"):
        df = read_table(spark, folder, dataset)
        rules = [r for r in load_rules(spark, folder) if r.dataset == dataset]
        for row in validate(df, rules, dataset=dataset).collect():
            rule = next(r for r in rules if r.rule_id == row["rule_id"])
            if row["error"] is not None:
                assert row["violations"] == 0 and not row["passed"]
                continue
            want = con.execute(_brute_sql(rule, dataset)).fetchall()[0][0]
            assert row["violations"] == want, (rule, row)
            assert row["passed"] == (want == 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_per_upload_against_brute_force(spark, data_root, scale):
    from crosscheck.operators.validate import usable_rules
    from crosscheck.plans.validation import validate_per_upload

    folder = os.path.join(data_root, scale)
    con = duck(folder)
    df = read_table(spark, folder, "bank_statement")
    rules, _ = usable_rules(df, [r for r in load_rules(spark, folder) if r.dataset == "bank_statement"])
    got = {(r["upload_id"], r["rule_id"]): (r["violations"], r["total_rows"]) for r in validate_per_upload(spark, folder).collect()}
    uploads = [u for (u,) in con.execute("SELECT DISTINCT upload_id FROM bank_statement").fetchall()]
    assert len(got) == len(uploads) * len(rules)
    for rule in rules:
        for u in uploads:
            view = f"(SELECT * FROM bank_statement WHERE upload_id = {u})"
            want = con.execute(_brute_sql(rule, view)).fetchall()[0][0]
            rows = con.execute(f"SELECT count(*) FROM {view}").fetchall()[0][0]
            assert got[(u, rule.rule_id)] == (want, rows), (u, rule.rule_name)


def test_runtime_failure_is_isolated(spark):
    # A condition that analyses but fails while running (an ANSI cast error on made-up text).
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = _violations(df, [Rule("custom", "v", name="bad", condition="CAST(v AS INT) > 0"), Rule("not_null", "v", name="ok")])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got["ok"] == (0, True, None)
    assert got["bad"][:2] == (0, False) and got["bad"][2].startswith("condition failed")
