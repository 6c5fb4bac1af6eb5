"""Properties of reconciliation and validation over generated small tables."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from crosscheck.functions.rules import Rule
from crosscheck.operators.reconcile import reconcile
from crosscheck.operators.validate import validate

KEYS = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "D", "e", "A "]))
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-100, max_value=100, places=2, allow_nan=False))
ROWS = st.lists(st.tuples(KEYS, AMOUNTS), max_size=12)
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("a", T.DecimalType(18, 2))])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _summary(rec):
    return rec.summary().collect()[0].asDict()


@SETTINGS
@given(ROWS, ROWS)
def test_counts_add_up(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, SCHEMA)
    right = spark.createDataFrame(right_rows, SCHEMA)
    s = _summary(reconcile(left, right, ["k"], ["a"]))
    lk = [k for k, _ in left_rows]
    rk = [k for k, _ in right_rows]
    pairs = sum(1 for x in lk for y in rk if x is not None and x == y)
    assert s["matched_records"] == pairs
    assert s["missing_in_source2"] == sum(1 for x in lk if x is None or x not in rk)
    assert s["missing_in_source1"] == sum(1 for y in rk if y is None or y not in lk)
    if len(set(lk)) == len(lk) and len(set(rk)) == len(rk):
        assert s["matched_records"] + s["missing_in_source2"] == len(lk)
    swapped = _summary(reconcile(right, left, ["k"], ["a"]))
    assert (swapped["missing_in_source1"], swapped["missing_in_source2"]) == (s["missing_in_source2"], s["missing_in_source1"])


@SETTINGS
@given(ROWS, ROWS, st.decimals(min_value=0, max_value=5, places=2), st.decimals(min_value=0, max_value=5, places=2))
def test_larger_tolerance_never_adds(spark, left_rows, right_rows, t1, t2):
    lo, hi = sorted([t1, t2])
    left = spark.createDataFrame(left_rows, SCHEMA)
    right = spark.createDataFrame(right_rows, SCHEMA)
    few = _summary(reconcile(left, right, ["k"], [f"a:a:{hi}"]))["discrepancies"]
    many = _summary(reconcile(left, right, ["k"], [f"a:a:{lo}"]))["discrepancies"]
    assert few <= many


@SETTINGS
@given(ROWS, st.integers(min_value=1, max_value=5))
def test_fused_rules_equal_rules_alone_and_partitioning_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    rules = [
        Rule("not_null", "k", name="nn"),
        Rule("unique", "k", name="uq"),
        Rule("range", "a", name="rg", min_value=-10.0, max_value=10.0),
        Rule("format", "k", name="fmt", pattern="^[A-Z]$"),
        Rule("custom", "a", name="cu", condition="column_name <> 0"),
    ]
    fused = {r["rule_name"]: r["violations"] for r in validate(df, rules).collect()}
    alone = {r.rule_name: validate(df, [r]).collect()[0]["violations"] for r in rules}
    assert fused == alone
    spread = {r["rule_name"]: r["violations"] for r in validate(df.repartition(parts), rules).collect()}
    assert spread == fused
    keys = [k for k, _ in rows]
    assert fused["nn"] == keys.count(None)
    assert fused["uq"] == len(keys) - len(set(keys))
    assert fused["rg"] == sum(1 for _, a in rows if a is not None and (a < Decimal("-10") or a > Decimal("10")))
