"""Reconciliation semantics on small hand-built tables."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from crosscheck.functions.compare import Comparison, ComparisonError
from crosscheck.operators.reconcile import reconcile

LEFT = [("A", "100.00"), ("B", "100.01"), ("C", "50"), ("D", None), ("E", "10"), ("E", "10"), ("F", "7"), (None, "1")]
RIGHT = [("A", "100.00"), ("B", "100.00"), ("C", "-50"), ("D", "5"), ("E", "10"), ("E", "11"), ("G", "9"), (None, "1")]


def _table(spark, rows, value, dtype):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField(value, dtype)])
    conv = (lambda v: Decimal(v)) if isinstance(dtype, T.DecimalType) else float
    return spark.createDataFrame([(k, None if v is None else conv(v)) for k, v in rows], schema)


@pytest.fixture(scope="module", params=["decimal", "double"])
def sides(spark, request):
    dtype = T.DecimalType(18, 2) if request.param == "decimal" else T.DoubleType()
    return request.param, _table(spark, LEFT, "a", dtype), _table(spark, RIGHT, "b", dtype)


def _summary(rec):
    return rec.summary().collect()[0].asDict()


def test_counts(sides):
    _, left, right = sides
    s = _summary(reconcile(left, right, ["k"], []))
    assert s["matched_records"] == 8  # E gives four pairs
    assert s["missing_in_source1"] == 2 and s["missing_in_source2"] == 2
    assert s["total_records_source1"] == 8 and s["total_records_source2"] == 8
    assert s["match_rate"] == pytest.approx(0.8)


def test_right_only_rows_keep_their_key(sides):
    _, left, right = sides
    rows = reconcile(left, right, ["k"], []).missing_left.collect()
    assert sorted([r["k"] for r in rows], key=str) == ["G", None] or sorted(r["k"] or "" for r in rows) == ["", "G"]


EXPECTED = {
    "a:b": (4, 4),
    "a:b:0.01": (3, 4),
    "a:b:abs": (3, 3),
    "a:b:abs:0.01": (2, 3),
    "a:b:opposite": (6, 6),
    "a:b:opposite:0.01": (6, 6),
}


@pytest.mark.parametrize("spec", sorted(EXPECTED))
def test_comparison_modes(sides, spec):
    kind, left, right = sides
    rec = reconcile(left, right, ["k"], [spec])
    want = EXPECTED[spec][0 if kind == "decimal" else 1]
    assert _summary(rec)["discrepancies"] == want
    flagged = {r["k"] for r in rec.discrepancies.collect()}
    assert "D" not in flagged  # a NULL side never disagrees


def test_larger_tolerance_never_adds(sides):
    _, left, right = sides
    counts = [_summary(reconcile(left, right, ["k"], [f"a:b:{t}"]))["discrepancies"] for t in ("0", "0.01", "1", "100")]
    assert counts == sorted(counts, reverse=True)


def test_swapping_sides_swaps_missing(sides):
    _, left, right = sides
    ab = _summary(reconcile(left, right, ["k"], []))
    ba = _summary(reconcile(right, left, ["k"], []))
    assert (ab["missing_in_source1"], ab["missing_in_source2"]) == (ba["missing_in_source2"], ba["missing_in_source1"])


def test_hot_keys_give_the_same_rows(sides):
    _, left, right = sides
    plain = reconcile(left, right, ["k"], ["a:b:abs:0.01"])
    salted = reconcile(left, right, ["k"], ["a:b:abs:0.01"], hot_keys=["E"], hot_right_keys=["A"], salt_buckets=3)
    assert _summary(plain) == _summary(salted)
    cols = ["status", "k", "bank_a", "gl_b"]
    assert sorted(map(tuple, plain.classified.select(cols).collect()), key=str) == sorted(
        map(tuple, salted.classified.select(cols).collect()), key=str
    )


def test_failed_checks_lists_specs_in_order(spark):
    left = spark.createDataFrame([("k1", 1.0, "x")], "k string, a double, c string")
    right = spark.createDataFrame([("k1", 2.0, "y")], "k string, b double, c string")
    rec = reconcile(left, right, ["k"], ["a:b", "c"])
    (row,) = rec.discrepancies.collect()
    assert row["failed_checks"] == ["a:b", "c"]


def test_empty_sides(spark):
    empty = spark.createDataFrame([], "k string, a double")
    full = spark.createDataFrame([("x", 1.0)], "k string, a double")
    s = _summary(reconcile(empty, empty, ["k"], ["a"]))
    assert s["match_rate"] == 0.0 and s["matched_records"] == 0
    s = _summary(reconcile(full, empty, ["k"], ["a"]))
    assert s["missing_in_source2"] == 1 and s["match_rate"] == 0.0


def test_dotted_column_names(spark):
    left = spark.createDataFrame([("x", 1.0)], "`k.id` string, `a.v` double")
    right = spark.createDataFrame([("x", 2.0)], "`k.id` string, `a.v` double")
    rec = reconcile(left, right, ["k.id"], ["a.v"])
    assert _summary(rec)["discrepancies"] == 1


def test_missing_column_is_an_error(spark):
    left = spark.createDataFrame([("x", 1.0)], "k string, a double")
    with pytest.raises(ComparisonError):
        reconcile(left, left, ["k"], ["a:nope"])
    rec = reconcile(left, left, ["k"], ["a:nope", "a"], on_missing="skip")
    assert len(rec.checks) == 1


def test_empty_keys_rejected(spark):
    left = spark.createDataFrame([("x", 1.0)], "k string, a double")
    with pytest.raises(ValueError):
        reconcile(left, left, [], [])


def test_spec_parsing():
    c = Comparison.parse("amount:net_amount:abs:0.01")
    assert (c.left, c.right, c.mode, c.tolerance) == ("amount", "net_amount", "abs", Decimal("0.01"))
    assert Comparison.parse("currency").right == "currency"
    assert Comparison.parse("a:b:reverse").mode == "opposite"
    assert Comparison.parse("a:b:inv:2").tolerance == Decimal("2")
    assert Comparison.parse("a:b:exact:0.01").tolerance == Decimal("0.01")
    with pytest.raises(ComparisonError):
        Comparison.parse("a:b:sideways")


def test_text_meeting_number_reads_as_number(spark):
    left = spark.createDataFrame([("x", "12.50"), ("y", "abc")], "k string, a string")
    right = spark.createDataFrame([("x", 12.5), ("y", 1.0)], "k string, b double")
    assert _summary(reconcile(left, right, ["k"], ["a:b"]))["discrepancies"] == 0


def test_date_tolerance_counts_days(spark):
    import datetime as dt

    left = spark.createDataFrame([("x", dt.date(2025, 1, 1))], "k string, d date")
    right = spark.createDataFrame([("x", dt.date(2025, 1, 3))], "k string, e date")
    assert _summary(reconcile(left, right, ["k"], ["d:e:2"]))["discrepancies"] == 0
    assert _summary(reconcile(left, right, ["k"], ["d:e:1"]))["discrepancies"] == 1


def test_detected_hot_keys_keep_the_counts(spark, data_root):
    import os

    from crosscheck.operators.derive import net_amount
    from crosscheck.operators.reconcile import detect_hot_keys
    from crosscheck.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    left = read_table(spark, folder, "bank_statement")
    right = net_amount(read_table(spark, folder, "ledger_entries"))
    split_left, split_right = detect_hot_keys(left, right, "reference_number", 2)
    assert split_left and split_right
    specs = ["amount:net_amount:abs:0.01", "currency"]
    plain = reconcile(left, right, ["reference_number"], specs)
    salted = reconcile(
        left, right, ["reference_number"], specs, hot_keys=split_left, hot_right_keys=split_right, salt_buckets=4
    )
    assert plain.summary().collect() == salted.summary().collect()
    cols = ["status", "reference_number", "bank_transaction_id", "gl_gl_transaction_id"]
    assert sorted(map(tuple, plain.classified.select(cols).collect()), key=str) == sorted(
        map(tuple, salted.classified.select(cols).collect()), key=str
    )


def test_bucket_counts_follow_key_sizes(spark):
    from crosscheck.operators.reconcile import detect_hot_keys

    # Made-up keys: "big" has 9 left rows, "mid" 4 right rows, "x" one row on each side.
    left = spark.createDataFrame([("big", float(i)) for i in range(9)] + [("x", 1.0), ("mid", 2.0)], "k string, a double")
    right = spark.createDataFrame([("big", 1.0), ("x", 1.0)] + [("mid", 2.0)] * 4, "k string, a double")
    split_left, split_right = detect_hot_keys(left, right, "k", 3)
    assert split_left == {"big": 3} and split_right == {"mid": 2}
    plain = reconcile(left, right, ["k"], ["a"])
    salted = reconcile(left, right, ["k"], ["a"], hot_keys=split_left, hot_right_keys=split_right)
    assert plain.summary().collect() == salted.summary().collect()
    assert salted.matched.count() == 9 + 1 + 4


def test_large_keys_are_compared_in_blocks(spark):
    """Made-up keys: "hot" has 20,000 different amounts on each side, half of them equal to one on the other side."""
    left = spark.range(20_000).selectExpr("'hot' k", "'x' c", "id a").unionByName(
        spark.createDataFrame([("one", "x", 1), ("one", "x", 1), (None, "x", 5), ("left", None, 1)], "k string, c string, a long")
    )
    right = spark.range(10_000, 30_000).selectExpr("'hot' k", "'x' c", "id a").unionByName(
        spark.createDataFrame([("one", "x", 2), (None, "x", 5)], "k string, c string, a long")
    )
    summary = reconcile(left, right, ["k", "c"], ["a"]).summary()
    (row,) = summary.collect()
    assert row["matched_records"] == 20_000**2 + 2 and row["discrepancies"] == 20_000**2 - 10_000 + 2
    assert (row["missing_in_source1"], row["missing_in_source2"]) == (1, 2)


def test_every_pair_of_blocks_meets_once(spark):
    from crosscheck.operators.reconcile import _BLOCKS, _blocks

    rows = spark.range(1000).selectExpr("'hot' k", "id v")
    large = spark.createDataFrame([("hot", 10, 5)], "key0 string, left_blocks long, right_blocks long")
    left = _blocks(rows, ["k"], large, "left_blocks", "right_blocks", _BLOCKS)
    right = _blocks(rows, ["k"], large, "right_blocks", "left_blocks", _BLOCKS[::-1]).withColumnRenamed("v", "w")
    sizes = left.groupBy(*_BLOCKS).count().collect()
    assert len(sizes) == 50 and max(r["count"] for r in sizes) < 200
    pairs = left.join(right, ["k", *_BLOCKS]).select("v", "w")
    assert pairs.count() == pairs.distinct().count() == 1000**2
