import os

import duckdb

from crosscheck.plans.audited import audited_orders
from crosscheck.operators import lineage
from crosscheck.operators.reconcile import reconcile


def test_audited_orders_records_every_step(spark, sf001):
    rows = {r["step"]: r for r in audited_orders(spark, sf001).collect()}
    assert [rows[i]["event_type"] for i in range(1, 6)] == ["SOURCE", "SOURCE", "VALIDATION", "VALIDATION", "RECONCILIATION"]
    assert [rows[i]["dataset"] for i in range(1, 6)] == ["orders", "lineitem", "orders", "lineitem", None]
    assert [rows[i]["parent_steps"] for i in range(1, 6)] == [[], [], [1], [2], [1, 2]]
    o, l = (f"'{os.path.join(sf001, t)}.parquet'" for t in ("orders", "lineitem"))
    pairs, differing = duckdb.sql(
        f"SELECT count(*), count_if(o_orderstatus <> l_linestatus) FROM {o} JOIN {l} ON o_orderkey = l_orderkey"
    ).fetchall()[0]
    assert (rows[5]["matched_records"], rows[5]["discrepancies"]) == (pairs, differing)
    assert rows[1]["total_rows"] == duckdb.sql(f"SELECT count(*) FROM {o}").fetchall()[0][0]


def test_repeated_rows_are_counted_without_pairing_them(spark):
    side = spark.range(100_000).selectExpr("1 AS k", "5 AS v")
    got = reconcile(side, side, ["k"], ["v"]).summary().first()
    assert (got["matched_records"], got["discrepancies"], got["missing_in_source1"]) == (10**10, 0, 0)


def test_discrepancies_join_inner(spark):
    left, right = spark.createDataFrame([(1, 2)], "k int, v int"), spark.createDataFrame([(1, 3)], "k int, v int")
    found = reconcile(left, right, ["k"], ["v"]).discrepancies
    assert found.count() == 1
    assert "FullOuter" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_ancestors_of_a_long_chain(spark):
    n = 1100
    chain = spark.range(n).selectExpr("concat('e', id) AS event_id", "if(id = 0, array(), array(concat('e', id - 1))) AS parent_event_ids")
    found = lineage.ancestors(chain)
    assert found.count() == n * (n - 1) // 2
    assert found.selectExpr("max(depth)").first()[0] == n - 1


def test_empty_log_has_a_total_row(spark):
    empty = spark.createDataFrame([], lineage.AUDIT_EVENTS)
    assert [tuple(r) for r in lineage.summary(empty).collect()] == [(None, 0)]
