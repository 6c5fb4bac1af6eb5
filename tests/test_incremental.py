"""Rule counts carried from delivery to delivery equal those of the whole table."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crosscheck.functions.rules import Rule
from crosscheck.operators.incremental import IncrementalValidation
from crosscheck.operators.validate import validate
from crosscheck.plans.validation import load_rules, validate_incremental, validate_suite
from crosscheck.sources.tables import read_table

RULES = [
    Rule("unique", "code", rule_id=1),
    Rule("not_null", "code", rule_id=2),
    Rule("range", "size", min_value=0, rule_id=3),
    Rule("custom", condition="100 / size > 0", rule_id=4),
    Rule("not_null", "absent", rule_id=5),
]
# Made-up rows: day, code, size. The zero on the third day makes rule 4 fail.
ROWS = [
    (dt.date(2025, 1, 1), "a", 1),
    (dt.date(2025, 1, 1), "a", 1),
    (dt.date(2025, 1, 1), None, 2),
    (dt.date(2025, 1, 2), "a", -1),
    (dt.date(2025, 1, 2), "b", None),
    (dt.date(2025, 1, 3), None, 0),
    (dt.date(2025, 1, 3), "b", 5),
    (None, "z", -9),
]


def _state(spark, rules=RULES):
    return IncrementalValidation(spark, rules, tempfile.mkdtemp(prefix="incremental-"), F.col("day"))


def _results(state):
    return sorted((r["day"].day, r["rule_id"], *r[3:8], r["error"] is not None) for r in state.results().collect())


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "day date, code string, size int")


@pytest.mark.parametrize("order", [[(1, 2, 3)], [(1,), (2,), (3,)], [(3,), (1, 2)], [(2,), (3,), (1,)]])
def test_deliveries_in_any_order_and_grouping(spark, table, order):
    state = _state(spark)
    for days in order:
        rows = table.where(F.dayofmonth("day").isin(*days))
        assert state.take_in(rows, str(days))
        assert not state.take_in(rows, str(days))
    # Per row: day, rule, rows and violations of the day, rows and violations so far, passed, in error.
    assert _results(state) == [
        (1, 1, 3, 1, 3, 1, False, False),
        (1, 2, 3, 1, 3, 1, False, False),
        (1, 3, 3, 0, 3, 0, True, False),
        (1, 4, 3, 0, 3, 0, False, True),
        (1, 5, 3, 0, 3, 0, False, True),
        (2, 1, 2, 1, 5, 2, False, False),
        (2, 2, 2, 0, 5, 1, False, False),
        (2, 3, 2, 1, 5, 1, False, False),
        (2, 4, 2, 0, 5, 0, False, True),
        (2, 5, 2, 0, 5, 0, False, True),
        (3, 1, 2, 2, 7, 4, False, False),
        (3, 2, 2, 1, 7, 2, False, False),
        (3, 3, 2, 0, 7, 1, False, False),
        (3, 4, 2, 0, 7, 0, False, True),
        (3, 5, 2, 0, 7, 0, False, True),
    ]


def test_attempt_that_broke_off_leaves_no_trace(spark, table, monkeypatch):
    state = _state(spark)
    store = IncrementalValidation._store

    def fail_last(self, name, rows, attempt):
        if name == "taken":
            raise OSError("lost")
        store(self, name, rows, attempt)

    monkeypatch.setattr(IncrementalValidation, "_store", fail_last)
    with pytest.raises(OSError):
        state.take_in(table, "all")
    monkeypatch.undo()
    assert _results(state) == []
    state.take_in(table, "all")
    once = _state(spark)
    once.take_in(table, "all")
    assert _results(state) == _results(once)


def test_empty_delivery_and_no_rules(spark, table):
    state = _state(spark)
    assert state.take_in(table.limit(0), "none") and _results(state) == []
    none = _state(spark, [])
    none.take_in(table, "all")
    assert _results(none) == []


def test_last_day_equals_the_whole_table(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        rows = validate_incremental(spark, folder).collect()
        last = max(r["arrival_date"] for r in rows)
        got = {r["rule_id"]: (r["total_violations"], r["passed"], r["total_rows"]) for r in rows if r["arrival_date"] == last}
        want = {r["rule_id"]: (r["violations"], r["passed"], r["total_rows"]) for r in validate_suite(spark, folder).collect()}
        assert got == want
        assert sorted(map(str, validate_incremental(spark, folder).collect())) == sorted(map(str, rows))


def test_each_day_equals_validating_all_rows_up_to_it(spark, sf001):
    bank = read_table(spark, sf001, "bank_statement")
    rules = [r for r in load_rules(spark, sf001) if r.dataset == "bank_statement"]
    rows = validate_incremental(spark, sf001).collect()
    days = sorted({r["arrival_date"] for r in rows})
    for day in (days[0], days[len(days) // 2]):
        want = {r["rule_id"]: r["violations"] for r in validate(bank.where(F.to_date("received_at") <= F.lit(day)), rules).collect()}
        assert {r["rule_id"]: r["total_violations"] for r in rows if r["arrival_date"] == day} == want
