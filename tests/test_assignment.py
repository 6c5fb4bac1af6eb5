"""One-to-one counterparts equal those of going through all pairs in order."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from crosscheck.plans.assignment import assign_by_amount_and_date, assign_counterparts
from crosscheck.plans.reconciliation import reconcile_missing_left, reconcile_missing_right

LEFT = ["transaction_date", "transaction_id", "reference_number", "amount"]
RIGHT = ["posting_date", "gl_transaction_id", "reference_number", "debit_amount", "credit_amount"]


def _one_by_one(left, right):
    pairs = []
    for i, a in enumerate(left):
        for j, (date, ident, ref, debit, credit) in enumerate(right):
            if None in (a[0], a[3], date, debit, credit):
                continue
            net = debit - credit
            off, days = abs(abs(a[3]) - abs(net)), (date - a[0]).days
            if off <= Decimal("0.01") and 0 <= days <= 3:
                row = (*a, date, ident, ref, net)
                pairs.append(((off, days, [(v is None, v or 0) if v is None else (False, v) for v in row]), i, j, row))
    used_left, used_right, out = set(), set(), Counter()
    for _, i, j, row in sorted(pairs, key=lambda p: p[:3]):
        if i not in used_left and j not in used_right:
            used_left.add(i)
            used_right.add(j)
            out[row] += 1
    return out


def test_copies_chains_and_nulls(spark):
    day = dt.date(2025, 3, 1)
    # Made-up rows: three copies against two, a chain of amounts a cent apart, and rows that can't pair.
    left = [(day, "a", None, Decimal("5.00"))] * 3 + [(day, f"c{i}", "r", Decimal(i) / 100) for i in range(0, 12, 2)]
    left += [(None, "n", "r", Decimal(1)), (day, None, "r", None)]
    right = [(day, "g", None, Decimal("0.00"), Decimal("5.00"))] * 2
    right += [(day + dt.timedelta(i % 5), None, "s", Decimal(i) / 100, Decimal(0)) for i in range(1, 12, 2)]
    right += [(day, "x", "s", None, Decimal(1))]
    money = "decimal(18,2)"
    a = spark.createDataFrame(left, f"transaction_date date, transaction_id string, reference_number string, amount {money}")
    b = spark.createDataFrame(
        right, f"posting_date date, gl_transaction_id string, reference_number string, debit_amount {money}, credit_amount {money}"
    )
    want = _one_by_one(left, right)
    assert want and Counter(map(tuple, assign_by_amount_and_date(a, b).collect())) == want
    assert assign_by_amount_and_date(a.limit(0), b).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unmatched_rows(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    left = [tuple(r) for r in reconcile_missing_right(spark, folder).select(LEFT).collect()]
    right = [tuple(r) for r in reconcile_missing_left(spark, folder).select(RIGHT).collect()]
    assert Counter(map(tuple, assign_counterparts(spark, folder).collect())) == _one_by_one(left, right)
