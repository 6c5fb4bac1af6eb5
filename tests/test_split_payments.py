"""Sets of lines that pay a posting equal those of trying every combination."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from crosscheck.operators import subset_sums
from crosscheck.plans.split_payments import split_payments
from crosscheck.workspace import materialize

MONEY = "decimal(18,2)"


@pytest.mark.parametrize("largest", [2, 3, 4])
def test_equals_trying_every_combination(spark, largest):
    rng, days = random.Random(largest), [dt.date(2025, 5, 1), dt.date(2025, 5, 2)]
    # Made-up lines with few different amounts, exact repeats, refunds and NULLs.
    lines = [(f"acc{i % 2}", days[i % 3 == 0], rng.choice([None, f"t{i}"]), Decimal(rng.randrange(-3, 9)) / 4) for i in range(36)]
    lines += lines[:3] + [("acc0", None, "n", Decimal(1)), (None, days[0], "n", Decimal(1)), ("acc0", days[0], "n", None)]
    postings = [(a, d, c, Decimal(t)) for a in ("acc0", "acc1", None) for d in days for c, t in (("web", "2.5"), (None, "2.5"), ("app", "-1"))]
    postings += [("acc0", days[0], "app", None), ("acc0", days[0], "far", Decimal(1000))]
    want = Counter()
    for account, day, channel, total in postings:
        own = [(t, a) for acc, d, t, a in lines if None not in (acc, d, a, total) and (acc, d) == (account, day)]
        for size in range(2, largest + 1):
            for chosen in combinations(own, size):
                if sum(a for _, a in chosen) == total:
                    ids = tuple(sorted((t for t, _ in chosen), key=lambda t: (t is None, t or "")))
                    want[account, day, channel, total, size, ids, tuple(sorted(a for _, a in chosen))] += 1
    statement = spark.createDataFrame(lines, f"account_id string, transaction_date date, transaction_id string, amount {MONEY}")
    booked = spark.createDataFrame(postings, f"account_id string, posting_date date, channel string, total {MONEY}")
    got = Counter((*r[:5], tuple(r[5]), tuple(r[6])) for r in split_payments(statement, booked, largest).collect())
    assert want and got == want
    assert split_payments(statement.limit(0), booked, largest).count() == 0


def test_lines_are_never_joined_to_one_another(spark, monkeypatch):
    """All pairs of a large day's lines would fill the disk; only the sets found may leave their task."""
    written = {}

    def write(df, name):
        written[name] = df
        return materialize(df, name)

    monkeypatch.setattr(subset_sums, "materialize", write)
    rng = random.Random(7)
    # Made-up amounts, far apart, so that hardly any other set has the same total.
    amounts = [rng.randrange(10**9, 10**12) for _ in range(600)]
    lines = spark.createDataFrame([("a", i, Decimal(x) / 100) for i, x in enumerate(amounts)], f"account string, id int, amount {MONEY}")
    wanted = spark.createDataFrame([("a", Decimal(amounts[5] + amounts[70] + amounts[300]) / 100), ("a", Decimal(10**35))], "account string, total decimal(38,2)")
    found = subset_sums.sets_with_total(lines, wanted, ["account"]).collect()
    assert [{line["id"] for line in row["lines"]} for row in found] == [{5, 70, 300}]
    plan = written["line-sets"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1, "only the totals are joined to the groups"


def test_large_groups_are_shared_among_tasks(spark):
    # Made-up lines, many of them equal.
    lines = spark.createDataFrame([("a", i, Decimal(i % 7 - 2)) for i in range(40)], f"account string, id int, amount {MONEY}")
    wanted = spark.createDataFrame([("a", Decimal(3)), ("a", Decimal(-4))], f"account string, total {MONEY}")
    for largest in (2, 3, 4):
        got, shared = (
            Counter((r["total"], frozenset(x["id"] for x in r["lines"])) for r in subset_sums.sets_with_total(lines, wanted, ["account"], largest, n).collect())
            for n in (10**9, 100)
        )
        assert got == shared and set(got.values()) == {1}
