"""References one character apart equal those of comparing all pairs."""

import random

from crosscheck.operators.near_keys import one_edit_apart
from crosscheck.plans.near_references import near_references


def _apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    # Made-up texts over few characters, one of them beyond the basic plane, so that many are close.
    texts = sorted({"".join(rng.choice("aab\U0001f4b6é ") for _ in range(rng.randrange(6))) for _ in range(400)})
    left, right = texts[::2] + ["x" * 3000], texts[1::2] + texts[::6] + ["x" * 1500 + "y" + "x" * 1500]
    sides = [spark.createDataFrame([(t,) for t in side] + [(None,)], "text string") for side in (left, right)]
    got = [tuple(r) for r in one_edit_apart(*sides).collect()]
    want = {(a, b) for a in left for b in right if _apart(a, b)}
    assert want and len(got) == len(set(got)) and set(got) == want


def test_only_references_left_over(spark):
    """Made-up references: R1 is on both sides, so R2 has no near counterpart; A10 and A11 both fit A1."""
    bank = spark.createDataFrame([(r,) for r in ["R1", "A1", "A1", "INV-77", None]], "reference_number string")
    books = spark.createDataFrame([(r,) for r in ["R1", "R2X", "A10", "A11", "INV-7", "INV-7", None]], "reference_number string")
    got = {tuple(r) for r in near_references(bank, books).collect()}
    assert got == {("A1", "A10", 2, 1, False), ("A1", "A11", 2, 1, False), ("INV-77", "INV-7", 1, 2, True)}
    assert near_references(bank.limit(0), books).count() == 0


def test_hashes_are_not_gathered_in_the_driver(spark):
    """The hashes are many times the texts, so they are sorted and joined by the executors, however short the texts."""
    sides = [spark.createDataFrame([(t,)], "text string") for t in ("R1", "R2")]
    plan = one_edit_apart(*sides)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [hash" in plan
