"""Runs against a plain search over all starts and periods."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crosscheck.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, Run, collapse, find_runs, runs_of_texts
from crosscheck.llm.suffix_tree import CommonExtensions


def plain_runs(words):
    found = set()
    n = len(words)
    for period in range(1, n // MIN_REPEATS + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
                smallest = next(p for p in range(1, period + 1) if all(words[i] == words[i - p] for i in range(start + p, end)))
                if smallest == period:
                    found.add(Run(start, period, end - start))
            start = max(start + 1, end - period + 1)
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 7)), max_size=8))
def test_runs_equal_a_plain_search(pieces):
    words = [letter for piece, times in pieces for letter in piece * times]
    other = words[::-1] + ["c", "a"]
    assert runs_of_texts([words, [], other, words]) == [plain_runs(words), [], plain_runs(other), plain_runs(words)]


def test_common_extensions_equal_a_plain_comparison():
    numbers = random.Random(3)
    for size in (1, 2, 5, 60):
        text = np.array([numbers.randrange(2) for _ in range(size)])
        pairs = [(a, b) for a in range(size) for b in range(size + 1) if a != b]
        plain = [next((k for k in range(size + 1) if max(a, b) + k >= size or text[a + k] != text[b + k]), 0) for a, b in pairs]
        a, b = np.array(pairs).T
        assert CommonExtensions(text).lengths(a, b).tolist() == plain


def test_collapsing_keeps_the_first_period():
    words = "x a b a b a b a b y".split()
    assert runs_of_texts([words]) == [[Run(1, 2, 8)]]
    assert collapse(words, [Run(1, 2, 8)]) == "x a b y"


def test_odd_rows(spark):
    # Made-up texts: missing, blank, repeated, with other white space, and long.
    long = " ".join(f"w{i}" for i in range(30_000)) + " tick tock" * 30_000
    rows = [(1, None), (2, " \t\n"), (3, "go\tgo\ngo go  go go"), (3, "go\tgo\ngo go  go go"), (None, "a b c"), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"][:12]) for r in find_runs(docs).collect())
    go = (3, [(0, 1, 6)], "go")
    assert found == [(0, [], "a b c"), (1, [], ""), (2, [], ""), go, go, (4, [(30_000, 2, 60_000)], "w0 w1 w2 w3 ")]
    assert find_runs(docs.limit(0)).count() == 0
