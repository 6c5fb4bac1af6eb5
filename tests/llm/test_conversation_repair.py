"""Repairs against trying every way to edit a conversation."""

import hashlib
import random
import re

from crosscheck.llm.conversation_repair import repair_conversations, summarize_repairs

SOUND = re.compile("(s?(ua)+)?")


def every_repair(rows):
    """(cost, audit, repaired lines) of all ways to edit up to two inserted turns before each row."""
    ways = [(0, "", ())]
    seen = set()
    for _, role, text in [*rows, (None, None, None)]:
        for _ in range(2):
            ways += [(c + 5, a + "I", (*t, f"{r}:")) for c, a, t in ways for r in ("user", "assistant") if not a.endswith("II")]
            ways = list(dict.fromkeys(ways))
        if role is None:
            break
        last = text.strip(" \t\n\v\f\r")[-1:]
        extra = 0 if last in set(".!?") else 5
        longer = [(c + 2, a + "D", t) for c, a, t in ways]
        if last and (role, text) not in seen:
            longer += [(c + extra, a + "K", (*t, f"{role}:{text}")) for c, a, t in ways]
            longer += [(c + 1 + extra, a + "R", (*t, f"{r}:{text}")) for c, a, t in ways for r in ("user", "assistant")]
        seen.add((role, text))
        ways = longer
    return min(w for w in ways if SOUND.fullmatch("".join(line[0] for line in w[2])))


def test_cheapest_edits(spark):
    # Made-up turns with every kind of fault.
    numbers = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", " "], ["Yes.", "No?", "cut off", " ", "Fine! "]
    talks = {i: sorted((t, numbers.choice(roles), numbers.choice(texts)) for t in range(numbers.randint(1, 3))) for i in range(60)}
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS fault", "2 AS choices")
    found = {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"]) for r in summarize_repairs(repair_conversations(turns)).collect()}
    for i, talk in talks.items():
        cost, audit, lines = every_repair(talk)
        assert found[i] == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), talk


def test_odd_rows(spark):
    # Made-up turns: missing values, repeated rows, ids beyond 2**53 and a long conversation.
    big = 2**60 + 1
    rows = [(big, 1, "user", "Hi."), (big - 1, None, "user", "Hi."), (None, 3, None, None), (big, 4, "assistant", "Yes."), (big, 4, "assistant", "Yes.")]
    rows += [(7, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in summarize_repairs(repair_conversations(turns)).collect()}
    assert (found[big]["audit"], found[big]["gaps"], found[big]["duplicate"], found[big]["cost"]) == ("KKD", 2, 1, 2)
    assert (found[big - 1]["audit"], found[big - 1]["gaps"]) == ("D", 0)
    assert (found[None]["audit"], found[None]["blank"]) == ("D", 1)
    assert found[7]["audit"] == "K" * 25_000 and found[7]["illegal"] == 0
    assert summarize_repairs(repair_conversations(turns.limit(0))).count() == 0


def test_one_shuffle(spark):
    turns = spark.range(10).selectExpr("id AS conv_id", "id AS turn", "'user' AS role", "'Hi.' AS text")
    repaired = repair_conversations(turns)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
