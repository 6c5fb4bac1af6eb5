"""Operators across documents, against brute force on small made-up corpora."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from crosscheck.llm import decontamination, packing, passages, simhash
from crosscheck.llm.components import connected_components

DOCS = "doc_id long, text string, count int"


def corpus(seed=3, n=120):
    """Texts over few words with copies, near copies, empty, missing and repeated rows."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("red blue green old new tall".split()) + str(rng.randrange(9)) for _ in range(rng.choice((1, 5, 80, 200)))) for _ in range(n)]
    texts += [texts[0]] * 30 + [t.replace("red1", "red2", 1) for t in texts[:40]] + ["", None, " "]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[5], 0)]


def test_components_are_exact(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(1, 1), (None, 3)]
    links = simhash.Links(500)
    pairs = np.array([e for e in edges if e[0] is not None])
    links.add(pairs[:, 0], pairs[:, 1])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: links.root[n] for e in edges if None not in e and e[0] != e[1] for n in e}


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAVES", 8)
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rows = corpus()
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    prints = {r["doc_id"]: r["fp"] % 2**64 for r in got if r["doc_id"] is not None}
    ids = sorted(prints)
    links = simhash.Links(len(ids))
    near = [(i, j) for i, a in enumerate(ids) for j in range(i) if (prints[a] ^ prints[ids[j]]).bit_count() <= 4]
    links.add(*np.array(near).T)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == {a: ids[links.root[i]] for i, a in enumerate(ids)}
    kept = simhash.keep_one_each(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "count"]
    assert kept.where("doc_id IS NOT NULL").select("doc_id").distinct().count() == len({int(r) for r in links.root})
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_contamination_equals_brute_force(spark):
    rows = corpus()
    items = [(1, " ".join(rows[2][1].split()[3:30]) or "red1"), (2, "Red1!"), (3, None), (4, "..."), (None, rows[7][1]), (5, "never seen words"), (1, "red1")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    want = []
    for doc, text, _ in rows:
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want.append((doc, len(w), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_items(docs, benchmark).collect()), key=str) == sorted(want, key=str)
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(not w[4] for w in want)
    assert decontamination.find_items(docs.limit(0), benchmark.limit(0)).count() == 0


def sentences(seed, n):
    rng = random.Random(seed)
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(8)) + "." for _ in range(n))


def test_repeated_passages_go_and_all_else_stays(spark):
    passage, short = sentences(1, 8), "All rights reserved."
    texts = {1: f"{sentences(2, 5)} {passage} {sentences(3, 2)}", 2: f"{sentences(4, 3)}\n{passage.upper()} {sentences(5, 3)} {short}", 3: f"{short}\n{sentences(6, 9)}", 4: passage, 5: None, 6: "", 7: f"{sentences(7, 5)} {sentences(8, 2)} {sentences(7, 5)}"}
    docs = spark.createDataFrame([*((i, t, 0) for i, t in texts.items()), (None, passage, 0)], DOCS).withColumn("removed", F.lit(0))
    got = {r["doc_id"]: r for r in passages.drop_repeats(docs).collect()}
    assert [got[i]["text"] for i in (1, 3, 5, 6, None)] == [texts[1], texts[3], None, "", passage]
    assert got[2]["text"] == f"{sentences(4, 3)}\n{sentences(5, 3)} {short}" and got[4]["text"] == ""
    assert got[7]["text"] == f"{sentences(7, 5)} {sentences(8, 2)} "
    (span,) = got[2]["removed"]
    assert texts[2][span["start"] : span["end"]].strip() == passage.upper()
    assert passages.drop_repeats(docs.limit(0)).count() == 0


def test_a_passage_inside_long_sentences_is_found_wherever_it_starts():
    words = lambda seed, n: sentences(seed, n).replace(".", "")
    for seed in range(100, 130):
        passage = words(seed, 10)
        first, second = f"{words(2, 4)} {passage} {words(3, 5)}", f"{words(4, 1)}  {passage.title()} {words(5, 6)}."
        known = set(passages.blocks(first)[2])
        text, spans = passages.cut_out(second, [i for i, d in enumerate(passages.blocks(second)[2]) if d in known])
        assert all(second[s["start"] : s["end"]].strip() in passage.title() for s in spans)
        left = set(text.split()) & set(passage.title().split())
        assert words(4, 1) in text and words(5, 6) in text and len(left) < passages.MIN_WORDS
    assert len(passages.cut_out("again " * 500, [])[0].split()) <= 2 * passages.MIN_WORDS


def without_known(first, second):
    """What is left of the second text when the first is known."""
    known = set(passages.blocks(first)[2])
    return passages.cut_out(second, [i for i, d in enumerate(passages.blocks(second)[2]) if d in known])[0]


def test_every_run_of_fifty_words_is_found():
    # Made-up words in sentences of any length; the run starts and stops anywhere in them.
    rng = random.Random(9)
    words = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(10 ** rng.randrange(1, 6))}" + "." * (rng.random() < 0.06) for _ in range(n)]
    for _ in range(2000):
        run = words(50)
        first, second = (" ".join([*words(rng.randrange(40)), *run, *words(rng.randrange(40))]) for _ in range(2))
        assert len(without_known(first, second)) < len(second)


def test_a_repeated_text_goes_to_its_last_word():
    rng = random.Random(10)
    for n in (*range(1, 90), 500):
        text = " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10 ** rng.randrange(1, 6))}" + "." * (rng.random() < 0.1) for _ in range(n))
        assert without_known(text, f" {text.upper()}\n") == ""
        if n >= 25:
            assert without_known(f"Before that. {text}. And after.", f"Other start. {text}. Other end.") == "Other start. Other end."
    assert without_known("One two three. " * 9, "One two three.") == "One two three."


def test_characters_count_where_words_have_no_spaces():
    # Made-up strings of Chinese characters.
    rng = random.Random(11)
    signs = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    text = signs(80)
    assert without_known(text, text) == ""
    start, end = signs(30), signs(30)
    assert without_known(f"{signs(9)}。{text}。{signs(9)}", f"{start}。{text}。{end}") == f"{start}。{end}"


def test_packed_pieces_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_ROWS", 20)
    rows = corpus()
    got = packing.pack_documents(spark.createDataFrame(rows, DOCS).withColumn("offset", F.lit(9)), capacity=64).collect()
    ids, documents, sequences = packing.WordIds(packing.tokenizer_path()), {}, {}
    for r in got:
        documents.setdefault(r["doc_id"], {})[r["start"]] = bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text, _ in rows:
        assert b"".join(documents[doc][s] for s in sorted(documents[doc])) == ids.of(text or "") + ids.pack([1])
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).count() == 0
