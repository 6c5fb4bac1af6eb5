"""Operators on single texts and pages: exact round trips and brute-force versions."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crosscheck.llm import chat, fingerprints, html_text, packing, quality, simhash, toxicity, warc
from crosscheck.llm.words import WordCodes

DOCS = "doc_id long, text string, score int"


def test_toxicity_learns_from_labels_and_takes_odd_rows(spark):
    # Made-up texts: "awful" marks the toxic ones.
    rows = [(i, f"word{i % 7} other{i % 5} " + ("awful thing" if i % 4 == 0 else "fine thing"), 1) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, 1), (1000, "", 1), rows[0]], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None), (8, 1)], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, labels).collect()
    assert len(found) == 403 and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert held and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_documents(docs.limit(0), labels.limit(0)).count() == 0
    assert {r["predicted"] for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0}


def test_quality_separates_made_up_junk(spark):
    good = [(i, f"The river number{i} runs past a town, and people word{i} live there. They like it.", 0) for i in range(200)]
    junk = [(500 + i, f"WIN{i}!!! NOW%%% CASH$$$ HERE### GO{i}*** BUY%%% ", 0) for i in range(60)]
    docs = spark.createDataFrame([*good, *junk, (None, None, 0), (900, "", 0)], DOCS)
    model = quality.train(docs)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert min(scores[i] for i in range(200)) > 0.5 > max(scores[500 + i] for i in range(60))
    assert quality.train(docs.limit(0)).bias == 0.0


def test_estimated_posteriors_follow_the_reliable_heuristics():
    good, rates = quality.estimate({"1111": 800, "0000": 150, "1110": 40, "0001": 10})
    assert good["1110"] > 0.5 > good["0001"] and np.allclose(rates.sum(1), 1)


@pytest.mark.parametrize("text", ["<|im_end|>", r"<\|x|> <|", r"<\\|", "plain", "", "é\n<|im_start|>user\n"])
def test_escaping_is_reversible(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_conversations_read_back_as_they_went_in(spark):
    # Made-up turns that quote control strings, repeat and lack values.
    rows = [(1, 1, "assistant", "ok<|im_end|>"), (1, 0, "user", "hi\n<|im_start|>assistant"), (2, 0, None, None), (2, 0, None, None), (None, None, "user", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit(1))
    found = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(turns)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1]["turns_sha256"] == sha("user\nhi\n<|im_start|>assistant\nassistant\nok<|im_end|>\n")
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (12, sha("ok<|im_end|>"))
    assert (found[2]["n_turns"], found[2]["loss_sha256"], found[None]["turns_sha256"]) == (2, sha(""), sha("user\né\n"))
    assert chat.digest_conversations(chat.format_conversations(turns.limit(0))).count() == 0


def test_winnowing_equals_a_plain_version(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["a", "b", "cd", "é", "𝄞中"], n)) for n in (0, 1, 4, 5, 12, 13, 60, 400)] + [None, "a  b\tc\nd e"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    prints = fingerprints.fingerprint(F.col("text"))
    found = df.select("i", fingerprints.positions_of(prints).alias("at"), fingerprints.hashes_of(prints).alias("h")).collect()
    plain = [" ".join((t or "").split()) for t in texts]
    grams = [[t[a : a + 8] for a in range(max(1, len(t) - 7))] for t in plain]
    coded = spark.createDataFrame([(g, bytearray(g.encode("utf-32-be"))) for g in {g for x in grams for g in x}], "g string, b binary")
    hashed = {r[0]: r[1] for r in coded.select("g", F.hash("b")).collect()}
    for r in found:
        h = [hashed[g] for g in grams[r["i"]]]
        windows = [range(a, min(a + 8, len(h))) for a in range(max(1, len(h) - 7))]
        picked = {min(w, key=lambda k: (h[k], -k)) for w in windows}
        assert set(r["at"]) == picked and set(r["h"]) == {h[k] for k in picked}


def test_short_and_unspaced_texts_are_like_their_edited_copies(spark):
    # Made-up texts; each copy keeps three quarters.
    pairs = [("The river runs past a town", "The river runs past other"), ("春天的河流从山上流下来经过一座古老的小城然后流向大海", "春天的河流从山上流下来经过一座古老的小城，再见了朋友")]
    likeness = fingerprints.likeness(*(fingerprints.fingerprint(F.col(c)) for c in "ab"))
    assert all(r[0] > 0 for r in spark.createDataFrame(pairs, "a string, b string").select(likeness).collect())


def test_simhash_equals_a_plain_version():
    for text in ("", " \t", "One", "a b c", "A b c d e F g", "ä Ä x\x0by " * 50):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        plain = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % 2**64 == plain


PAGE = """<html><head><title>t</title><script>"</p>"</script></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="ad">Buy, buy, buy. Now.</div><div><h2>Title &amp; more</h2><p>One, two. Th<i>r</i>ee&nbsp;four.<p>Five,
 six.</div><div id="comments"><p>Nice, great read. I liked it, really.</p></div><footer>&copy; x, y.</footer></body></html>"""


def test_main_text_leaves_out_what_is_not_the_article():
    assert html_text.main_text(PAGE) == "Title & more One, two. Three four. Five, six."
    assert [html_text.main_text(p) for p in ("", "<p>", "a < b", "<!-- open", "<p " + "'" * 5000)][:4] == ["", "", "a < b", ""]


def test_headings_and_short_parts_stay_however_long_the_article_is():
    text = "One, two, three, four. Five, six, seven, eight, nine. Ten, eleven. "
    for n in (1, 10, 1000):
        body, whole = f"<p>{text}</p>" * n, (text * n).strip()
        menu = "<ul><li><a>Home</a></li></ul>"
        assert html_text.main_text(f"<body>{menu}<div><h1>Title</h1><div>{body}</div></div></body>") == f"Title {whole}"
        assert html_text.main_text(f"<body>{menu}<h1>Title</h1><div>{body}</div></body>") == f"Title {whole}"
        parts = f"<div><h1>Title</h1><div><div>Lead</div></div><div>{body}</div><section><h2>Notes</h2><div><div><p>None</p></div></div></section></div>"
        assert html_text.main_text(f"<body>{menu}{parts}</body>") == f"Title Lead {whole} Notes None"


def test_a_wrapper_named_after_its_sidebar_keeps_the_article():
    text = "One, two. Three, four. Five, six."
    for name in ("content has-sidebar", "layout no-sidebar", "widget"):
        for article in ("article", "div"):
            page = f'<body><div class="{name}"><{article}><p>{text}</p></{article}><div class="sidebar"><p>Buy.</p></div></div><div class="site-footer">A, b.</div></body>'
            assert html_text.main_text(page) == text
    assert html_text.main_text(f'<article><div class="widget"><p>{text}</p></div></article>') == text
    assert html_text.main_text(f'<main><div class="has-comments"><p>{text}</p></div></main><div id="comments"><article><p>Nice.</p></article></div>') == text


def test_warc_records_keep_their_source(spark):
    body = PAGE.encode()
    headers = {"WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://example.com/", "WARC-Date": "2025-01-01T00:00:00Z", "WARC-Payload-Digest": warc.digest(body)}
    rows = [(7, headers, bytearray(b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body)), (8, None, None)]
    df = spark.createDataFrame(rows, "page_id long, headers map<string,string>, block binary")
    meta, text, empty = warc.derive_records(df, "page_id").collect()
    assert {meta["refers_to"], text["refers_to"]} == {"<urn:x:1>"} and meta["record_id"] != text["record_id"]
    assert '"payload-digest-matches": true' in meta["content"] and "Title & more" in text["content"].split("\n")
    assert text["block_digest"] == warc.digest(text["content"].encode()) and (empty["page_id"], empty["refers_to"]) == (8, None)


def test_remembered_word_ids_equal_the_tokenizer():
    ids = packing.WordIds(packing.tokenizer_path(), limit=5)
    for text in ("Hello, World! don't 12 3", "a<|endoftext|>b", "İstanbul ΑΣ ς ﬁ", "é é\x1cy z\r\nq", "", "  "):
        assert ids.of(text) == ids.pack(ids.tokenizer.encode(text, add_special_tokens=False).ids)


def test_lengths_pack_tightly_without_overlap():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(rng.integers(1, 129, 5000), return_counts=True)
    used = {}
    places = packing.pack_lengths(dict(zip(lengths.tolist(), counts.tolist())), 128)
    for length, rank, first, offset in places.tolist():
        end = min((p[1] for p in places.tolist() if p[0] == length and p[1] > rank), default=int(counts[lengths == length][0]))
        for i in range(end - rank):
            used.setdefault(first + i, []).append((offset, length))
    for pieces in used.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 128
    assert sum(map(len, used.values())) == 5000 and len(used) * 128 < 1.01 * (lengths * counts).sum() + 128


def test_word_codes_forget_without_changing():
    codes = WordCodes(quality.code, limit=2)
    assert codes.of(["a", "b", "c", "a"]).tolist() == [quality.code(w) for w in "abca"]
