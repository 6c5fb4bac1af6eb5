"""Removing passages that earlier documents already contain.

Texts are cut into short units at line and sentence ends and, where these are
far apart, after words that their own hashes pick. The cuts depend on the
nearest words only, so equal passages are cut alike wherever they stand. From
every unit's start on, and back from every unit's end, the fewest whole units
that hold ``min_words`` words form a block. Blocks are normalised and hashed, and digests are grouped over all
documents; wherever a block occurs again, its units go. Only the earliest
occurrence stays, and short phrases that many texts share by chance are never
touched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.workspace import materialize

MIN_WORDS = 25
#: At least one of so many words in a row ends a unit. With 6, any 50 equal words in a row share a block of 25.
LONGEST_UNIT = 6
#: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese put no spaces between words, so each character counts as one.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]+)\s*")
FULL_STOP = re.compile("[。！？]")
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def split_words(text: str) -> tuple[list[str], list[int]]:
    """Words in lower case, and how many of them stand before each line's end."""
    text = text.lower()
    if not text.isascii() and CHARACTER.search(text):
        text = FULL_STOP.sub("\\g<0>\n", CHARACTER.sub(r" \g<0> ", text))
    words, ends = [], []
    for line in text.split("\n"):
        words += line.split()
        ends.append(len(words))
    return words, ends


def unit_edges(whole: bytes, after: np.ndarray, line_ends: list[int]) -> np.ndarray:
    """Word numbers at which units start, and the number of words, from the words' bytes and the places after each word."""
    n = len(after)
    stop = ENDS_SENTENCE[np.frombuffer(whole, np.uint8)[after - 2]]
    stop[[e - 1 for e in line_ends if e]] = True
    # A word's hash is made of its last eight bytes, without those of the word before.
    last = np.ndarray(len(whole) + 1, "<u8", b" " * 8 + whole, strides=(1,))[after]
    last >>= (8 * np.maximum(8 - np.diff(after, prepend=0), 0)).astype(np.uint64)
    last = (last ^ (last >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    # The smallest of every few words in a row ends a unit: a line or sentence end if there is one, and the last of equal ones.
    order = np.where(stop, np.uint64(0), last >> np.uint64(32) << np.uint64(32)) + np.arange(n, 0, -1, dtype=np.uint64)
    least = order
    for k in range(1, min(LONGEST_UNIT, n)):
        least = np.minimum(least[:-1], order[k:])
    stop[n - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    stop[-1] = True
    return np.concatenate([[0], np.flatnonzero(stop) + 1])


def blocks(text: str, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Numbers of the first word of each block and of the word after it, and the blocks' 128-bit digests.

    Letter case and the amount of white space make no difference to a digest.
    A text of fewer than ``min_words`` words is one block, which equals no part of a longer text.
    """
    words, line_ends = split_words(text)
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    whole = " ".join([*words, ""]).encode()
    after = np.flatnonzero(np.frombuffer(whole, np.uint8) == 32) + 1
    if len(words) < min_words:
        first, end = np.array([0]), np.array([len(words)])
    else:
        edges = unit_edges(whole, after, line_ends)
        ahead = np.searchsorted(edges, edges + min_words)
        ahead = ahead[ahead < len(edges)]
        # Where a block from a start already ends, the one back from that end is the same as one of them.
        is_open = edges >= min_words
        is_open[ahead] = False
        open_ends = edges[is_open]
        back = np.searchsorted(edges, open_ends - min_words, "right") - 1
        first, end = np.concatenate([edges[: len(ahead)], edges[back]]), np.concatenate([edges[ahead], open_ends])
        order = np.lexsort([end, first])
        first, end = first[order], end[order]
    at = np.concatenate([[0], after])
    return first, end, [xxhash.xxh3_128_digest(whole[a:z]) for a, z in zip(at[first].tolist(), at[end].tolist())]


def repeated_in_text(first: np.ndarray, end: np.ndarray, digests: list[bytes]) -> list[int]:
    """Blocks that repeat an earlier block of the same text without overlapping it."""
    if len(set(digests)) == len(digests):
        return []
    earliest: dict[bytes, int] = {}
    return [i for i, d in enumerate(digests) if first[i] >= end[earliest.setdefault(d, i)]]


def cut_out(text: str, again: list[int], min_words: int = MIN_WORDS) -> tuple[str, list[dict]]:
    """The text without all blocks equal to those listed in ``again`` and those it repeats itself, and the removed spans."""
    first, end, digests = blocks(text, min_words)
    known = {digests[i] for i in again}
    cut = sorted({*repeated_in_text(first, end, digests), *(i for i, d in enumerate(digests) if d in known)})
    if not cut:
        return text, []
    gone = np.zeros(end.max() + 2, np.int64)
    np.add.at(gone, first[cut], 1)
    np.add.at(gone, end[cut], -1)
    edges = np.diff(np.concatenate([[0], np.cumsum(gone) > 0]).astype(np.int8))
    # Each word's place in the text; white space before the first word belongs to it.
    starts = [0, *np.cumsum([len(text) - len(text.lstrip()), *map(len, WORD.findall(text))])[1:].tolist()]
    spans = [{"start": starts[a], "end": starts[z]} for a, z in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))]
    kept = zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)])
    return "".join(text[a:z] for a, z in kept), spans


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed``: their spans in the original text.

    Of equal passages the one in the document with the smallest doc_id stays,
    and in one document the first. Rows with equal or without doc_id don't
    remove each other's text. All rows and other columns stay (an existing
    ``removed`` is replaced), NULL texts stay NULL, and a text all of whose
    passages occur earlier becomes empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, at, found = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = {d: i for i, d in enumerate(blocks(text, min_words)[2])}  # each digest once
                doc_ids += [doc] * len(own)
                at += own.values()
                found += own
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(at, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "h1", "h2"])

    with_id = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    digests = with_id.mapInArrow(digest, "doc_id long, at int, h1 long, h2 long")
    earliest = digests.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    earliest = materialize(earliest.where("first < last").select("h1", "h2", "first"), "repeated-passages")
    again = digests.join(earliest, ["h1", "h2"]).where("doc_id > first")
    again = again.groupBy("doc_id").agg(F.collect_set("at").alias("places")).alias("again")

    @F.pandas_udf("text string, removed array<struct<start: int, end: int>>")
    def cleaned(texts: pd.Series, again: pd.Series) -> pd.DataFrame:
        done = [(None, []) if t is None else cut_out(t, [] if a is None else list(a), min_words) for t, a in zip(texts, again)]
        return pd.DataFrame(done, columns=["text", "removed"])

    joined = docs.alias("docs").join(again, F.col("docs.doc_id") == F.col("again.doc_id"), "left")
    # As structs, so that no column of the documents can clash with an added one.
    done = joined.select(F.struct("docs.*").alias("doc"), cleaned("docs.text", "again.places").alias("clean"))
    columns = [F.col("clean.text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns if c != "removed"]
    return done.select(*columns, F.col("clean.removed").alias("removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder without the passages that earlier ones contain."""
    return drop_repeats(spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text"))
