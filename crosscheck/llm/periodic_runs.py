"""Periodic runs: stretches of text that repeat the same words over and over.

Every run contains a Lyndon word as long as its period, and that word is the
longest Lyndon word at its place, in the order of words or in the reverse order
(Bannai et al., 2017). So two candidates per word suffice; common extensions of
the text and of its reversal show in constant time how far each one repeats.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosscheck.llm.suffix_tree import CommonExtensions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run repeats its period at least this often and has at least this many words.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Texts are handled in groups of about this many words, which bounds a task's memory.
GROUP_WORDS = 100_000


class Run(NamedTuple):
    start: int
    period: int
    length: int


def following(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the places of the next smaller and of the next larger one (the length if none)."""
    n = len(values)
    smaller, larger = [n] * n, [n] * n
    falling, rising = [], []
    listed = values.tolist()
    for i, v in enumerate(listed):
        while falling and listed[falling[-1]] > v:
            smaller[falling.pop()] = i
        while rising and listed[rising[-1]] < v:
            larger[rising.pop()] = i
        falling.append(i)
        rising.append(i)
    return np.array(smaller), np.array(larger)


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs of a sequence of word numbers, by start and period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    right = CommonExtensions(words)
    at = np.arange(n)
    # The longest Lyndon word at i ends where the next smaller suffix starts.
    starts, ends = np.concatenate([at, at]), np.concatenate(following(right.rank[:n]))
    period = ends - starts
    fits = (ends < n) & (period * MIN_REPEATS <= n)
    starts, ends, period = starts[fits], ends[fits], period[fits]
    after = right.lengths(starts, ends)
    # The first such word of a run starts within its first period.
    repeats = after > period * (MIN_REPEATS - 2)
    if not repeats.any():
        return []
    starts, ends, period, after = starts[repeats], ends[repeats], period[repeats], after[repeats]
    left = CommonExtensions(words[::-1])
    # Position i of the text is position n - 1 - i of the reversal; n there is its end.
    before = left.lengths(n - starts, n - ends)
    length = before + period + after
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    found = np.unique(np.stack([starts - before, period, length], axis=1)[long], axis=0)
    return [Run(*row) for row in found.tolist()]


def repetitive_stretches(words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (from, to) outside of which no run lies.

    Within a run every three words in a row occur three times or more, at most a
    period apart, and a period is at most a quarter of the run. Words around
    other triples are left out, and the rest is looked at again stretch by
    stretch, until little falls away. ``owner`` numbers the texts.
    """
    if len(words) < MIN_WORDS:
        return []
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    triples = (mixed[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[1:-1]) * np.uint64(0x165667B19E3779F9) + mixed[2:]
    at = np.flatnonzero(owner[:-2] == owner[2:])
    # A first count in shared counters, which can keep a triple too many but loses none.
    bits = len(at).bit_length() + 2
    slots = (triples[at] + owner[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
    slots = (slots >> np.uint64(64 - bits)).astype(np.int64)
    at, sizes = stretches(at[np.bincount(slots, minlength=1 << bits)[slots] >= 3])
    before = 2 * len(at)
    while len(at) < 0.98 * before:
        before = len(at)
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((triples[at], stretch))
        place, of = at[order], stretch[order]
        same = (triples[place][1:] == triples[place][:-1]) & (of[1:] == of[:-1])
        near = same & (np.diff(place) <= (sizes[of[1:]] + 2) // MIN_REPEATS)
        linked = np.zeros(len(at), bool)
        linked[1:] |= near
        linked[:-1] |= near
        at, sizes = stretches(np.sort(place[linked]))
    ends = np.cumsum(sizes)
    return list(zip(at[ends - sizes].tolist(), (at[ends - 1] + 3).tolist()))


def stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of triples in rows long enough for a run, and the length of each row.

    The triples of two texts are never neighbours, since none spans both.
    """
    sizes = np.diff(np.flatnonzero(np.diff(at, prepend=-2) != 1), append=len(at))
    long = sizes >= MIN_WORDS - 2
    return at[np.repeat(long, sizes)], sizes[long]


def runs_of_texts(texts: list[list[str]]) -> list[list[Run]]:
    """The runs of each text, given as a list of words."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    owner, offsets = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    out: list[list[Run]] = [[] for _ in texts]
    for a, b in repetitive_stretches(words, owner):
        text = int(owner[a])
        shift = a - int(offsets[text])
        out[text] += [Run(r.start + shift, r.period, r.length) for r in runs_of(words[a:b])]
    return [sorted(runs) for runs in out]


def collapse(words: list[str], runs: list[Run]) -> str:
    """The text with each run cut down to its first period."""
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run.start + run.period : run.start + run.length] = False
    return " ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def groups(texts: list[str | None]) -> Iterator[list[list[str]]]:
    group, size = [], 0
    for text in texts:
        words = WORD.findall(text or "")
        if group and size + len(words) > GROUP_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    yield group


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the key, ``runs`` (start, period, length; by start, then period) and the ``collapsed`` text.

    A run is a stretch of at least MIN_WORDS words that repeats its smallest
    period MIN_REPEATS times or more and cannot be extended. Words are divided
    by ASCII white space and numbered from 0; ``collapsed`` joins the words that
    are in no run after its first period by one space. NULL and empty texts have
    no runs and collapse to an empty text. Rows are handled one by one, so
    repeated rows and missing keys stay as they are; other columns are left out.
    """
    plain = docs.select(docs[key].alias(key), docs[text].alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups(batch.column(1).to_pylist()):
                runs = runs_of_texts(group)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(group)),
                        pa.array([[r._asdict() for r in of_text] for of_text in runs], RUNS),
                        pa.array([collapse(words, of_text) for words, of_text in zip(group, runs)], pa.string()),
                    ],
                    [key, "runs", "collapsed"],
                )
                done += len(group)

    kind = plain.schema[key].dataType.simpleString()
    return plain.mapInArrow(search, f"`{key}` {kind}, runs array<struct<start:long,period:long,length:long>>, collapsed string")
