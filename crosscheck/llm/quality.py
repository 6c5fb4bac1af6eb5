"""Text quality without hand labels.

Simple heuristics each vote good, bad or nothing on a document. How often they
agree tells how reliable each is: expectation-maximisation over the counts of
vote patterns estimates every heuristic's accuracy and each pattern's
probability of being good. Those posteriors then teach a linear scorer over
hashed word shapes, which also judges documents on which the heuristics are
silent or split.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.llm.words import PAIR, FtrlProximal, LinearModel, WordCodes, buckets, sigmoid, word_hash

BITS = 16
KEEP_FROM = 0.5
GOOD, BAD, SILENT = 1, 0, 2
#: Measure, the bound on its good side and the bound on its bad side; between them the heuristic is silent.
HEURISTICS = (
    ("symbols", 0.08, 0.15),  # share of characters that are neither letters, digits nor white space
    ("capitals", 0.15, 0.5),  # share of letters that are upper case
    ("repeats", 0.05, 0.2),  # share of words equal to the word before
    ("same_pairs", 0.3, 0.6),  # share of neighbouring word pairs seen before in the text
    ("top_word", 0.1, 0.2),  # share of the most frequent word beyond its first ten occurrences
    ("decorated", 0.1, 0.5),  # share of words with several marks after a letter, or marks inside
    ("lone_marks", 0.02, 0.1),  # share of words without any letter or digit
)
DECORATED = re.compile(r"\w[^\w\s]{2,}|\w[^\w\s'’-]\w")
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
#: Where a word's code keeps the hash of its shape.
SHAPE = np.uint64(0xFFFFFFFC)


def case(letters: str) -> str:
    return "a" if not letters[0].isupper() else "A" if len(letters) > 1 and letters.isupper() else "Aa"


def code(word: str) -> int:
    """A hash of the word above one of its shape and two flags.

    The shape has each run of letters or digits replaced by its kind and keeps
    all marks. The lowest bit says that the word is decorated, the next that it
    has no letter or digit.
    """
    if word.isalpha():
        shape, flags = case(word), 0
    elif word[:-1].isalpha() and word[-1] in ".,":
        shape, flags = case(word[:-1]) + word[-1], 0
    else:
        shape = DIGITS.sub("0", LETTERS.sub(lambda m: case(m[0]), word))[:8]
        flags = bool(DECORATED.search(word)) | 2 * (not any(map(str.isalnum, word)))
    return word_hash(word) & ~0xFFFFFFFF | word_hash(shape) & int(SHAPE) | flags


def measures(text: str, words: WordCodes) -> list[float]:
    """The heuristics' measures; a text without words is bad by all of them. ``words`` remembers ``code``."""
    split = text.split()
    if not split:
        return [1.0] * len(HEURISTICS)
    chars = np.frombuffer("".join(split).encode("utf-32-le"), np.uint32)
    kinds = np.bincount(np.minimum(chars, 128), minlength=129)
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    codes, n = words.of(split), len(split)
    pairs = codes[:-1] * PAIR + codes[1:]
    return [
        (kinds[:128].sum() - upper - lower - digits) / len(chars),
        upper / max(1, upper + lower),
        (codes[1:] == codes[:-1]).sum() / n,
        1 - len(np.unique(pairs)) / max(1, n - 1) if n > 1 else 0.0,
        max(0, np.unique(codes, return_counts=True)[1].max() - 10) / n,
        (codes & np.uint64(1)).sum() / n,
        (codes & np.uint64(2)).sum() / 2 / n,
    ]


def vote(text: str, words: WordCodes) -> str:
    """One digit per heuristic: 1 good, 0 bad, 2 silent."""
    found = zip(measures(text, words), HEURISTICS)
    return "".join(str(GOOD if x <= good else BAD if x >= bad else SILENT) for x, (_, good, bad) in found)


def estimate(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Probability of good per vote pattern, and per heuristic how classes 0 and 1 vote.

    Heuristics count as independent given the true class. Every pattern starts
    from its majority; since good is what most heuristics call good, the two
    classes can't swap.
    """
    votes = np.array([[int(v) for v in p] for p in patterns])
    n = np.array(list(patterns.values()), float)
    good = ((votes == GOOD).sum(1) + 1) / ((votes != SILENT).sum(1) + 2)
    for _ in range(rounds):
        weight = np.stack([n * (1 - good), n * good])
        cast = np.stack([[(w[:, None] * (votes == v)).sum(0) + 0.5 for v in (0, 1, 2)] for w in weight])
        rates = cast / cast.sum(1, keepdims=True)  # class, vote, heuristic
        log = np.stack([np.log(rates[c][votes, np.arange(votes.shape[1])]).sum(1) + np.log(weight[c].sum() + 0.5) for c in (0, 1)])
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return dict(zip(patterns, good.tolist())), rates


def features(text: str, words: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of word shapes, pairs of neighbouring shapes and repeated words, each with its share of the text."""
    codes = words.of(text.split())
    s = codes & SHAPE
    again = np.full(int((codes[1:] == codes[:-1]).sum()), 7, np.uint64)
    at, n = np.unique(buckets(np.concatenate([s, s[:-1] * PAIR + s[1:], again]), BITS), return_counts=True)
    return at, n / max(1, len(codes))


def train(docs: DataFrame, max_rows: int = 12_000, epochs: int = 5) -> LinearModel:
    """Estimate the heuristics on all documents and fit the scorer on at most ``max_rows`` of them.

    The sample takes the lowest hashes of doc_id and text. Without documents
    the model scores everything 0.5.
    """

    @F.pandas_udf("string")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordCodes(code)
        for texts in batches:
            yield pd.Series([vote(t or "", words) for t in texts], dtype=object)

    # At most 3 ** len(HEURISTICS) patterns come back.
    patterns = {r["votes"]: r["count"] for r in docs.select(votes("text").alias("votes")).groupBy("votes").count().collect()}
    if not patterns:
        return LinearModel(BITS, np.array([], np.int64), np.array([], np.float32), 0.0)
    good, _ = estimate(patterns)
    ranked = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("rank"))
    chosen = ranked.orderBy("rank").limit(max_rows).select("rank").distinct()  # at most max_rows numbers are broadcast
    sample = docs.select(F.xxhash64("doc_id", "text").alias("rank"), "text").join(F.broadcast(chosen), "rank")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCodes(code)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [features(t, words) for t in texts]
            target = pa.array([good[vote(t, words)] for t in texts], pa.float64())
            at, x = (pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64())))
            yield pa.RecordBatch.from_arrays([batch.column("rank"), target, at, x], ["rank", "y", "at", "x"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(r.values()) for batch in batches for r in batch.to_pylist()]
        rows = [(rank, y, np.array(at, np.int64), np.array(x)) for rank, y, at, x in sorted(rows, key=lambda r: r[:2])]
        learner = FtrlProximal(BITS, alpha=1.0, beta=1.0, l1=0.5, l2=0.1)
        for _ in range(epochs):
            for _, y, at, x in rows:
                learner.learn(at, x, y)
        m = learner.model()
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *m.index.tolist()], pa.int32()), pa.array([m.bias, *m.weight.tolist()], pa.float64())], ["i", "w"]
        )

    prepared = sample.mapInArrow(prepare, "rank long, y double, at array<long>, x array<double>")
    weights = {r["i"]: r["w"] for r in prepared.repartition(1).mapInArrow(fit, "i int, w double").collect()}
    bias = weights.pop(-1)
    return LinearModel(BITS, np.array(list(weights), np.int64), np.array(list(weights.values()), np.float32), bias)


def score(text: Column, model: LinearModel) -> Column:
    """Probability that a text is good; NULL reads as empty."""

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight, words = model.dense(), WordCodes(code)
        for texts in batches:
            out = np.empty(len(texts))
            for i, t in enumerate(texts):
                at, x = features(t or "", words)
                out[i] = sigmoid(float(weight[at] @ x) + model.bias)
            yield pd.Series(out)

    return quality(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, score and keep for every document of a folder."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return docs.select("doc_id", score(F.col("text"), train(docs)).alias("score")).withColumn("keep", F.col("score") >= KEEP_FROM)
