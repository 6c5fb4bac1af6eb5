"""Toxicity scores from hashed word n-grams.

A logistic regression over words, word pairs and skip-pairs is fitted by
FTRL-proximal on a bounded sample of labelled documents. Its L1 term leaves a
few hundred non-zero weights, small enough to travel with every task, and all
documents are scored where they lie, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.llm.words import FtrlProximal, LinearModel, WordCodes, ngram_buckets, sigmoid, word_hash

BITS = 20
REJECT_AT = 0.3


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from; a NULL id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, epochs: int = 5, **rates) -> LinearModel:
    """Fit the scorer on at most ``max_rows`` labelled documents that are not held out.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic; other columns
    are not looked at. The sample takes the lowest hashes of doc_id, so it is
    the same in every run. Rows without id, text or label teach nothing; an id
    labelled twice counts as toxic if either label says so. Without any
    labelled row the model scores everything 0.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .withColumn("rank", F.xxhash64("doc_id"))
        .orderBy("rank", "doc_id")
        .limit(max_rows)
    )
    # At most max_rows rows of three numbers are broadcast.
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(known), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(word_hash)
        for batch in batches:
            found = [np.unique(ngram_buckets(t, codes, BITS)).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank"), batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["rank", "toxic", "features"]
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            lists = batch.column("features")
            flat, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
            keys = zip(batch.column("rank").to_pylist(), batch.column("toxic").to_pylist())
            rows += [(rank, y, flat[a:b]) for (rank, y), a, b in zip(keys, ends[:-1], ends[1:])]
        rows.sort(key=lambda r: (r[0], r[1], r[2].size))
        learner = FtrlProximal(BITS, **({"alpha": 1.0, "beta": 1.0, "l1": 8.0, "l2": 1.0} | rates))
        for _ in range(epochs if rows else 0):
            for _, y, at in rows:
                learner.learn(at, 1.0, y)
        m = learner.model()
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *m.index.tolist()], pa.int32()), pa.array([m.bias, *m.weight.tolist()], pa.float64())], ["i", "w"]
            )

    fitted = (
        sample.mapInArrow(features, "rank long, toxic double, features array<int>")
        .repartition(1)
        .mapInArrow(fit, "i int, w double")
        .collect()
    )
    weights = {r["i"]: r["w"] for r in fitted}
    bias = weights.pop(-1, -np.inf)
    return LinearModel(BITS, np.array(list(weights), np.int64), np.array(list(weights.values()), np.float32), bias)


def score(text: Column, model: LinearModel) -> Column:
    """Probability that a text is toxic; each distinct feature of the whole text counts once. NULL reads as empty."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight, codes = model.dense(), WordCodes(word_hash)
        for texts in batches:
            out = np.empty(len(texts))
            for i, t in enumerate(texts):
                at = ngram_buckets(t or "", codes, BITS)
                at = np.unique(at[weight[at] != 0])
                out[i] = sigmoid(float(weight[at].sum()) + model.bias)
            yield pd.Series(out)

    return toxicity(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.3 on) for every row of ``docs``.

    Repeated rows are scored each; an empty table gives an empty result.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.3, with all their columns."""
    return docs.where(score(F.col("text"), train(docs, labels)) < REJECT_AT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder with a model learnt from its labels."""
    return score_documents(*(spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")))
