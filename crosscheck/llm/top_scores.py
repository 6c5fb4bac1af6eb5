"""Exact top-k search by inner product.

Every query is scored against every candidate, block by block. No score is
stored: a first round counts each query's scores in a coarse histogram, which
shows the bin that holds its k-th highest score. Further rounds count within
that bin until the score itself is known. A last round keeps the scores that
reach it. Histograms add up over blocks, so no task sees more than one block of
queries and one of candidates.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscheck.workspace import materialize

#: Vectors in a block, and queries scored at once within a task.
BLOCK, SLICE = 4096, 256
#: Each round narrows a query's range of scores by this many bits.
ROUND_BITS = 12
#: Scores beyond this count as this.
LARGEST = 2**61
PACKED = "block long, size int, ids array<long>, numbers binary, longest double"


def packed(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Blocks of up to BLOCK vectors of one length, their components rounded down to whole numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}
        done = TaskContext.get().partitionId() << 32

        def block(size):
            ids, rows = kept.pop(size)
            numbers = np.concatenate(rows)
            longest = float(np.sqrt((numbers**2).sum(1)).max())
            values = [[done], [size], [ids], [numbers.tobytes()], [longest]]
            kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.float64())
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], ["block", "size", "ids", "numbers", "longest"])

        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths())
            keys = batch.column(0).to_pylist()
            values, cuts = np.asarray(batch.column(1).flatten()), np.concatenate([[0], np.cumsum(sizes)])
            for i in range(batch.num_rows):
                size = int(sizes[i])
                ids, rows = kept.setdefault(size, ([], []))
                ids.append(keys[i])
                rows.append(values[None, cuts[i] : cuts[i + 1]])
                if len(ids) == BLOCK:
                    yield block(size)
                    done += 1
        for size in list(kept):
            yield block(size)
            done += 1

    whole = F.transform(vector, lambda x: F.floor(x.cast("double")).cast("double"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), whole.alias("v"))
    # Small partitions are read together, so that blocks fill up.
    return rows.coalesce(1 + rows.count() // BLOCK).mapInArrow(pack, PACKED)


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def scores(queries: pd.DataFrame, candidates: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the queries with their scores; the last array marks candidates that share the query's id."""
    size = int(queries["size"][0])
    q, c = (np.frombuffer(b.numbers[0], np.float64).reshape(-1, size) for b in (queries, candidates))
    q_ids, c_ids = np.asarray(queries.ids[0]), np.asarray(candidates.ids[0])
    for start in range(0, len(q), SLICE):
        part = slice(start, start + SLICE)
        yield part, np.clip(q[part] @ c.T, -LARGEST, LARGEST).astype(np.int64), q_ids[part, None] == c_ids


def histogram(found: np.ndarray, own: np.ndarray, low: np.ndarray, need: np.ndarray, shift: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, bins and counts of the scores within each query's range of ``2**bits`` bins.

    Bins below those that hold the highest ``need`` scores of this block alone
    cannot hold the k-th highest of all, so they are left out.
    """
    bins = (found - low[:, None]) >> shift
    counted = (bins >= 0) & (bins < 1 << bits) & ~own
    flat = (np.arange(len(found))[:, None] << bits) + bins
    counts = np.bincount(flat[counted], minlength=len(found) << bits).reshape(len(found), -1)
    above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
    rows, at = np.nonzero((counts > 0) & (above < need[:, None]))
    return rows, at, counts[rows, at]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products among ``vectors``: query_id, rank, <key> and score.

    Components are rounded down to whole numbers first, so scale them before.
    Equal scores go by the smaller key. A query is not scored against rows with
    its own key; vectors of another length than the query's are no candidates.
    Fewer than ``k`` candidates are all returned. Vectors that are NULL, empty or
    hold NULL, NaN or infinite components take no part. Repeated candidates count
    each; of queries with one key the smallest vector counts. Scores are exact up
    to 2**53.
    Other columns are ignored.
    """
    candidates = materialize(packed(vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()), key, vector), "candidate-blocks")
    asked = queries.where(usable(F.col(vector)) & F.col(key).isNotNull()).groupBy(key).agg(F.min(vector).alias(vector))
    asked = materialize(packed(asked, key, vector), "query-blocks")

    # One number per block of vectors.
    blocks = {name: [r.block for r in side.select("block").collect()] for name, side in (("c", candidates), ("q", asked))}
    longest = [side.agg(F.max("longest")).first()[0] or 0.0 for side in (candidates, asked)]
    bound = int(min(longest[0] * longest[1], LARGEST - 1)) + 1
    state = asked.select(F.explode("ids").alias("query_id")).select("query_id", F.lit(-bound).alias("low"), F.lit(k).alias("need"))

    def pairs(bounds: DataFrame, work, schema: str) -> DataFrame:
        """``work`` on each pair of a query block and a candidate block of vectors of one length."""
        limits = asked.select("block", F.posexplode("ids").alias("place", "query_id")).join(bounds, "query_id")
        limits = limits.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "low", "need"))).alias("limits"))
        limits = limits.select("block", "limits.low", "limits.need")
        left = asked.join(limits, "block").withColumn("other", F.explode(F.lit(blocks["c"]).cast("array<long>")))
        right = candidates.withColumn("other", F.explode(F.lit(blocks["q"]).cast("array<long>")))

        def both(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(queries) and len(found) and queries["size"][0] == found["size"][0]:
                low, need, ids = (np.asarray(queries[name][0]) for name in ("low", "need", "ids"))
                out = [work(ids[part], found.ids[0], s, own, low[part], need[part]) for part, s, own in scores(queries, found)]
            return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

        return left.groupBy("block", "other").cogroup(right.groupBy("other", "block")).applyInPandas(both, schema)

    bits = (2 * bound).bit_length()
    while bits > 0:
        shift = max(0, bits - ROUND_BITS)

        def count(ids, _, found, own, low, need, shift=shift, width=bits - shift):
            rows, bins, counts = histogram(found, own, low, need, shift, width)
            return pd.DataFrame({"query_id": ids[rows], "bin": bins, "n": counts})

        counts = pairs(state, count, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        falling = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = counts.withColumn("above", F.sum("n").over(falling) - F.col("n")).groupBy("query_id")
        # The bin in which the k-th score lies; with fewer scores than that, the lowest one.
        state = state.join(reached.agg(F.collect_list(F.struct("bin", "above")).alias("bins")), "query_id", "left")
        chosen = F.array_min(F.filter("bins", lambda b: b.above < F.col("need")))
        state = materialize(
            state.withColumn("chosen", chosen).select(
                "query_id",
                (F.col("low") + F.coalesce(F.shiftleft("chosen.bin", shift), F.lit(0))).alias("low"),
                (F.col("need") - F.coalesce("chosen.above", F.lit(0))).cast("int").alias("need"),
            ),
            "score-ranges",
        )
        bits = shift

    def keep(ids, others, found, own, low, need):
        """Scores above the k-th, and of those equal to it the smallest ids that can still be needed."""
        others = np.asarray(others)
        order = np.argsort(others, kind="stable")
        found, own = found[:, order], own[:, order]
        equal = (found == low[:, None]) & ~own
        kept = ((found > low[:, None]) & ~own) | (equal & (equal.cumsum(1) <= need[:, None]))
        rows, at = np.nonzero(kept)
        return pd.DataFrame({"query_id": ids[rows], "id": others[order][at], "score": found[rows, at]})

    best = pairs(state, keep, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_vectors(embeddings: DataFrame, k: int = 5, step: int = 50, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of every ``step``-th vector by id, on components scaled to whole numbers."""
    scaled = embeddings.select("vec_id", F.transform("embedding", lambda x: x.cast("double") * scale).alias("embedding"))
    return top_scores(scaled, scaled.where(F.col("vec_id") % step == 0), k)


def nearest_stored_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Matches among the embeddings of a folder."""
    return nearest_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
