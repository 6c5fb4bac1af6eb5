"""Near-duplicate groups by SimHash and a distributed binary trie self-join.

Distinct fingerprints form a binary trie. The self-join walks pairs of nodes
down the trie together, adds up the bits in which their paths differ, and drops
a pair as soon as it exceeds the budget. The top levels are walked by giving
each fingerprint to every subtree its own can still be compared with; each task
then walks one pair of subtrees, or a block of it where copies crowd.

Two fingerprints within four bits differ by at most two bits in one half, or by
at most one in the other. The trie is therefore walked twice, once with the
halves swapped, on a much smaller budget for its top levels.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.llm.components import connected_components
from crosscheck.workspace import materialize

SHINGLE, MAX_BITS = 4, 4
#: Fingerprints per subtree on average, and per task at most on each side of a comparison.
LEAVES, BLOCK = 128, 16_384
SEED = 42


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    Only A-Z are lower-cased and only ASCII white space separates words. Fewer
    words than a shingle count as one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:z], SEED) for a, z in zip(starts, (ends[size - 1 :] - 1).tolist())])
    n = len(starts)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        ones += np.unpackbits(np.frombuffer(hashes[8 * at : 8 * (at + 8192)], np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of each text as a long; NULL reads as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", shingle) for t in texts], dtype="int64")

    return hashed(text)


class Links:
    """Union-find over positions, fed with whole arrays of linked pairs."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def walk(values: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int, budget: int, links: Links) -> None:
    """Link the positions in ``left`` and ``right`` whose values differ in at most ``budget`` bits.

    Both list positions in ascending order of value. Node pairs are ranges of
    the two lists that share a path; all pairs of one level move down together.
    """
    a, b = values[left], values[right]
    stack = [(depth, np.array([[0, len(a), 0, len(b)]]))] if len(a) and len(b) else []
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > 200_000:
            half = len(pairs) // 2
            stack += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= (16 if depth < 64 else np.inf)
        compare(a, b, left, right, pairs[small], budget, links)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64(2 * int(bit) - 1)
        a_mid = np.searchsorted(a, (a[pairs[:, 0]] & above) | bit)
        b_mid = np.searchsorted(b, (b[pairs[:, 2]] & above) | bit)
        a0, a1, b0, b1 = pairs.T
        down = np.concatenate([np.stack(x, 1) for x in ((a0, a_mid, b0, b_mid), (a_mid, a1, b_mid, b1), (a0, a_mid, b_mid, b1), (a_mid, a1, b0, b_mid))])
        down = down[(down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3])]
        paths = (a[down[:, 0]] ^ b[down[:, 2]]) & ~np.uint64(int(bit) - 1)
        stack.append((depth + 1, down[np.bitwise_count(paths) <= budget]))


def compare(a, b, left, right, pairs, budget: int, links: Links) -> None:
    """Link the leaves below node pairs that are few enough to look at each."""
    wide = pairs[:, 3] - pairs[:, 2]
    sizes = (pairs[:, 1] - pairs[:, 0]) * wide
    ends = np.cumsum(sizes)
    for lo in range(0, len(pairs), 100_000):
        part = slice(lo, lo + 100_000)
        n = sizes[part]
        k = np.arange(n.sum()) - np.repeat(ends[part] - n - (ends[lo] - sizes[lo] if len(n) else 0), n)
        i = np.repeat(pairs[part, 0], n) + k // np.repeat(wide[part], n)
        j = np.repeat(pairs[part, 2], n) + k % np.repeat(wide[part], n)
        near = np.bitwise_count(a[i] ^ b[j]) <= budget
        links.add(left[i[near]], right[j[near]])


def flips(bits: int, most: int) -> list[int]:
    """Every mask over ``bits`` positions with at most ``most`` ones."""
    return [sum(1 << i for i in c) for r in range(most + 1) for c in combinations(range(bits), r)]


def similar_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links a, b that join all fingerprints within ``max_bits`` of each other, directly or in steps.

    ``nodes`` is a written table of distinct longs fp, each with a node number.
    Of a crowd of fingerprints that are all alike, each task reports a tree, not
    every pair, so the result never has more rows than fingerprints were dealt.
    """
    bits = max(1, min(30, math.ceil(math.log2(max(2, nodes.count() / LEAVES)))))
    top = max_bits // 2
    swapped = F.shiftleft("fp", 32).bitwiseOR(F.shiftrightunsigned("fp", 32))
    passes = [(0, F.col("fp"), top), (1, swapped, max_bits - top - 1)]

    dealt = None
    for number, value, budget in passes:
        if budget < 0:
            continue
        masks = flips(bits, budget)
        own = nodes.select(F.lit(number).alias("pass"), "node", value.alias("value")).withColumn("path", F.shiftrightunsigned("value", 64 - bits))
        visits = own.withColumn("mask", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))))
        # A pair of subtrees is compared at the higher path only.
        visits = visits.withColumn("subtree", F.col("path").bitwiseXOR(F.col("mask"))).drop("mask").where("subtree >= path")
        dealt = visits if dealt is None else dealt.unionByName(visits)

    blocks = dealt.groupBy("pass", "subtree").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(materialize(blocks, "subtrees"), ["pass", "subtree"])
    block = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "pass", "subtree", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"), "block", "node", "value",
        (F.col("path") == F.col("subtree")).alias("home"),
    )

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(bits=rows.value.to_numpy().view(np.uint64)).sort_values("bits")
        values, node, home, block = rows.bits.to_numpy(), rows.node.to_numpy(), rows.home.to_numpy(), rows.block.to_numpy()
        x, y = block == key[2], block == key[3]
        links = Links(len(rows))
        walk(values, np.flatnonzero(x & home), np.flatnonzero(y), 0, max_bits, links)
        if key[2] != key[3]:
            walk(values, np.flatnonzero(x & ~home), np.flatnonzero(y & home), 0, max_bits, links)
        moved = links.root != np.arange(len(rows))
        return pd.DataFrame({"a": node[moved], "b": node[links.root[moved]]})

    return dealt.groupBy("pass", "subtree", "x", "y").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id reachable over links, for every row of ``docs``.

    Texts without words share fingerprint 0 and are linked like any other. Rows
    without doc_id are placed but name no component; if nothing else shares
    theirs it is NULL. Rows that repeat a doc_id count as one document.
    """
    hashed = materialize(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    nodes = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    # A document listed with several texts links their fingerprints.
    repeated = hashed.groupBy("doc_id").agg(F.min("fp").alias("f"), F.max("fp").alias("g")).where("f <> g AND doc_id IS NOT NULL").select("doc_id")
    own = hashed.join(repeated, "doc_id").join(nodes, "fp").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = similar_fingerprints(nodes.where("node IS NOT NULL"), max_bits).unionByName(own)
    components = connected_components(found)
    placed = nodes.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(materialize(placed, "placed-fingerprints"), "fp").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest doc_id of every group; rows without doc_id stay."""
    dropped = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of a folder; fingerprints are shown as 16 hexadecimal digits."""
    groups = near_duplicates(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
