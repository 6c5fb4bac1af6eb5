"""Top-k search against scoring and sorting everything."""

import math
import random

import pytest
from pyspark.sql import functions as F

from crosscheck.llm import top_scores


def plain(rows, k, scale=256):
    good = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, v in {i: v for i, v in sorted(good, reverse=True)}.items():
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q and len(w) == len(v))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(best[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, bits", [(4096, 12), (16, 4)])
def test_equals_scoring_everything(spark, monkeypatch, block, bits):
    monkeypatch.setattr(top_scores, "BLOCK", block)
    monkeypatch.setattr(top_scores, "ROUND_BITS", bits)
    numbers = random.Random(1)
    # Few different components, so that many scores are equal; one vector is very common.
    rows = [(i, [numbers.choice([-0.5, 0.25, 0.1]) for _ in range(4)]) for i in range(160)]
    rows += [(i, [0.5, 0.25, -0.5, 0.1]) for i in range(160, 260)]
    odd = [(300, None), (301, [None, 1.0, 1.0, 1.0]), (302, [math.nan] * 4), (350, [math.inf] * 4), (400, []), (None, [1.0] * 4)]
    odd += [(450, [1.0, 2.0]), (451, [0.5, 0.5]), (50, rows[50][1]), (7, [9.0] * 4), (7, [9.0] * 4), (500, [1e3] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    table = table.withColumn("score", F.lit(1)).withColumn("block", F.lit(1))
    assert sorted(map(tuple, top_scores.nearest_vectors(table).collect())) == plain(rows + odd, 5)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_scores.nearest_vectors(table).collect() == []
