"""Bounded top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial per-partition
limit before the shuffle (``WindowGroupLimit``), so each map task sends at most
``k`` rows per group and a huge group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` is a distributed take-ordered; the numbering then runs
    over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_column, F.row_number().over(w))
