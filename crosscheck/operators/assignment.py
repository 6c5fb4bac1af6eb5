"""One-to-one assignment of candidate pairs, best pairs first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscheck.workspace import materialize


def assign(pairs: DataFrame) -> DataFrame:
    """Take pairs in the order of ``rank`` as long as both of their rows are free.

    ``pairs`` has one row per pair of different rows: ``left`` and ``right``, their
    numbers of copies ``left_copies`` and ``right_copies``, and ``rank``, which no two
    pairs share. Returns ``left``, ``right`` and how many ``copies`` of them pair up.

    A pair that is the best one for both of its rows is taken in any case, so each
    round takes all of these at once, and the result is that of going through the pairs
    one by one. Copies are counted, not numbered, so they need no further rounds. A
    round uses up at least one row of every group of connected pairs; most groups are
    small, so a few rounds do. Every round is written before the next one starts.
    """
    by_left, by_right = Window.partitionBy("left"), Window.partitionBy("right")
    best = (F.col("rank") == F.col("best_left")) & (F.col("rank") == F.col("best_right"))
    taken = None
    free = materialize(pairs.select("left", "right", "left_copies", "right_copies", "rank"), "assignment")
    while taken is None or free.head(1):
        marked = free.withColumn("best_left", F.min("rank").over(by_left)).withColumn("best_right", F.min("rank").over(by_right))
        marked = marked.withColumn("copies", F.when(best, F.least("left_copies", "right_copies")).otherwise(0))
        used = marked.withColumn("used_right", F.max("copies").over(by_right)).withColumn("used_left", F.max("copies").over(by_left))
        used = used.withColumn("left_copies", F.col("left_copies") - F.col("used_left"))
        used = used.withColumn("right_copies", F.col("right_copies") - F.col("used_right"))
        step = materialize(used.select(*free.columns, "copies"), "assignment")
        chosen = step.where("copies > 0").select("left", "right", "copies")
        taken = chosen if taken is None else taken.unionByName(chosen)
        free = step.where("left_copies > 0 AND right_copies > 0").drop("copies")
    return taken
