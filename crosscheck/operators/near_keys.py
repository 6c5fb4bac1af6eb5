"""Texts that differ from one another by a single character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscheck.workspace import materialize


def _listed(rows: DataFrame, row: str, insertion: str, removal: str) -> DataFrame:
    """Every row under the hashes where texts one character apart meet.

    Two texts of equal length that differ in one place are equal without the
    character at that place, so both are listed under the place and the rest.
    If one text is a character longer, it is equal to the other one without that
    character, so the shorter is listed as it is and the longer under each rest.
    """
    text = F.col("text")
    places = F.sequence(F.lit(1), F.length(text))

    def rest(place: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))

    def hashes(*parts: Column) -> Column:
        return F.xxhash64(*parts)

    without = F.when(text == "", F.array().cast("array<bigint>")).otherwise(
        F.flatten(F.transform(places, lambda p: F.array(hashes(F.lit("replaced"), p, rest(p)), hashes(F.lit(removal), F.lit(0), rest(p)))))
    )
    found = F.array_distinct(F.concat(F.array(hashes(F.lit(insertion), F.lit(0), text)), without))
    return rows.select(F.col("row").alias(row), F.explode(found).alias("hash"))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a left and a right text that one inserted, removed or replaced character turns into each other.

    Both sides have one row per ``text``; NULL pairs with nothing. Characters are
    code points. Returns ``left_text`` and ``right_text``.

    Texts meet on equal hashes, so no two are compared without cause, and each
    hash is shared only by texts that differ in the same place. Only row numbers
    travel with the hashes; the texts are joined back to the pairs found and
    compared, which also removes pairs of equal hashes by chance.
    """
    # Written once, so that the row numbers stay what they are.
    left, right = (
        materialize(side.where("text IS NOT NULL").select(F.monotonically_increasing_id().alias("row"), "text"), "near-texts")
        for side in (left, right)
    )
    # A text has two hashes for each of its characters, which Spark does not foresee: unless told
    # to sort both sides, it may take the hashes for small and gather them all in the driver.
    listed = _listed(right, "right_row", "longer left", "longer right").hint("merge")
    met = _listed(left, "left_row", "longer right", "longer left").join(listed, "hash")
    pairs = met.select("left_row", "right_row").distinct()
    pairs = pairs.join(left.select(F.col("row").alias("left_row"), F.col("text").alias("left_text")), "left_row")
    pairs = pairs.join(right.select(F.col("row").alias("right_row"), F.col("text").alias("right_text")), "right_row")
    return pairs.where(F.levenshtein("left_text", "right_text", 1) == 1).select("left_text", "right_text")
