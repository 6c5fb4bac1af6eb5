"""Open items: rows that wait for a counterpart on the other side, followed day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscheck.plans.common import KEY, ledger, statement


def daily_balances(left: DataFrame, right: DataFrame, key: str, names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Arrived, cleared and open rows of two sides per day, with the open amount.

    Both sides have the columns ``key``, ``arrival_date`` and ``amount``. A row
    clears on the first day by which it and a row of the other side with an equal
    key have arrived; NULL keys never clear. A NULL amount counts 0.

    Rows are counted per key, side and day before anything else, so a frequent key
    costs one row per side and day afterwards. Running balances are then sums of
    daily changes, over as many rows as there are days.
    """
    sides = [df.select(F.lit(name).alias("side"), F.col(key).alias("key"), "arrival_date", "amount") for df, name in zip((left, right), names)]
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)")
    grouped = sides[0].unionByName(sides[1]).groupBy("key", "side", "arrival_date").agg(F.count("*").alias("rows"), amount.alias("amount"))

    def first(name: str) -> Column:
        return F.min(F.when(F.col("side") == name, F.col("arrival_date"))).over(Window.partitionBy("key"))

    other = F.when(F.col("side") == names[0], F.col("first_right")).otherwise(F.col("first_left"))
    keyed = grouped.where(F.col("key").isNotNull()).withColumns({"first_left": first(names[0]), "first_right": first(names[1])})
    cleared = keyed.where(other.isNotNull()).select(
        "side", F.greatest("arrival_date", other).alias("arrival_date"), F.lit(0).alias("new_rows"), F.col("rows").alias("cleared_rows"), (-F.col("amount")).alias("amount")
    )
    arrived = grouped.select("side", "arrival_date", F.col("rows").alias("new_rows"), F.lit(0).alias("cleared_rows"), "amount")
    # Every day has a row for both sides, also if only one of them had arrivals.
    both = F.explode(F.array(*[F.lit(n) for n in names])).alias("side")
    days = arrived.select("arrival_date").distinct().select(
        both, "arrival_date", F.lit(0).alias("new_rows"), F.lit(0).alias("cleared_rows"), F.lit(0).cast("decimal(38,2)").alias("amount")
    )
    changes = arrived.unionByName(cleared).unionByName(days).groupBy("arrival_date", "side").agg(
        F.sum("new_rows").alias("new_rows"), F.sum("cleared_rows").alias("cleared_rows"), F.sum("amount").alias("amount")
    )
    so_far = Window.partitionBy("side").orderBy("arrival_date")
    return changes.select(
        "arrival_date",
        "side",
        "new_rows",
        "cleared_rows",
        F.sum(F.col("new_rows") - F.col("cleared_rows")).over(so_far).alias("open_rows"),
        F.sum("amount").over(so_far).cast("decimal(38,2)").alias("open_amount"),
    )


def open_items_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Open statement lines and ledger postings at the end of every day with arrivals."""
    left = statement(spark, folder).select(KEY, F.to_date("received_at").alias("arrival_date"), "amount")
    net = F.col("debit_amount") - F.col("credit_amount")
    right = ledger(spark, folder).select(KEY, F.to_date("entered_at").alias("arrival_date"), net.alias("amount"))
    return daily_balances(left, right, KEY, ("statement", "ledger"))


REFERENCE_SQL = {
    "open_items_daily": (
        open_items_daily,
        """
        WITH items AS (
            SELECT 'statement' AS side, reference_number AS ref, received_at::DATE AS day, coalesce(amount, 0) AS amount FROM bank_statement
            UNION ALL
            SELECT 'ledger', reference_number, entered_at::DATE, coalesce(debit_amount - credit_amount, 0) FROM ledger_entries),
        firsts AS (SELECT side, ref, min(day) AS day FROM items WHERE ref IS NOT NULL GROUP BY side, ref),
        dated AS (SELECT i.side, i.day, i.amount, greatest(i.day, f.day) AS clears, f.day IS NOT NULL AS pairs
                  FROM items i LEFT JOIN firsts f ON f.ref = i.ref AND f.side <> i.side),
        grid AS (SELECT d.day AS arrival_date, s.side FROM (SELECT DISTINCT day FROM items) d, (VALUES ('statement'), ('ledger')) s(side))
        SELECT arrival_date, g.side, count(*) FILTER (i.day = arrival_date) AS new_rows,
               count(*) FILTER (pairs AND clears = arrival_date) AS cleared_rows,
               count(*) FILTER (i.day <= arrival_date AND NOT (pairs AND clears <= arrival_date)) AS open_rows,
               coalesce(sum(i.amount) FILTER (i.day <= arrival_date AND NOT (pairs AND clears <= arrival_date)), 0)::DECIMAL(38,2) AS open_amount
        FROM grid g LEFT JOIN dated i ON i.side = g.side GROUP BY arrival_date, g.side
        """,
    )
}
