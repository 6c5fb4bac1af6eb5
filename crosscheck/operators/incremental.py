"""Rule counts kept up to date from delivery to delivery.

What a table's rules need to know of its past is stored as small additive
tables in a state folder, so a new delivery is validated by reading only its
own rows and that state:

* ``counts``: changes to a day's counts, one row per day and measure (the rows
  themselves, or the violations or new values of a rule);
* ``values``: for each ``unique`` rule the values seen, with the day on which
  they were seen first;
* ``errors``: rules that cannot run or failed on a value;
* ``taken``: the deliveries taken in, written last. Rows written by an attempt
  that is not listed there are ignored, so a delivery that broke off can be run
  again, and one that went through counts once.

Deliveries may come in any order: a value that turns up on an earlier day than
before moves its first sight to that day.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscheck.functions.rules import Rule
from crosscheck.operators.validate import DATA_ERRORS, failing_rules, usable_rules
from crosscheck.streaming.common import is_folder

COUNTS = "day date, rule int, change long, attempt string"
VALUES = "rule int, value string, day date, attempt string"
ERRORS = "rule int, error string, attempt string"
TAKEN = "delivery string, first_day date, last_day date, attempt string"
#: Stands for the rows of a day where ``counts`` names a rule.
ALL_ROWS = -1


class IncrementalValidation:
    """Running rule results of one table, stored below ``folder``.

    ``day`` gives the day of a row; rows without a day are left out. The state
    belongs to the list of rules: with other rules it starts anew, and the table's
    history has to be delivered again.
    """

    def __init__(self, spark: SparkSession, rules: Sequence[Rule], folder: str, day: Column):
        self.spark = spark
        self.rules = list(rules)
        self.day = day
        digest = hashlib.sha1(repr(self.rules).encode("utf-8")).hexdigest()[:12]
        self.folder = os.path.join(folder, f"rules-{digest}")

    def _stored(self, table: str, schema: str) -> DataFrame:
        path = os.path.join(self.folder, table)
        if not is_folder(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _store(self, table: str, rows: DataFrame, attempt: str) -> None:
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(os.path.join(self.folder, table))

    def taken(self) -> DataFrame:
        """The deliveries taken in, each with the days it covered (NULL if it had no rows)."""
        return self._stored("taken", TAKEN)

    def _valid(self, table: str, schema: str) -> DataFrame:
        return self._stored(table, schema).join(self.taken().select("attempt"), "attempt", "left_semi").drop("attempt")

    def take_in(self, rows: DataFrame, delivery: str) -> bool:
        """Add the rows of a delivery; False, without reading them, if it was taken in before."""
        if self.taken().where(F.col("delivery") == delivery).head(1):
            return False
        attempt = uuid.uuid4().hex
        rows = rows.withColumn("_day", self.day).where(F.col("_day").isNotNull())
        _, errors = usable_rules(rows, self.rules)
        checked = {i: r for i, r in enumerate(self.rules) if i not in errors}
        try:
            days = self._count_days(rows, checked)
        except DATA_ERRORS:
            places = list(checked)
            errors |= {places[k]: text for k, text in failing_rules(rows, list(checked.values())).items()}
            checked = {i: r for i, r in checked.items() if i not in errors}
            days = self._count_days(rows, checked)
        if errors:
            self._store("errors", self.spark.createDataFrame(list(errors.items()), "rule int, error string").coalesce(1), attempt)
        row_rules = [i for i, r in checked.items() if r.rule_type != "unique"]
        counts = [(d["_day"], ALL_ROWS, d["_rows"]) for d in days] + [(d["_day"], i, d[f"_r{i}"]) for d in days for i in row_rules]
        self._store("counts", self.spark.createDataFrame(counts, "day date, rule int, change long").coalesce(1), attempt)
        unique = {i: r for i, r in checked.items() if r.rule_type == "unique"}
        if unique and days:
            self._add_values(rows, unique, attempt)
        span = [d["_day"] for d in days]
        record = [(delivery, min(span, default=None), max(span, default=None))]
        self._store("taken", self.spark.createDataFrame(record, "delivery string, first_day date, last_day date").coalesce(1), attempt)
        return True

    def _count_days(self, rows: DataFrame, rules: dict[int, Rule]) -> list[dict]:
        """Rows and row-level violations per day, in one scan; the result has one row per day."""
        violations = [F.count_if(r.violation(rows)).alias(f"_r{i}") for i, r in rules.items() if r.rule_type != "unique"]
        return [r.asDict() for r in rows.groupBy("_day").agg(F.count("*").alias("_rows"), *violations).collect()]

    def _add_values(self, rows: DataFrame, rules: dict[int, Rule], attempt: str) -> None:
        """Store the values that a delivery shows for the first time, or on an earlier day than before."""
        pairs = F.array(*[F.struct(F.lit(i).alias("rule"), r.value_key().alias("value")) for i, r in rules.items()])
        firsts = rows.select("_day", F.inline(pairs)).groupBy("rule", "value").agg(F.min("_day").alias("day"))
        seen = self._valid("values", VALUES).groupBy("rule", "value").agg(F.min("day").alias("seen"))
        fresh = firsts.join(seen, ["rule", "value"], "left").where(F.col("seen").isNull() | (F.col("day") < F.col("seen")))
        path = os.path.join(self.folder, "fresh", attempt)
        fresh.write.parquet(path)
        fresh = self.spark.read.schema("rule int, value string, day date, seen date").parquet(path)
        self._store("values", fresh.select("rule", "value", "day"), attempt)
        moves = F.array(
            F.struct(F.col("day"), F.lit(1).cast("long").alias("change")),
            F.struct(F.col("seen").alias("day"), F.lit(-1).cast("long").alias("change")),
        )
        changes = fresh.select("rule", F.inline(moves)).where("day IS NOT NULL").groupBy("day", "rule").agg(F.sum("change").alias("change"))
        self._store("counts", changes, attempt)

    def results(self) -> DataFrame:
        """One row per day with rows and rule: the day's counts and the totals up to that day.

        A value of a ``unique`` rule that an earlier row of the same day or any
        earlier day had is a violation. A rule that cannot run, or failed on any
        delivery, is in error on every day. The tables joined here grow with the
        days, not with the rows.
        """
        changes = self._valid("counts", COUNTS).groupBy("day", "rule").agg(F.sum("change").alias("n"))
        day_rows = changes.where(F.col("rule") == ALL_ROWS).select("day", F.col("n").alias("day_rows"))
        schema = "rule int, rule_id long, rule_name string, is_unique boolean"
        listed = [(i, r.rule_id, r.rule_name, r.rule_type == "unique") for i, r in enumerate(self.rules)]
        rules = self.spark.createDataFrame(listed, schema).join(self._errors(), "rule", "left")
        grid = day_rows.withColumn("rule", F.explode(F.array(*[F.lit(i) for i in range(len(listed))]).cast("array<int>")))
        counted = F.coalesce("n", F.lit(0))
        found = F.when(F.col("error").isNotNull(), 0).when(F.col("is_unique"), F.col("day_rows") - counted).otherwise(counted)
        so_far = Window.partitionBy("rule").orderBy("day")
        out = grid.join(rules, "rule").join(changes, ["day", "rule"], "left").withColumn("day_violations", found.cast("long"))
        out = out.withColumn("total_rows", F.sum("day_rows").over(so_far)).withColumn("total_violations", F.sum("day_violations").over(so_far))
        return out.withColumn("passed", F.col("error").isNull() & (F.col("total_violations") == 0)).select(
            "day", "rule_id", "rule_name", "day_rows", "day_violations", "total_rows", "total_violations", "passed", "error"
        )

    def _errors(self) -> DataFrame:
        return self._valid("errors", ERRORS).groupBy("rule").agg(F.min("error").alias("error"))
