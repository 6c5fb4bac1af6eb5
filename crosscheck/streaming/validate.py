"""Continuous validation: rule counts kept current as statement lines arrive.

Two streaming queries share the source:

* a global streaming aggregate holds the row count and the violations of every
  row-level rule (its state is one row), rewritten in full after each batch;
* for ``unique`` rules, ``dropDuplicates`` over (rule, value) keeps each value
  seen so far in the state store and lets only first occurrences through;
  each batch records how many new values it brought.

A unique rule's violations are rows seen minus distinct values seen, with NULL
as one value. Both queries checkpoint their progress, so a restart resumes
without losing or recounting rows. With very many distinct values, a RocksDB
state store keeps the state off the heap.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.functions.rules import Rule
from crosscheck.operators.validate import RESULT_SCHEMA, usable_rules
from crosscheck.streaming.common import is_folder, read_batches, write_batch

_NEW_VALUES = T.StructType([T.StructField("rule_index", T.IntegerType()), T.StructField("new_values", T.LongType())])


def start_validation(stream: DataFrame, rules: Sequence[Rule], out_folder: str, available_now: bool = True):
    """Start the queries for ``rules`` over ``stream``; returns them and the rules in error."""
    ok, errors = usable_rules(stream, rules)
    row_rules = [(i, r) for i, r in enumerate(rules) if r in ok and r.rule_type != "unique"]
    unique_rules = [(i, r) for i, r in enumerate(rules) if r in ok and r.rule_type == "unique"]
    totals_path = os.path.join(out_folder, "totals")
    values_path = os.path.join(out_folder, "new_values")
    queries = []

    aggs = [F.count(F.lit(1)).cast("long").alias("_total")]
    aggs += [F.count_if(r.violation(stream)).cast("long").alias(f"_r{i}") for i, r in row_rules]
    totals = stream.agg(*aggs)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: the batch holds the running totals over everything seen.
        write_batch(batch, totals_path, batch_id)

    w = totals.writeStream.outputMode("complete").foreachBatch(write_totals)
    w = w.option("checkpointLocation", os.path.join(out_folder, "_checkpoint_totals"))
    queries.append((w.trigger(availableNow=True) if available_now else w).start())

    if unique_rules:
        pairs = stream.select(
            F.explode(
                F.array(*[F.struct(F.lit(i).alias("rule_index"), r.value_key().alias("value_key")) for i, r in unique_rules])
            ).alias("p")
        ).select("p.rule_index", "p.value_key")
        first_seen = pairs.dropDuplicates(["rule_index", "value_key"])

        def write_new_values(batch: DataFrame, batch_id: int) -> None:
            counts = batch.groupBy("rule_index").agg(F.count(F.lit(1)).cast("long").alias("new_values"))
            write_batch(counts, values_path, batch_id)

        w = first_seen.writeStream.outputMode("append").foreachBatch(write_new_values)
        w = w.option("checkpointLocation", os.path.join(out_folder, "_checkpoint_values"))
        queries.append((w.trigger(availableNow=True) if available_now else w).start())
    return queries, errors


def current_results(spark: SparkSession, rules: Sequence[Rule], out_folder: str, errors: dict[int, str], dataset: str) -> DataFrame:
    """Rule results over everything the queries have processed so far."""
    totals_path = os.path.join(out_folder, "totals")
    totals = spark.read.parquet(totals_path).orderBy(F.desc("batch_id"), F.desc("attempt")).head(1) if is_folder(spark, totals_path) else []
    total_row = totals[0].asDict() if totals else {"_total": 0}
    total = int(total_row.get("_total") or 0)
    distinct = {
        r["rule_index"]: int(r["new_values"])
        for r in read_batches(spark, os.path.join(out_folder, "new_values"), _NEW_VALUES)
        .groupBy("rule_index")
        .agg(F.sum("new_values").alias("new_values"))
        .collect()
    }
    rows = []
    for i, rule in enumerate(rules):
        err = errors.get(i)
        if err is not None:
            violations = 0
        elif rule.rule_type == "unique":
            violations = total - distinct.get(i, 0)
        else:
            violations = int(total_row.get(f"_r{i}") or 0)
        rows.append(
            (dataset, rule.rule_id, rule.position, rule.rule_name, rule.rule_type, rule.column,
             err is None and violations == 0, violations, err, total, 0)
        )
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def validate_stream(
    spark: SparkSession, stream: DataFrame, rules: Sequence[Rule], out_folder: str, dataset: str
) -> DataFrame:
    """Process everything available in ``stream`` and return the rule results."""
    queries, errors = start_validation(stream, rules, out_folder)
    for q in queries:
        q.awaitTermination()
    return current_results(spark, rules, out_folder, errors, dataset)
