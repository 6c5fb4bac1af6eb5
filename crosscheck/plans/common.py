"""Inputs shared by the statement-to-ledger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscheck.operators.derive import net_amount
from crosscheck.sources.tables import read_table

STATEMENT = "bank_statement"
LEDGER = "ledger_entries"
KEY = "reference_number"
LEFT_PREFIX = "bank_"
RIGHT_PREFIX = "gl_"
# The comparison suite the end-to-end job runs.
DEFAULT_SUITE = "cli"


def statement(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATEMENT)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER)


def ledger_with_net(spark: SparkSession, folder: str) -> DataFrame:
    return net_amount(ledger(spark, folder))


def comparison_suites(spark: SparkSession, folder: str) -> dict[str, list[tuple[int, str]]]:
    """Comparison specs by suite, in position order, as ``(spec_id, spec)``.

    The spec table is configuration: a few rows, read once into the plan.
    """
    specs = read_table(spark, folder, "comparison_specs")
    rows = specs.orderBy("suite", "position", "spec_id").collect()
    suites: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        suites.setdefault(r["suite"], []).append((r["spec_id"], r["spec"]))
    return suites


def suite_specs(spark: SparkSession, folder: str, suite: str = DEFAULT_SUITE) -> list[str]:
    """The specs of one suite, in order."""
    specs = read_table(spark, folder, "comparison_specs")
    rows = specs.where(F.col("suite") == suite).orderBy("position", "spec_id").collect()
    if not rows:
        raise ValueError(f"no comparison suite {suite!r}")
    return [r["spec"] for r in rows]
