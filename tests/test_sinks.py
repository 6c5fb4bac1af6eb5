"""Writers keep every value through a round trip, replace their target, and write nothing for an empty log."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from crosscheck.operators.reconcile import reconcile
from crosscheck.plans.audit import export_lineage
from crosscheck.plans.reconciliation import export_reconciliation
from crosscheck.sources.files import load
from crosscheck.sources.sinks import export
from crosscheck.sources.tables import AUDIT_EVENTS, BANK_STATEMENT

# Rows made up for the test: edge spaces, quotes, commas, line breaks, empty text and NULLs.
ROWS = [
    ("T1", dt.date(2025, 1, 2), "  lead and trail  ", Decimal("-12.50"), Decimal("100.00"), "REF1", "DEBIT", "ATM", "USD",
     "ACCT-1", 1, dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
    ("T2", None, 'say "hi", ok', None, Decimal("0.00"), "", "CREDIT", None, " USD", "ACCT-2", 2,
     dt.datetime(2025, 1, 3, 0, 0, 0)),
    (None, dt.date(2026, 6, 30), "line one\nline two", Decimal("1.01"), None, None, None, "POS", "usd", "ACCT-3", 3,
     dt.datetime(2025, 1, 3, 0, 0, 0, 1)),
    ("T4", dt.date(2025, 5, 5), "Château Belmonde", Decimal("99999999.99"), Decimal("1"), "REF4", "DEBIT", "ATM", "EUR",
     "ACCT-4", 4, dt.datetime(2025, 12, 31, 23, 59, 59, 999999)),
]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_round_trip_keeps_values(spark, fmt):
    df = spark.createDataFrame(ROWS, BANK_STATEMENT)
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    export(df, path, fmt)
    export(df, path, fmt)  # writing twice leaves one copy
    # One text holds a line end, which only a multi-line read keeps in its field.
    options = {"multi_line": True} if fmt == "csv" else {}
    back = load(spark, path, fmt, schema=BANK_STATEMENT, **options)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_a_folder_of_another_run_is_left_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    spark.range(3).write.parquet(path)
    with pytest.raises(AnalysisException):
        export(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_single_file_on_request(spark):
    df = spark.createDataFrame(ROWS, BANK_STATEMENT).repartition(4)
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    export(df, path, "csv", single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1


def test_unknown_format_is_rejected(spark):
    df = spark.createDataFrame(ROWS, BANK_STATEMENT)
    with pytest.raises(ValueError):
        export(df, tempfile.mkdtemp(prefix="sink-"), "xml")


def test_empty_log_writes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lineage-"), "export")
    assert export_lineage(spark.createDataFrame([], AUDIT_EVENTS), path) is False
    assert not os.path.exists(path)


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_reconciliation_is_exported_compressed(spark, fmt):
    # Made-up rows: one pair and one row missing on each side.
    bank, books = (spark.createDataFrame([("R1", 'a,"b"\n'), (r, None)], "reference_number string, description string") for r in ("R2", "R3"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "rows")
    export_reconciliation(reconcile(bank, books, ["reference_number"], ["description"]), path, fmt)
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) >= 3 and all(f.endswith(f".{fmt}.gz") for f in files)
    assert load(spark, path, fmt, multi_line=fmt == "csv").count() == 3
