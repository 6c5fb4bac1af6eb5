"""Declared schemas of the reconciliation landing tables and a reader for them.

Reading with a declared schema skips schema inference and pins the types the
operators rely on: money is ``decimal(18,2)`` and timestamps carry no zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

BANK_STATEMENT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("balance", MONEY),
        T.StructField("reference_number", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LEDGER_ENTRIES = T.StructType(
    [
        T.StructField("gl_transaction_id", T.StringType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("account_code", T.IntegerType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("debit_amount", MONEY),
        T.StructField("credit_amount", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("reference_number", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("source_document", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("uploaded_by", T.StringType()),
    ]
)

QUALITY_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

COMPARISON_SPECS = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("suite", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("spec", T.StringType()),
    ]
)

SOURCE_PAYLOAD = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
    ]
)
TRANSFORMATION_PAYLOAD = T.StructType(
    [
        T.StructField("transformation_type", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("output_row_count", T.LongType()),
    ]
)
VALIDATION_PAYLOAD = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("rules_applied", T.IntegerType()),
        T.StructField("rules_passed", T.IntegerType()),
        T.StructField("rules_failed", T.IntegerType()),
    ]
)
RECONCILIATION_PAYLOAD = T.StructType(
    [
        T.StructField("reconciliation_type", T.StringType()),
        T.StructField("total_records_source1", T.LongType()),
        T.StructField("total_records_source2", T.LongType()),
        T.StructField("matched_records", T.LongType()),
        T.StructField("missing_in_source1", T.LongType()),
        T.StructField("missing_in_source2", T.LongType()),
        T.StructField("discrepancies", T.LongType()),
        T.StructField("match_rate", T.DoubleType()),
    ]
)
RULE_PAYLOAD = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)

AUDIT_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("parent_event_ids", T.ArrayType(T.StringType())),
        T.StructField("source", SOURCE_PAYLOAD),
        T.StructField("transformation", TRANSFORMATION_PAYLOAD),
        T.StructField("validation", VALIDATION_PAYLOAD),
        T.StructField("reconciliation", RECONCILIATION_PAYLOAD),
        T.StructField("rule", RULE_PAYLOAD),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "bank_statement": BANK_STATEMENT,
    "ledger_entries": LEDGER_ENTRIES,
    "upload_lines": UPLOAD_LINES,
    "uploads": UPLOADS,
    "quality_rules": QUALITY_RULES,
    "comparison_specs": COMPARISON_SPECS,
    "audit_events": AUDIT_EVENTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table; known tables are read with their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
