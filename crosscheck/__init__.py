"""crosscheck: data validation, two-table reconciliation and audit lineage on Spark.

Operators are functions from DataFrames to DataFrames (``crosscheck.operators``),
built on column helpers (``crosscheck.functions``), readers and writers
(``crosscheck.sources``), streaming variants (``crosscheck.streaming``) and
jobs over a folder of landing tables (``crosscheck.plans``).
"""

from crosscheck.functions.compare import Comparison
from crosscheck.functions.rules import Rule
from crosscheck.operators.lineage import AuditLog
from crosscheck.operators.reconcile import Reconciliation, detect_hot_keys, reconcile, unmatched
from crosscheck.operators.validate import validate, validate_all, validate_groups, violating_rows
from crosscheck.sources.files import load, read_csv, read_csv_records
from crosscheck.sources.sinks import export
from crosscheck.sources.xlsx import read_xlsx

__version__ = "0.1.0"

__all__ = [
    "AuditLog",
    "Comparison",
    "Reconciliation",
    "Rule",
    "detect_hot_keys",
    "export",
    "load",
    "read_csv",
    "read_csv_records",
    "read_xlsx",
    "reconcile",
    "unmatched",
    "validate",
    "validate_all",
    "validate_groups",
    "violating_rows",
]
