import os
import tempfile

import pytest

from crosscheck.functions.rules import Rule
from crosscheck.operators.validate import validate_groups, violating_rows
from crosscheck.plans.ingestion import ingest_lines
from crosscheck.operators.lineage import AuditLog
from crosscheck.sources.files import load
from crosscheck.sources.tables import UPLOAD_LINES
from crosscheck.sources.uploads import parse_lines


@pytest.mark.parametrize("memo", ["x, " * 33_334, 'say ""so"" ' * 12_500])
def test_a_quoted_field_may_have_any_length(spark, memo):
    line = f'TXN1,2025-01-01,"{memo}",1.00,,,,,'
    row = parse_lines(spark.createDataFrame([(1, 2, line)], UPLOAD_LINES)).first()
    assert row["reason"] is None and row["description"] == memo.replace('""', '"')


def test_a_line_may_have_any_number_of_fields(spark):
    assert parse_lines(spark.createDataFrame([(1, 2, "a," * 50_000)], UPLOAD_LINES)).first()["reason"] == "wrong_field_count"


def test_a_fully_rejected_upload_is_audited(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    log = AuditLog(spark, f"{folder}/audit")
    # Made-up lines: upload 1 has only a bad line, upload 2 only a header.
    lines = spark.createDataFrame([(1, 1, "header"), (1, 2, "cut off"), (2, 1, "header")], UPLOAD_LINES)
    assert ingest_lines(spark, lines, f"{folder}/good", f"{folder}/bad", log).count() == 0
    events = log.read().select("source.source_path", "source.row_count").collect()
    assert sorted(map(tuple, events)) == [("upload:1", 0), ("upload:2", 0)]


def test_a_rule_that_fails_on_a_value_leaves_the_others_alone(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 1, "r")], "id string, g int, reference_number string")
    rules = [Rule("custom", "id", condition="CAST(id AS INT) > 0", rule_id=1), Rule("not_null", "reference_number", rule_id=2)]
    assert [(r["rule_id"], r["violations"]) for r in validate_groups(df, rules, "g").collect()] == [(2, 1)]
    assert [r["row_id"] for r in violating_rows(df, rules, ["id"], "id").collect()] == ["a"]


def test_binary_workbooks_are_refused(spark):
    with pytest.raises(ValueError, match="xls"):
        load(spark, "/nowhere/book.XLS")
