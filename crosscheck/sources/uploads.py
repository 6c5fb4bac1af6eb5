"""Parsing raw statement CSV lines into typed rows, with a quarantine for bad lines.

Input rows are ``upload_id, line_no, line``: the text lines of uploaded CSV
files. Each line is parsed on its own with built-in string functions (no Python
UDF), so the work spreads over any number of tasks whatever the file sizes.

Rules: line 1 of every upload is its header and is not output. One trailing
carriage return is removed and blank lines are skipped. Fields split on commas;
a field that starts with a double quote runs to its closing quote, and doubled
quotes inside mean one quote. An unclosed quote makes the line malformed. An
empty field is NULL; other text is kept as is. A line is accepted when it has
exactly the expected number of fields, its date is empty or a real
``yyyy-MM-dd`` date, and its amounts are empty or an optional minus, digits and
at most two decimals. Every other non-blank line is quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.sources.tables import BANK_STATEMENT, MONEY

STATEMENT_FIELDS = [
    "transaction_id",
    "transaction_date",
    "description",
    "amount",
    "balance",
    "reference_number",
    "transaction_type",
    "channel",
    "currency",
]
# Accepted rows: where they came from, then the statement fields with their types.
ACCEPTED = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [BANK_STATEMENT[f] for f in STATEMENT_FIELDS]
)
DATE_FIELDS = ("transaction_date",)
MONEY_FIELDS = ("amount", "balance")

# One CSV field: quoted (quotes doubled inside) or unquoted without commas or quotes at its start.
# Possessive repeats never back-track, so fields and lines of any length need no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
_WELL_FORMED = r"\A" + _FIELD + "(?:," + _FIELD + r")*+\z"
_EXTRACT = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"

REASON_QUOTES = "unbalanced_quotes"
REASON_FIELDS = "wrong_field_count"
REASON_DATE = "invalid_date"
REASON_AMOUNT = "invalid_amount"


def _unquote(x: Column) -> Column:
    inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
    return (
        F.when(x == "", F.lit(None).cast("string"))
        .when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(x)
    )


def split_fields(line: Column) -> Column:
    """The fields of a well-formed CSV line, unquoted; empty fields are NULL."""
    # Every field follows a comma once one is put in front, so no match is empty.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_EXTRACT), 1)
    return F.transform(raw, _unquote)


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str] = STATEMENT_FIELDS,
    header_line: int = 1,
) -> DataFrame:
    """Classify every line: accepted lines carry typed fields and a NULL ``reason``, others a reason.

    Output columns: ``upload_id, line_no, line`` (cleaned), the typed fields,
    ``reason`` (NULL when accepted). Header and blank lines are dropped.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.select("upload_id", "line_no", text.alias("line")).where(
        (F.col("line_no") != header_line) & (F.trim(F.col("line")) != "")
    )
    parsed = base.withColumn("_ok", F.col("line").rlike(_WELL_FORMED)).withColumn(
        "_f", F.when(F.col("_ok"), split_fields(F.col("line")))
    )
    n = len(fields)
    cols = {name: F.get(F.col("_f"), i) for i, name in enumerate(fields)}
    checks = []
    for name in DATE_FIELDS:
        if name in cols:
            v = cols[name]
            good = v.isNull() | (v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())
            checks.append((~good, REASON_DATE))
    for name in MONEY_FIELDS:
        if name in cols:
            v = cols[name]
            good = v.isNull() | (v.rlike(_AMOUNT) & v.try_cast(MONEY).isNotNull())
            checks.append((~good, REASON_AMOUNT))
    reason = F.when(~F.col("_ok"), F.lit(REASON_QUOTES)).when(F.size("_f") != n, F.lit(REASON_FIELDS))
    for bad, why in checks:
        reason = reason.when(bad, F.lit(why))
    typed = []
    for name in fields:
        v = cols[name]
        if name in DATE_FIELDS:
            v = F.try_to_date(v, "yyyy-MM-dd")
        elif name in MONEY_FIELDS:
            v = v.try_cast(MONEY)
        typed.append(v.alias(name))
    return parsed.select("upload_id", "line_no", "line", *typed, reason.alias("reason"))


def accepted(parsed: DataFrame, fields: Sequence[str] = STATEMENT_FIELDS) -> DataFrame:
    """Accepted lines as typed rows: ``upload_id, line_no`` and the fields."""
    return parsed.where(F.col("reason").isNull()).select("upload_id", "line_no", *fields)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason")
