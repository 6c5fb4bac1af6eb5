"""Declarative data-quality rules.

A rule counts the rows of a table that violate it; it passes with no
violations. Types:

* ``not_null``: the column is NULL (empty text and NaN are values).
* ``unique``: rows minus distinct values, NULL counting as one value.
* ``range``: the value is below ``min_value`` or above ``max_value``; bounds are
  inclusive and a missing bound leaves that end open.
* ``format``: the text (numbers as text) has no match of ``pattern`` anywhere.
* ``custom``: a SQL condition over the row is false. The identifier
  ``column_name`` stands for the rule's column.

NULL values never violate ``range``, ``format`` or ``custom``. Each rule compiles
to an aggregate column, so any number of rules run in one scan.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_TYPES = ("not_null", "unique", "range", "format", "custom")
PLACEHOLDER = "column_name"
_PLACEHOLDER = re.compile(r"(?<![A-Za-z0-9_`.])column_name(?![A-Za-z0-9_`])")


class RuleError(ValueError):
    """A rule that cannot be evaluated on its table."""


def _open(value) -> bool:
    return value is None or (isinstance(value, float) and (math.isnan(value) or math.isinf(value)))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def substitute_placeholder(condition: str, column: str | None, quote: bool = True) -> str:
    """Replace each whole identifier ``column_name`` in ``condition`` by ``column``."""
    if column is None or condition is None:
        return condition
    replacement = quote_identifier(column) if quote else column
    return _PLACEHOLDER.sub(lambda _: replacement, condition)


@dataclass(frozen=True)
class Rule:
    """One quality rule."""

    rule_type: str
    column: str | None = None
    name: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None
    condition: str | None = None
    rule_id: int | None = None
    dataset: str | None = None
    position: int | None = None

    @property
    def rule_name(self) -> str:
        """The given name, else ``{type}_{column}`` (just the type for a table-wide rule)."""
        if self.name is not None:
            return self.name
        return "_".join(str(part) for part in (self.rule_type, self.column) if part is not None)

    @property
    def resolved_condition(self) -> str | None:
        """The custom condition with its column written in place of the placeholder."""
        return substitute_placeholder(self.condition, self.column, quote=False)

    @classmethod
    def from_dict(cls, d: dict) -> "Rule":
        """Accept ``{type, column, name, min_value, max_value, pattern, condition}``."""
        return cls(
            rule_type=d.get("rule_type", d.get("type")),
            column=d.get("column_name", d.get("column")),
            name=d.get("rule_name", d.get("name")),
            min_value=d.get("min_value"),
            max_value=d.get("max_value"),
            pattern=d.get("pattern"),
            condition=d.get("condition"),
            rule_id=d.get("rule_id"),
            dataset=d.get("dataset"),
            position=d.get("position"),
        )

    def check(self, df: DataFrame) -> None:
        """Raise ``RuleError`` if the rule cannot run on ``df`` (no data is read)."""
        if self.rule_type not in RULE_TYPES:
            raise RuleError(f"unknown rule type {self.rule_type!r}")
        if self.column is not None and self.column not in df.columns:
            raise RuleError(f"column {self.column!r} not found")
        if self.rule_type in ("not_null", "unique", "range", "format") and self.column is None:
            raise RuleError(f"{self.rule_type} rule needs a column")
        if self.rule_type == "format" and not self.pattern:
            raise RuleError("format rule has no pattern")
        if self.rule_type == "custom":
            if not self.condition:
                raise RuleError("custom rule has no condition")
            try:
                df.select(F.expr(self._sql_condition())).schema
            except Exception as exc:  # analysis errors of user SQL
                raise RuleError(f"condition cannot be evaluated: {type(exc).__name__}: {_first_line(exc)}") from exc
        if self.rule_type == "range":
            dt = df.schema[self.column].dataType
            if not isinstance(dt, (T.NumericType, T.StringType)):
                raise RuleError(f"range rule on non-numeric column of type {dt.simpleString()}")

    def _sql_condition(self) -> str:
        return substitute_placeholder(self.condition, self.column, quote=True)

    def violation(self, df: DataFrame) -> Column:
        """Boolean column: true where a row violates a row-level rule."""
        t = self.rule_type
        if t == "not_null":
            return F.col(quote_identifier(self.column)).isNull()
        if t == "range":
            return _out_of_range(df, self.column, self.min_value, self.max_value)
        if t == "format":
            text = F.col(quote_identifier(self.column)).cast("string")
            return F.coalesce(~text.rlike(self.pattern), F.lit(False))
        if t == "custom":
            return F.coalesce(~F.expr(self._sql_condition()), F.lit(False))
        raise RuleError(f"{t} is not a row-level rule")

    def value_key(self) -> Column:
        """The value of the rule's column as text, in which NULL is a value like any other."""
        c = F.col(quote_identifier(self.column))
        return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), c.cast("string")))

    def aggregate(self, df: DataFrame) -> Column:
        """Aggregate column counting the violations of this rule."""
        if self.rule_type == "unique":
            c = F.col(quote_identifier(self.column))
            return F.count(F.lit(1)) - F.count_distinct(F.struct(c))
        return F.count_if(self.violation(df))


def _bound(value, dt: T.DataType) -> Column:
    if isinstance(dt, T.DecimalType) or isinstance(dt, T.IntegralType):
        return F.lit(Decimal(repr(float(value))))
    return F.lit(float(value))


def _out_of_range(df: DataFrame, column: str, lo, hi) -> Column:
    dt = df.schema[column].dataType
    c = F.col(quote_identifier(column))
    if isinstance(dt, T.StringType):
        c, dt = c.try_cast("double"), T.DoubleType()
    pred = F.lit(False)
    if not _open(lo):
        pred = pred | (c < _bound(lo, dt))
    if not _open(hi):
        pred = pred | (c > _bound(hi, dt))
    return F.coalesce(pred, F.lit(False))


def _first_line(exc: Exception) -> str:
    return next(iter(str(exc).strip().splitlines()), "")


def rules_from_rows(rows) -> list[Rule]:
    """Rules from rows of a rule table (``rule_id, dataset, rule_name, ...``)."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        for b in ("min_value", "max_value"):
            if _open(d.get(b)):
                d[b] = None
        out.append(Rule.from_dict(d))
    return out
