"""Comparisons between the two sides of a matched pair.

A comparison is written ``left[:right][:mode][:tolerance]``. ``right`` defaults to
``left``; the mode is ``exact`` (the default), ``abs``/``absolute`` (same magnitude,
sign ignored) or ``opposite``/``reverse``/``inv`` (the values cancel); a bare number
is an absolute tolerance. A comparison yields a boolean ``Column`` that is true
when the pair *disagrees*. A NULL on either side never disagrees.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = "exact"
ABS = "abs"
OPPOSITE = "opposite"

# Words accepted for each comparison mode.
MODE_WORDS = {
    "exact": EXACT,
    "abs": ABS,
    "absolute": ABS,
    "opposite": OPPOSITE,
    "reverse": OPPOSITE,
    "inv": OPPOSITE,
}

_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


class ComparisonError(ValueError):
    """A comparison cannot be applied to the two tables."""


def _is_number(token: str) -> bool:
    return bool(_NUMBER.match(token.strip()))


@dataclass(frozen=True)
class Comparison:
    """One check of a left column against a right column."""

    left: str
    right: str
    mode: str = EXACT
    tolerance: Decimal | None = None
    label: str | None = None

    @property
    def spec(self) -> str:
        """The comparison in its written form."""
        if self.label is not None:
            return self.label
        parts = [self.left, self.right]
        if self.mode != EXACT:
            parts.append(self.mode)
        if self.tolerance is not None:
            parts.append(str(self.tolerance))
        return ":".join(parts)

    @classmethod
    def parse(cls, spec: str) -> "Comparison":
        """Parse ``left[:right][:mode][:tolerance]``."""
        if isinstance(spec, Comparison):
            return spec
        tokens = [t.strip() for t in str(spec).split(":")]
        if not tokens or not tokens[0]:
            raise ComparisonError(f"empty comparison: {spec!r}")
        left = tokens[0]
        rest = tokens[1:]
        right = left
        if rest and rest[0].lower() not in MODE_WORDS and not _is_number(rest[0]):
            right = rest.pop(0)
        mode = EXACT
        tolerance = None
        for token in rest:
            word = token.lower()
            if word in MODE_WORDS:
                mode = MODE_WORDS[word]
            elif _is_number(token):
                try:
                    tolerance = Decimal(token)
                except InvalidOperation as exc:
                    raise ComparisonError(f"bad tolerance in {spec!r}") from exc
                if tolerance < 0:
                    raise ComparisonError(f"negative tolerance in {spec!r}")
            else:
                raise ComparisonError(f"unknown comparison mode {token!r} in {spec!r}")
        return cls(left, right, mode, tolerance, label=str(spec))


def resolve_name(name: str, columns: list[str], prefix: str) -> str | None:
    """Find the column ``name`` means on one side.

    A name carrying the side's prefix means the bare column when that exists,
    otherwise a column literally called ``name``.
    """
    if prefix and name.startswith(prefix):
        bare = name[len(prefix) :]
        if bare in columns:
            return bare
    if name in columns:
        return name
    return None


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def _text_as(other: T.DataType) -> T.DataType:
    """Type that text is read as when it meets ``other``."""
    if isinstance(other, T.DecimalType):
        return T.DecimalType(38, max(other.scale, 10))
    if _numeric(other):
        return T.DoubleType()
    return other


def _tolerance_literal(tolerance: Decimal, dt: T.DataType) -> Column:
    if isinstance(dt, T.DecimalType):
        return F.lit(tolerance)
    return F.lit(float(tolerance))


def disagreement(
    a: Column,
    b: Column,
    a_type: T.DataType,
    b_type: T.DataType,
    mode: str = EXACT,
    tolerance: Decimal | None = None,
    null_is_mismatch: bool = False,
) -> Column:
    """Boolean column: true when ``a`` and ``b`` disagree under ``mode``.

    Decimals stay decimals, so tolerances are exact. Text meeting a number is
    read as a number (NULL when it is not one); a tolerance on dates counts days.
    """
    if isinstance(a_type, T.StringType) and not isinstance(b_type, T.StringType):
        a_type = _text_as(b_type)
        a = a.try_cast(a_type)
    elif isinstance(b_type, T.StringType) and not isinstance(a_type, T.StringType):
        b_type = _text_as(a_type)
        b = b.try_cast(b_type)
    numeric = _numeric(a_type) and _numeric(b_type)
    dates = isinstance(a_type, T.DateType) and isinstance(b_type, T.DateType)

    if mode != EXACT and not numeric:
        raise ComparisonError(f"mode {mode} needs numbers, got {a_type.simpleString()} and {b_type.simpleString()}")

    if numeric:
        exact_decimal = isinstance(a_type, T.DecimalType) or isinstance(b_type, T.DecimalType)
        lit_type = T.DecimalType(18, 2) if exact_decimal else T.DoubleType()
        if exact_decimal and not (isinstance(a_type, T.DecimalType) and isinstance(b_type, T.DecimalType)):
            # A decimal against an integer stays exact; against a double it is a double.
            if isinstance(a_type, (T.FloatType, T.DoubleType)) or isinstance(b_type, (T.FloatType, T.DoubleType)):
                lit_type = T.DoubleType()
        if mode == ABS:
            x, y = F.abs(a), F.abs(b)
        else:
            x, y = a, b
        if mode == OPPOSITE:
            if tolerance is None:
                pred = x != -y
            else:
                pred = F.abs(x + y) > _tolerance_literal(tolerance, lit_type)
        elif tolerance is None:
            pred = x != y
        else:
            pred = F.abs(x - y) > _tolerance_literal(tolerance, lit_type)
    elif dates and tolerance is not None:
        pred = F.abs(F.datediff(a, b)) > F.lit(int(tolerance))
    else:
        pred = a != b

    both = a.isNotNull() & b.isNotNull()
    if null_is_mismatch:
        one = a.isNull() != b.isNull()
        return F.coalesce(both & pred, F.lit(False)) | one
    return F.coalesce(both & pred, F.lit(False))
