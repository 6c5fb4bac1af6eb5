"""Two-table reconciliation: match rows on keys, classify them, compare values.

``reconcile(left, right, keys, comparisons)`` builds one full outer equi-join and
derives everything from it:

* ``rows``: every joined row with ``status`` ``matched``, ``discrepant``,
  ``missing_left`` (only on the right) or ``missing_right`` (only on the left),
  the keys (taken from whichever side has the row), the prefixed columns of
  both sides and ``failed_checks``, the comparisons a matched pair fails.
* ``matched``, ``missing_left``, ``missing_right``, ``discrepancies``: filters of
  ``rows``. Filtering on the side markers lets Catalyst turn the full outer join
  into an inner, right outer or left outer join.
* ``summary()``: the one-row metrics, counted over grouped rows; keys with very
  many different values are compared block by block.

Keys use plain equality: NULL keys never match, and repeated keys multiply.
NULL-key rows are spread over the join's partitions by a salt that takes part in
the join condition but never changes its outcome, so they do not pile into one
task; the salt comes from each row's position, so it reads no column. Hot
keys can be split: the rows of the side that holds many are spread over
``salt_buckets`` buckets and the other side's rows copied into each bucket;
copies that met nothing in their bucket are dropped (the key is on the split
side, so those rows are matched elsewhere).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.functions.compare import Comparison, ComparisonError, disagreement, resolve_name
from crosscheck.workspace import materialize

MATCHED = "matched"
DISCREPANT = "discrepant"
MISSING_LEFT = "missing_left"
MISSING_RIGHT = "missing_right"

_LEFT_MARK = "_left_present"
_RIGHT_MARK = "_right_present"
_SALT = "_join_salt"
_COUNT = "_equal_rows"
_BLOCKS = ("_left_block", "_right_block")
# Different values of one key and side that a task compares with as many of the other side.
BLOCK_ROWS = 2_000
# Joined pairs that weigh as much in a task as one row held for the join.
PAIRS_PER_ROW = 100


def quoted(name: str) -> Column:
    """Column reference that survives dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def label_sides(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Keep the key columns, prefix every other column with ``prefix``."""
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ComparisonError(f"key columns not found: {missing}")
    cols = [quoted(k) for k in keys]
    cols += [quoted(c).alias(prefix + c) for c in df.columns if c not in keys]
    return df.select(*cols)


@dataclass(frozen=True)
class Check:
    """A comparison resolved against the two tables."""

    comparison: Comparison
    left_column: str
    right_column: str

    @property
    def spec(self) -> str:
        return self.comparison.spec


def resolve_checks(
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    comparisons: Iterable[Comparison | str],
    left_prefix: str = "bank_",
    right_prefix: str = "gl_",
    on_missing: str = "raise",
) -> list[Check]:
    """Bind each comparison to a column on each side.

    ``on_missing="raise"`` rejects a comparison naming an unknown column;
    ``"skip"`` drops it.
    """
    checks = []
    for comp in comparisons:
        comp = Comparison.parse(comp)
        lcol = resolve_name(comp.left, list(left_columns), left_prefix)
        rcol = resolve_name(comp.right, list(right_columns), right_prefix)
        if lcol is None or rcol is None:
            if on_missing == "skip":
                continue
            missing = [n for n, c in ((comp.left, lcol), (comp.right, rcol)) if c is None]
            raise ComparisonError(f"comparison {comp.spec!r} names missing column(s): {', '.join(missing)}")
        checks.append(Check(comp, lcol, rcol))
    return checks


@dataclass
class Reconciliation:
    """The classified result of matching a left and a right table."""

    rows: DataFrame
    left: DataFrame
    right: DataFrame
    keys: list[str]
    checks: list[Check]
    left_prefix: str
    right_prefix: str
    left_columns: list[str] = field(default_factory=list)
    right_columns: list[str] = field(default_factory=list)
    null_is_mismatch: bool = False

    @property
    def matched(self) -> DataFrame:
        """Pairs with the key on both sides, whether or not the values agree."""
        return self.rows.where(F.col(_LEFT_MARK) & F.col(_RIGHT_MARK)).drop(_LEFT_MARK, _RIGHT_MARK)

    @property
    def missing_left(self) -> DataFrame:
        """Right rows with no left counterpart (missing in source 1)."""
        return self.rows.where(F.col(_LEFT_MARK).isNull()).drop(_LEFT_MARK, _RIGHT_MARK)

    @property
    def missing_right(self) -> DataFrame:
        """Left rows with no right counterpart (missing in source 2)."""
        return self.rows.where(F.col(_RIGHT_MARK).isNull()).drop(_LEFT_MARK, _RIGHT_MARK)

    @property
    def discrepancies(self) -> DataFrame:
        """Matched pairs failing at least one comparison, each listed once."""
        return self.discrepancies_with_sides.drop(_LEFT_MARK, _RIGHT_MARK)

    @property
    def discrepancies_with_sides(self) -> DataFrame:
        # Naming both sides lets Spark join inner, which also lets it split skewed keys.
        return self.rows.where(F.col(_LEFT_MARK) & F.col(_RIGHT_MARK) & (F.col("status") == DISCREPANT))

    @property
    def classified(self) -> DataFrame:
        """All rows with their status, without the internal side markers."""
        return self.rows.drop(_LEFT_MARK, _RIGHT_MARK)

    def left_column(self, name: str) -> str:
        """Name of left column ``name`` in ``rows``."""
        return name if name in self.keys else self.left_prefix + name

    def right_column(self, name: str) -> str:
        """Name of right column ``name`` in ``rows``."""
        return name if name in self.keys else self.right_prefix + name

    def check_columns(self, check: Check) -> tuple[Column, Column]:
        return (
            self._side_value(check.left_column, self.left_prefix, _LEFT_MARK),
            self._side_value(check.right_column, self.right_prefix, _RIGHT_MARK),
        )

    def disagrees(self, check: Check) -> Column:
        """Whether a matched pair fails ``check``."""
        a, b = self.check_columns(check)
        types = self.left.schema[check.left_column].dataType, self.right.schema[check.right_column].dataType
        return disagreement(a, b, *types, check.comparison.mode, check.comparison.tolerance, self.null_is_mismatch)

    def _side_value(self, column: str, prefix: str, mark: str) -> Column:
        if column in self.keys:
            # A key compared with itself: the side's own value, NULL when absent.
            return F.when(F.col(mark), quoted(column))
        return quoted(prefix + column)

    def counts(self, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Counts of the joined rows: matched, missing, discrepant.

        Rows with equal keys and compared values are grouped on each side and
        their numbers multiplied, so repeated rows are never paired one by one.
        Matched and missing rows need only the numbers per key. Discrepancies
        need the pairs of different values; see ``_blocks`` for how a key with
        more than ``block_rows`` of them on a side is spread over tasks.
        """
        lcols = dict.fromkeys([*self.keys, *(c.left_column for c in self.checks)])
        rcols = dict.fromkeys([*self.keys, *(c.right_column for c in self.checks)])
        left, right = (
            side.groupBy(*map(quoted, cols)).agg(F.count(F.lit(1)).cast("long").alias(_COUNT))
            for side, cols in ((self.left, lcols), (self.right, rcols))
        )
        per_key = self._per_key(left, right)
        l, r = F.col("left_rows"), F.col("right_rows")

        def total(rows: Column) -> Column:
            return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

        out = per_key.agg(
            total(l * r).alias("matched_records"),
            total(F.when(l.isNull(), r)).alias("missing_in_source1"),
            total(F.when(r.isNull(), l)).alias("missing_in_source2"),
        )
        if not self.checks:
            return out.withColumn("discrepancies", F.lit(0).cast("long"))
        large = per_key.where(l.isNotNull() & r.isNotNull() & (F.greatest("left_values", "right_values") > block_rows))
        large = materialize(
            large.select(
                *[F.col(f"key{i}") for i in range(len(self.keys))],
                F.ceil(F.col("left_values") / block_rows).alias("left_blocks"),
                F.ceil(F.col("right_values") / block_rows).alias("right_blocks"),
            ),
            "large-keys",
        )
        keys = self.keys
        if large.head(1):
            left = _blocks(left, keys, large, "left_blocks", "right_blocks", _BLOCKS)
            right = _blocks(right, keys, large, "right_blocks", "left_blocks", _BLOCKS[::-1])
            keys = [*keys, *_BLOCKS]
        rec = reconcile(
            left,
            right,
            keys,
            [replace(c.comparison, left=c.left_column, right=c.right_column) for c in self.checks],
            self.left_prefix,
            self.right_prefix,
            null_is_mismatch=self.null_is_mismatch,
        )
        pairs = quoted(rec.left_column(_COUNT)) * quoted(rec.right_column(_COUNT))
        fails = reduce(or_, [F.coalesce(rec.disagrees(check), F.lit(False)) for check in rec.checks])
        failing = rec.rows.where(F.col(_LEFT_MARK) & F.col(_RIGHT_MARK) & fails)
        return out.withColumn("discrepancies", failing.agg(total(pairs)).scalar())

    def _per_key(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Rows and different compared values per key on each side, from grouped rows; NULL where a side lacks the key."""
        sides = [
            grouped.groupBy(*[quoted(k).alias(f"key{i}") for i, k in enumerate(self.keys)]).agg(
                F.sum(_COUNT).alias(f"{name}_rows"), F.count(F.lit(1)).alias(f"{name}_values")
            )
            for name, grouped in (("left", left), ("right", right))
        ]
        return sides[0].join(sides[1], [f"key{i}" for i in range(len(self.keys))], "full_outer")

    def summary(self, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """One row: the six counts and ``match_rate``.

        Input totals are counted on the inputs, since repeated keys make the
        joined rows outnumber them.
        """
        total1 = self.left.agg(F.count(F.lit(1)).cast("long")).scalar()
        total2 = self.right.agg(F.count(F.lit(1)).cast("long")).scalar()
        out = self.counts(block_rows).select(
            total1.alias("total_records_source1"), total2.alias("total_records_source2"), "*"
        )
        denominator = F.col("total_records_source1") + F.col("missing_in_source1")
        return out.select(
            "total_records_source1",
            "total_records_source2",
            "matched_records",
            "missing_in_source1",
            "missing_in_source2",
            "discrepancies",
            F.when(denominator == 0, F.lit(0.0))
            .otherwise(F.col("matched_records") / denominator)
            .cast("double")
            .alias("match_rate"),
        )


def _blocks(grouped: DataFrame, keys: Sequence[str], large: DataFrame, own: str, other: str, names: Sequence[str]) -> DataFrame:
    """Cut the rows of large keys into blocks, so that many tasks can pair them.

    With the left rows of a key in ``m`` blocks and the right rows in ``n``, each
    left row is copied to all ``n`` right blocks and each right row to all ``m``
    left ones. Joined on both block numbers, every pair then meets exactly once,
    in one of ``m * n`` groups of bounded size. Rows are unique here, so a hash of
    their values picks the block, the same one if a task is repeated. Rows with a
    NULL key pair with nothing and are left out.
    """
    present = grouped
    for k in keys:
        present = present.where(quoted(k).isNotNull())
    condition = [present[f"`{k}`"] == large[f"key{i}"] for i, k in enumerate(keys)]
    hashed = F.xxhash64(*[quoted(c) for c in grouped.columns])
    mine, theirs = F.coalesce(F.col(own), F.lit(1)), F.coalesce(F.col(other), F.lit(1))
    return present.join(large, condition, "left").select(
        *[quoted(c) for c in grouped.columns],
        F.pmod(hashed, mine).alias(names[0]),
        F.explode(F.sequence(F.lit(0).cast("long"), theirs - 1)).alias(names[1]),
    )


def _bucket_counts(keys, default: int) -> dict:
    """``{key: buckets}`` from a mapping, or from a list of keys with ``default`` buckets each."""
    if not keys:
        return {}
    if isinstance(keys, dict):
        return {k: max(1, int(n)) for k, n in keys.items()}
    return {k: default for k in keys}


def _salted(side: DataFrame, salt_expr: Column, mark: str) -> DataFrame:
    return side.withColumn(mark, F.lit(True)).withColumn(_SALT, salt_expr)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    comparisons: Iterable[Comparison | str] = (),
    left_prefix: str = "bank_",
    right_prefix: str = "gl_",
    on_missing: str = "raise",
    null_is_mismatch: bool = False,
    hot_keys: Sequence | None = None,
    salt_buckets: int = 64,
    hot_right_keys: Sequence | None = None,
) -> Reconciliation:
    """Match ``left`` and ``right`` on ``keys`` and classify every row.

    ``comparisons`` are specs or ``Comparison`` objects checked on matched
    pairs. ``hot_keys`` are keys whose left rows are split over buckets (their
    right rows copied to each), given as a list (``salt_buckets`` buckets each)
    or as ``{key: buckets}``; ``hot_right_keys`` the same with the sides
    swapped. A split key must be present on its split side, as
    ``detect_hot_keys`` guarantees. Single key only.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("reconcile needs at least one key column")
    for k in keys:
        if k not in left.columns or k not in right.columns:
            raise ComparisonError(f"key column {k!r} must exist on both sides")
    checks = resolve_checks(left.columns, right.columns, comparisons, left_prefix, right_prefix, on_missing)

    lside = label_sides(left, keys, left_prefix)
    rside = label_sides(right, keys, right_prefix)

    any_null_left = F.lit(False)
    for k in keys:
        any_null_left = any_null_left | quoted(k).isNull()
    # Salt only NULL-key rows: they can never match, so the salt spreads them
    # over partitions without changing which rows pair. The row's position in
    # its input partition spreads even exact copies, and reads no column, so
    # column pruning still reaches the scan.
    spread = F.monotonically_increasing_id() % 1024 + 1
    lsalt = F.when(any_null_left, spread).otherwise(F.lit(0))
    any_null_right = F.lit(False)
    for k in keys:
        any_null_right = any_null_right | quoted(k).isNull()
    rsalt = F.when(any_null_right, -spread).otherwise(F.lit(0))

    split_left = _bucket_counts(hot_keys, salt_buckets)
    split_right = _bucket_counts(hot_right_keys, salt_buckets)
    if (split_left or split_right) and len(keys) != 1:
        raise ValueError("hot keys need a single key column")
    lcopy, rcopy = "_left_copy", "_right_copy"
    if split_left or split_right:
        key = quoted(keys[0])
        none = F.array(F.lit(-1))

        def buckets_of(split: dict) -> Column:
            """Bucket count of the row's key when it is split, else NULL."""
            if not split:
                return F.lit(None).cast("long")
            pairs = [x for k, n in split.items() for x in (F.lit(k), F.lit(int(n)).cast("long"))]
            return F.element_at(F.create_map(*pairs), key)

        nl, nr = buckets_of(split_left), buckets_of(split_right)
        position = F.monotonically_increasing_id()
        # Split side: each row goes to one of its key's buckets. Other side: a copy per bucket.
        lside = lside.withColumn(lcopy, F.explode(F.when(nr.isNotNull(), F.sequence(F.lit(0).cast("long"), nr - 1)).otherwise(none)))
        rside = rside.withColumn(rcopy, F.explode(F.when(nl.isNotNull(), F.sequence(F.lit(0).cast("long"), nl - 1)).otherwise(none)))
        lsalt = (
            F.when(nl.isNotNull(), -(position % nl + 2000))
            .when(F.col(lcopy) >= 0, -(F.col(lcopy) + 2000))
            .otherwise(lsalt)
        )
        rsalt = (
            F.when(nr.isNotNull(), -(position % nr + 2000))
            .when(F.col(rcopy) >= 0, -(F.col(rcopy) + 2000))
            .otherwise(rsalt)
        )

    l = _salted(lside, lsalt, _LEFT_MARK).alias("l")
    r = _salted(rside, rsalt, _RIGHT_MARK).alias("r")
    cond = None
    for k in keys + [_SALT]:
        c = F.col(f"l.`{k}`") == F.col(f"r.`{k}`")
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "full_outer")
    if split_left or split_right:
        # A copy that met no row of the split side in its bucket: the key is on
        # that side, so the copied row is matched in other buckets.
        joined = joined.where(
            ~(F.col(f"l.{_LEFT_MARK}").isNull() & (F.col(f"r.{rcopy}") >= 0))
            & ~(F.col(f"r.{_RIGHT_MARK}").isNull() & (F.col(f"l.{lcopy}") >= 0))
        )

    lcols = [c for c in lside.columns if c not in keys and c != lcopy]
    rcols = [c for c in rside.columns if c not in keys and c != rcopy]
    select = [F.coalesce(F.col(f"l.`{k}`"), F.col(f"r.`{k}`")).alias(k) for k in keys]
    select += [F.col(f"l.`{c}`").alias(c) for c in lcols]
    select += [F.col(f"r.`{c}`").alias(c) for c in rcols]
    select += [F.col(f"l.{_LEFT_MARK}").alias(_LEFT_MARK), F.col(f"r.{_RIGHT_MARK}").alias(_RIGHT_MARK)]
    base = joined.select(*select)

    rec = Reconciliation(
        rows=base,
        left=left,
        right=right,
        keys=keys,
        checks=checks,
        left_prefix=left_prefix,
        right_prefix=right_prefix,
        left_columns=list(left.columns),
        right_columns=list(right.columns),
        null_is_mismatch=null_is_mismatch,
    )
    flags = [F.when(rec.disagrees(check), F.lit(check.spec)) for check in checks]
    matched = F.col(_LEFT_MARK) & F.col(_RIGHT_MARK)
    if flags:
        failed = F.when(matched, F.filter(F.array(*flags), lambda x: x.isNotNull())).otherwise(
            F.array().cast(T.ArrayType(T.StringType()))
        )
    else:
        failed = F.array().cast(T.ArrayType(T.StringType()))
    status = (
        F.when(F.col(_LEFT_MARK).isNull(), F.lit(MISSING_LEFT))
        .when(F.col(_RIGHT_MARK).isNull(), F.lit(MISSING_RIGHT))
        .when(F.size("failed_checks") > 0, F.lit(DISCREPANT))
        .otherwise(F.lit(MATCHED))
    )
    rows = base.withColumn("failed_checks", failed).withColumn("status", status)
    rec.rows = rows.select("status", *[quoted(c) for c in rows.columns if c != "status"])
    return rec


def unmatched(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys appear in no row of ``other`` (NULL keys never match).

    ``other`` is reduced to its distinct non-NULL keys first (partial
    aggregation absorbs hot keys), then an anti join keeps the rest of ``df``.
    Both sides join on one struct of (has a NULL key, keys, salt): rows of
    ``df`` with a NULL key get a salt from their position, which spreads them
    over the join's partitions, and they can never equal a key of ``other``.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | quoted(k).isNull()
    salt = F.when(any_null, F.monotonically_increasing_id() % 1024 + 1).otherwise(F.lit(0).cast("long"))
    probe = F.struct(any_null.alias("n"), *[quoted(k).alias(f"k{i}") for i, k in enumerate(keys)], salt.alias("s"))
    salted = df.withColumn(_SALT, probe)
    present = other.select(*[quoted(k) for k in keys])
    for k in keys:
        present = present.where(quoted(k).isNotNull())
    key_struct = F.struct(F.lit(False).alias("n"), *[quoted(k).alias(f"k{i}") for i, k in enumerate(keys)], F.lit(0).cast("long").alias("s"))
    present = present.select(key_struct.cast(salted.schema[_SALT].dataType).alias(_SALT)).distinct()
    # Read back as a table, the keys leave adaptive execution free to split hot keys of ``df``.
    present = materialize(present, "keys")
    return salted.join(present, salted[_SALT] == present[_SALT], "left_anti").drop(_SALT)


def detect_hot_keys(
    left: DataFrame,
    right: DataFrame | None,
    key: str,
    min_rows: int,
    max_buckets: int = 4096,
) -> tuple[dict, dict]:
    """Keys with ``min_rows`` rows on a side or 100 times as many pairs, with how many buckets to split them into.

    Returns ``({key: buckets} to split on the left, {key: buckets} to split on
    the right)``: a key is split on the side where it has more rows, into about
    one bucket per ``min_rows`` rows or 100 times as many pairs (at most
    ``max_buckets``). Per-key counts come from key-only scans with partial
    aggregation. No more keys can qualify than ``min_rows`` (or ten times the
    square root of it) fits into the tables' rows, which bounds the maps.
    """
    k = quoted(key)
    sides = left.where(k.isNotNull()).select(k.alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    if right is not None:
        sides = sides.unionByName(
            right.where(k.isNotNull()).select(k.alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
        )
    # One shuffle by key for both sides, after map-side partial sums.
    both = sides.groupBy("_k").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    big = F.greatest("_l", "_r")
    pairs = F.col("_l").cast("double") * F.col("_r")
    rows = both.where((big >= min_rows) | (pairs >= PAIRS_PER_ROW * min_rows)).collect()

    def buckets(n: int, pairs: int) -> int:
        wanted = max(-(-n // max(1, min_rows)), -(-pairs // (PAIRS_PER_ROW * max(1, min_rows))))
        return max(2, min(max_buckets, n, wanted))

    split_left = {r["_k"]: buckets(r["_l"], r["_l"] * r["_r"]) for r in rows if r["_l"] >= r["_r"]}
    split_right = {r["_k"]: buckets(r["_r"], r["_l"] * r["_r"]) for r in rows if r["_l"] < r["_r"]}
    return split_left, split_right
