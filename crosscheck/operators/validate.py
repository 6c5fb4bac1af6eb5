"""Running rule suites over tables.

``validate(df, rules)`` evaluates every rule in one aggregate over one scan of
the table. Rules that cannot run (unknown type, missing column, missing or
invalid pattern, condition that does not analyse) are found before the scan and
reported as failed rows with an ``error``; the others still run. If the fused
aggregate fails at run time (for example a cast error raised by a custom
condition in ANSI mode), the rules are retried one by one so only the faulty
rule is reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.functions.rules import Rule, RuleError, quote_identifier
from crosscheck.workspace import in_parallel

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("violations", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("dataset_pos", T.IntegerType()),
    ]
)


#: What a rule can do wrong on data; anything else, like a lost executor, is no fault of a rule.
DATA_ERRORS = (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
)


def _error_text(exc: Exception) -> str:
    text = str(exc).strip()
    return f"{type(exc).__name__}: {text}" if text else type(exc).__name__


def check_patterns(spark: SparkSession, patterns: Sequence[str]) -> dict[str, str]:
    """Map each invalid regular expression to its error.

    A bad pattern passes analysis and fails only when run. Patterns that the
    ``regex`` module (close to Java's dialect) accepts are taken as valid; the
    rest are tried one by one on a one-row frame, so only suspect patterns cost
    a Spark job. A pattern that still fails on the data is caught when the
    rules are retried one by one.
    """
    try:
        import regex
    except ImportError:
        regex = None
    suspects = []
    for p in sorted(set(p for p in patterns if p)):
        if regex is None:
            suspects.append(p)
            continue
        try:
            regex.compile(p)
        except Exception:
            suspects.append(p)
    if not suspects:
        return {}
    probe = spark.range(1).select(F.lit("x").alias("s"))
    bad = {}
    for p in suspects:
        try:
            probe.select(F.col("s").rlike(p)).collect()
        except DATA_ERRORS as exc:
            bad[p] = f"invalid pattern: {_error_text(exc)}"
    return bad


def usable_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[list[Rule], dict[int, str]]:
    """Split rules into those that can run on ``df`` and the errors of the rest (by index)."""
    errors: dict[int, str] = {}
    for i, rule in enumerate(rules):
        try:
            rule.check(df)
        except RuleError as exc:
            errors[i] = str(exc)
    patterns = [r.pattern for i, r in enumerate(rules) if i not in errors and r.rule_type == "format"]
    bad = check_patterns(df.sparkSession, patterns)
    for i, rule in enumerate(rules):
        if i not in errors and rule.rule_type == "format" and rule.pattern in bad:
            errors[i] = bad[rule.pattern]
    return [r for i, r in enumerate(rules) if i not in errors], errors


def _counts(df: DataFrame, rules: Sequence[Rule], indices: Sequence[int]) -> tuple[int, dict[int, int], dict[int, str]]:
    """Row count and violations per rule index: one scan for all rules, rule by rule only if that fails."""

    def run(idx: Sequence[int]) -> tuple[int, dict[int, int]]:
        aggs = [F.count(F.lit(1)).alias("_total")]
        aggs += [rules[i].aggregate(df).cast("long").alias(f"_r{i}") for i in idx]
        row = df.agg(*aggs).collect()[0]
        return row["_total"], {i: row[f"_r{i}"] for i in idx}

    try:
        total, counts = run(indices)
        return total, counts, {}
    except DATA_ERRORS:  # some rule fails at run time; find which
        pass
    total, counts, errors = None, {}, {}
    for i in indices:
        try:
            total, one = run([i])
            counts.update(one)
        except DATA_ERRORS as exc:
            errors[i] = f"condition failed: {_error_text(exc)}"
    if total is None:
        total = df.agg(F.count(F.lit(1))).collect()[0][0]
    return total, counts, errors


def failing_rules(df: DataFrame, rules: Sequence[Rule]) -> dict[int, str]:
    """Errors, by place in ``rules``, of the row-level rules that fail on a value of ``df``.

    Custom conditions and bounds or patterns on other types can pass analysis
    and fail on a value, so these are tried in one scan of their columns.
    """
    risky = [i for i, r in enumerate(rules) if r.rule_type not in ("not_null", "unique")]
    return _counts(df, rules, risky)[2] if risky else {}


def running_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules that run on every row of ``df``."""
    ok, _ = usable_rules(df, rules)
    failing = failing_rules(df, ok)
    return [r for i, r in enumerate(ok) if i not in failing]


def validate(
    df: DataFrame,
    rules: Sequence[Rule | dict],
    dataset: str | None = None,
    dataset_pos: int = 0,
) -> DataFrame:
    """One result row per rule: ``passed``, ``violations``, ``error``, ``total_rows``.

    The table is read once for all rules (the row count rides along); the
    result is a small table built from that one aggregate row.
    """
    rules = [r if isinstance(r, Rule) else Rule.from_dict(r) for r in rules]
    spark = df.sparkSession
    ok, errors = usable_rules(df, rules)
    indices = [i for i in range(len(rules)) if i not in errors]
    total, counts, run_errors = _counts(df, rules, indices)
    errors.update(run_errors)
    rows = []
    for i, rule in enumerate(rules):
        err = errors.get(i)
        violations = 0 if err is not None else int(counts[i])
        rows.append(
            (
                dataset if dataset is not None else rule.dataset,
                rule.rule_id,
                rule.position,
                rule.rule_name,
                rule.rule_type,
                rule.column,
                err is None and violations == 0,
                violations,
                err,
                int(total),
                dataset_pos,
            )
        )
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def validate_all(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
) -> DataFrame:
    """Each table with the rules of its dataset, results labelled by dataset.

    Datasets keep the order of ``tables``; ``dataset_pos`` records it.
    """
    spark = next(iter(tables.values())).sparkSession
    jobs = []
    for pos, (name, df) in enumerate(tables.items()):
        own = [r for r in rules if r.dataset == name]
        own.sort(key=lambda r: (r.position if r.position is not None else 0, r.rule_id or 0))
        jobs.append(lambda df=df, own=own, name=name, pos=pos: validate(df, own, dataset=name, dataset_pos=pos))
    parts = in_parallel(jobs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], RESULT_SCHEMA)


def validate_groups(df: DataFrame, rules: Sequence[Rule], group: str) -> DataFrame:
    """Rules applied to each ``group`` value's rows as its own dataset.

    One grouped aggregate computes every rule for every group; rules in error
    are left out. Rows: ``group, rule_id, rule_name, total_rows, violations, passed``.
    """
    ok = running_rules(df, rules)
    if not ok:
        schema = T.StructType(
            [
                T.StructField(group, df.schema[group].dataType),
                T.StructField("rule_id", T.LongType()),
                T.StructField("rule_name", T.StringType()),
                T.StructField("total_rows", T.LongType()),
                T.StructField("violations", T.LongType()),
                T.StructField("passed", T.BooleanType()),
            ]
        )
        return df.sparkSession.createDataFrame([], schema)
    aggs = [F.count(F.lit(1)).cast("long").alias("_total")]
    aggs += [r.aggregate(df).cast("long").alias(f"_r{i}") for i, r in enumerate(ok)]
    grouped = df.groupBy(group).agg(*aggs)
    structs = [
        F.struct(
            F.lit(r.rule_id).cast("long").alias("rule_id"),
            F.lit(r.rule_name).alias("rule_name"),
            F.col("_total").alias("total_rows"),
            F.col(f"_r{i}").alias("violations"),
            (F.col(f"_r{i}") == 0).alias("passed"),
        )
        for i, r in enumerate(ok)
    ]
    return grouped.select(group, F.inline(F.array(*structs)))


def violating_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    order: Sequence[str],
    row_id: str,
    cap: int = 1000,
    extra: Sequence[str] = ("reference_number",),
) -> DataFrame:
    """The first ``cap`` rows breaking each rule, in ``order`` (NULLs last).

    Row-level rules are exploded into one row per (rule, violating row). For
    ``unique``, a row violates when its value (NULL being one value) already
    occurred earlier in the order. That is decided without a window over the
    value: the first occurrence of every value is found by an aggregate (partial
    aggregation absorbs hot values and copies), and rows are then matched to it.
    Per rule, ``row_number() <= cap`` lets Spark keep only ``cap`` rows per rule
    and map task before the shuffle.
    """
    ok = running_rules(df, rules)
    order_cols = [F.col(quote_identifier(c)).asc_nulls_last() for c in order]
    keep = list(dict.fromkeys([*order, row_id, *extra]))
    parts = []

    row_rules = [r for r in ok if r.rule_type != "unique"]
    if row_rules:
        broken = [F.when(r.violation(df), F.lit(i)) for i, r in enumerate(row_rules)]
        values = [
            (F.col(quote_identifier(r.column)) if r.column else F.lit(None)).cast("string").alias(f"_v{i}")
            for i, r in enumerate(row_rules)
        ]
        exploded = df.select(
            *[F.col(quote_identifier(c)) for c in keep],
            *values,
            F.explode(F.filter(F.array(*broken), lambda x: x.isNotNull())).alias("_rule"),
        )
        value = F.lit(None).cast("string")
        for i in range(len(row_rules)):
            value = F.when(F.col("_rule") == i, F.col(f"_v{i}")).otherwise(value)
        rule_name = F.lit(None).cast("string")
        for i, r in enumerate(row_rules):
            rule_name = F.when(F.col("_rule") == i, F.lit(r.rule_name)).otherwise(rule_name)
        parts.append(exploded.select(*keep, rule_name.alias("rule_name"), value.alias("value")))

    for r in (r for r in ok if r.rule_type == "unique"):
        parts.append(_unique_violators(df, r, order, keep, cap))

    if not parts:
        schema = T.StructType(
            [
                T.StructField("rule_name", T.StringType()),
                T.StructField("row_rank", T.IntegerType()),
                T.StructField("row_id", T.StringType()),
                *[T.StructField(c, df.schema[c].dataType) for c in extra if c != row_id],
                T.StructField("value", T.StringType()),
            ]
        )
        return df.sparkSession.createDataFrame([], schema)
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    w = Window.partitionBy("rule_name").orderBy(*order_cols)
    ranked = allv.withColumn("row_rank", F.row_number().over(w)).where(F.col("row_rank") <= cap)
    return ranked.select(
        "rule_name",
        F.col("row_rank").cast("int"),
        F.col(quote_identifier(row_id)).cast("string").alias("row_id"),
        *[F.col(quote_identifier(c)) for c in extra if c != row_id],
        "value",
    )


def _unique_violators(df: DataFrame, rule: Rule, order: Sequence[str], keep: Sequence[str], cap: int) -> DataFrame:
    """Rows whose value of ``rule.column`` occurred earlier in ``order``.

    Rows are first compacted into groups of identical projections with a count.
    Each value's first group in order is found by ``min`` of a struct (ordering
    NULLs last via a flag). A group then contributes all its copies as
    violations, except one copy in the value's first group. Only the earliest
    ``cap`` groups per rule can reach the result, so copies are expanded after
    a bounded take.
    """
    col = rule.column
    v = "_value"
    proj = df.select(F.col(quote_identifier(col)).alias(v), *[F.col(quote_identifier(c)) for c in keep])
    groups = proj.groupBy(v, *keep).agg(F.count(F.lit(1)).alias("_copies"))
    sort_key = F.struct(
        *[s for c in order for s in (F.col(quote_identifier(c)).isNull().alias(f"_n_{c}"), F.col(quote_identifier(c)).alias(f"_o_{c}"))],
        *[F.col(quote_identifier(c)).alias(f"_k_{c}") for c in keep if c not in order],
    )
    with_key = groups.withColumn("_sort", sort_key)
    # NULL is one value: give it a stand-in key that no text value can equal.
    vkey = F.when(F.col(v).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(v).cast("string")))
    firsts = with_key.groupBy(vkey.alias("_vkey")).agg(F.min("_sort").alias("_first"))
    marked = with_key.withColumn("_vkey", vkey).join(firsts, "_vkey", "inner")
    violating = marked.withColumn(
        "_viol", F.col("_copies") - F.when(F.col("_sort") == F.col("_first"), F.lit(1)).otherwise(F.lit(0))
    ).where(F.col("_viol") > 0)
    order_cols = [F.col(quote_identifier(c)).asc_nulls_last() for c in order]
    head = violating.orderBy(*order_cols).limit(cap)
    expanded = head.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_viol"), F.lit(cap)))))
    return expanded.select(*keep, F.lit(rule.rule_name).alias("rule_name"), F.col(v).cast("string").alias("value"))
