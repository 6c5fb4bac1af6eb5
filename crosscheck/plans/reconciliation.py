"""Statement-to-ledger reconciliation jobs.

The statement (``bank_statement``) is the left side and the ledger
(``ledger_entries`` plus ``net_amount``) the right; rows pair on exactly equal
``reference_number``. Each job takes the folder of landing tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.functions.compare import Comparison, ComparisonError, disagreement
from crosscheck.operators.reconcile import (
    BLOCK_ROWS,
    DISCREPANT,
    MATCHED,
    MISSING_LEFT,
    MISSING_RIGHT,
    Reconciliation,
    detect_hot_keys,
    label_sides,
    reconcile,
    resolve_checks,
    unmatched,
)
from crosscheck.operators.reports import distribution, threshold_gate
from crosscheck.operators.topk import top_k, top_k_per_group
from crosscheck.plans.common import (
    KEY,
    LEFT_PREFIX,
    DEFAULT_SUITE,
    RIGHT_PREFIX,
    comparison_suites,
    ledger,
    ledger_with_net,
    statement,
    suite_specs,
)
from crosscheck.sources.files import load
from crosscheck.sources.sinks import export
from crosscheck.workspace import in_parallel, run_path

MATCH_THRESHOLD = 0.90
# Rows of one key that one join task should not have to hold; such keys are split.
HOT_KEY_ROWS = 1_000_000

PAIR_COLUMNS = ["reference_number", "bank_transaction_id", "gl_gl_transaction_id"]


def statement_to_ledger(
    spark: SparkSession, folder: str, specs: list[str] | None = None, hot_key_rows: int = HOT_KEY_ROWS, suite: str | None = None
) -> Reconciliation:
    """Reconcile the statement against the ledger with net amounts.

    Keys with at least ``hot_key_rows`` rows on a side are split over buckets,
    so no single join task holds them whole. ``suite`` names a comparison
    suite to read instead of passing ``specs``; reading it and counting keys
    run as concurrent jobs.
    """
    left, right = statement(spark, folder), ledger_with_net(spark, folder)
    tasks = [lambda: detect_hot_keys(left, right, KEY, hot_key_rows)]
    if suite is not None:
        tasks.append(lambda: suite_specs(spark, folder, suite))
    results = in_parallel(tasks)
    split_left, split_right = results[0]
    if suite is not None:
        specs = results[1]
    return reconcile(
        left, right, [KEY], specs or [], LEFT_PREFIX, RIGHT_PREFIX, hot_keys=split_left, hot_right_keys=split_right
    )


def classified(spark: SparkSession, folder: str) -> Reconciliation:
    """The reconciliation with the default comparison suite."""
    return statement_to_ledger(spark, folder, suite=DEFAULT_SUITE)


def label_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The statement prepared as the left side: key kept, other columns prefixed."""
    return label_sides(statement(spark, folder), [KEY], LEFT_PREFIX)


def ledger_net_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its signed net amount."""
    return ledger_with_net(spark, folder)


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined row classified as matched, missing_left or missing_right."""
    rec = statement_to_ledger(spark, folder)
    return rec.classified.select(
        "status",
        KEY,
        "bank_transaction_id",
        "bank_amount",
        "bank_transaction_date",
        "gl_gl_transaction_id",
        "gl_net_amount",
        "gl_posting_date",
    )


def reconcile_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose key is on both sides."""
    rec = statement_to_ledger(spark, folder)
    return rec.matched.select(
        KEY,
        "bank_transaction_id",
        "bank_amount",
        "bank_transaction_date",
        "gl_gl_transaction_id",
        "gl_net_amount",
        "gl_posting_date",
    )


def reconcile_missing_left(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that no statement line matches, with their own columns.

    The same rows as the ``missing_left`` class of the full reconciliation,
    found with an anti join against the statement's distinct keys.
    """
    return unmatched(ledger(spark, folder), statement(spark, folder), [KEY])


def reconcile_missing_right(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines that no ledger row matches, with their own columns."""
    return unmatched(statement(spark, folder), ledger(spark, folder), [KEY])


def reconcile_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs failing any check of the default suite, with the checks they fail."""
    rec = classified(spark, folder)
    return rec.discrepancies.select(*PAIR_COLUMNS, "bank_amount", "gl_net_amount", "failed_checks")


def _to_count(spark: SparkSession, folder: str, specs: list[str]) -> Reconciliation:
    """The statement-to-ledger reconciliation for jobs that only count; counting splits large keys itself."""
    return reconcile(statement(spark, folder), ledger_with_net(spark, folder), [KEY], specs, LEFT_PREFIX, RIGHT_PREFIX)


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row summary of the default reconciliation."""
    return _to_count(spark, folder, suite_specs(spark, folder)).summary()


def reconcile_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The default summary with every key above an even share of a join task compared block by block.

    A block holds at most a quarter of an even share of the statement rows per
    shuffle partition, and never more than the usual block. The counts equal
    the plain reconciliation's.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    share = statement(spark, folder).count() // (4 * partitions)
    return _to_count(spark, folder, suite_specs(spark, folder)).summary(min(BLOCK_ROWS, max(2, share)))


def reconcile_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of matched and missing rows."""
    return distribution(_to_count(spark, folder, []).counts())


def reconcile_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the match rate reaches the match threshold."""
    summary = _to_count(spark, folder, []).summary()
    return threshold_gate(summary, "match_rate", MATCH_THRESHOLD).select("match_rate", "threshold", "gate_passed")


def reconcile_exception_samples(spark: SparkSession, folder: str, per_status: int = 100) -> DataFrame:
    """Up to ``per_status`` rows of each exception class, in key order."""
    rec = classified(spark, folder)
    exceptions = rec.classified.where(F.col("status").isin(MISSING_LEFT, MISSING_RIGHT, DISCREPANT))
    order = [F.col(c).asc_nulls_last() for c in PAIR_COLUMNS]
    ranked = top_k_per_group(exceptions.select("status", *PAIR_COLUMNS), ["status"], order, per_status)
    return ranked.select("status", F.col("rank").cast("int").alias("rank"), *PAIR_COLUMNS)


def reconcile_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Summary when rows pair on reference_number and currency together."""
    rec = reconcile(statement(spark, folder), ledger(spark, folder), [KEY, "currency"], [], LEFT_PREFIX, RIGHT_PREFIX)
    return rec.summary()


def common_columns(left: DataFrame, right: DataFrame, keys: list[str]) -> list[str]:
    """Column names both tables share, except the keys, in left order."""
    right_names = set(right.columns)
    return [c for c in left.columns if c in right_names and c not in keys]


def reconcile_common_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary comparing every shared non-key column exactly."""
    left, right = statement(spark, folder), ledger(spark, folder)
    specs = [Comparison(c, c, label=c) for c in common_columns(left, right, [KEY])]
    return reconcile(left, right, [KEY], specs, LEFT_PREFIX, RIGHT_PREFIX).summary()


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-NULL key on each side, from one shuffle after map-side partial sums."""
    sides = (
        statement(spark, folder)
        .where(F.col(KEY).isNotNull())
        .select(KEY, F.lit(1).alias("l"), F.lit(0).alias("r"))
        .unionByName(ledger(spark, folder).where(F.col(KEY).isNotNull()).select(KEY, F.lit(0).alias("l"), F.lit(1).alias("r")))
    )
    return sides.groupBy(KEY).agg(F.sum("l").cast("long").alias("left_rows"), F.sum("r").cast("long").alias("right_rows"))


def reconcile_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated on either side and the pairs each will produce.

    Both sides are counted per key in one aggregate (partial sums before the
    shuffle), so hot keys cost one row per task.
    """
    counts = key_counts(spark, folder)
    return counts.where((F.col("left_rows") > 1) | (F.col("right_rows") > 1)).withColumn(
        "joined_pairs", F.col("left_rows") * F.col("right_rows")
    )


def reconcile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation counts per month: of the statement date, or the posting date for ledger-only rows.

    One join and one grouped pass over its rows; months are few, so partial
    aggregation leaves a handful of rows per task to shuffle.
    """
    rec = classified(spark, folder)
    month = F.date_format(F.coalesce(F.col("bank_transaction_date"), F.col("gl_posting_date")), "yyyy-MM")
    status = F.col("status")
    return (
        rec.classified.select(month.alias("month"), "status")
        .groupBy("month")
        .agg(
            F.count_if(status.isin(MATCHED, DISCREPANT)).cast("long").alias("matched_records"),
            F.count_if(status == MISSING_LEFT).cast("long").alias("missing_in_source1"),
            F.count_if(status == MISSING_RIGHT).cast("long").alias("missing_in_source2"),
            F.count_if(status == DISCREPANT).cast("long").alias("discrepancies"),
        )
    )


SKEW_REPORT_SIZE = 100


def reconcile_skew_report(spark: SparkSession, folder: str, top: int = SKEW_REPORT_SIZE) -> DataFrame:
    """The keys that produce the most joined pairs, with their share of all pairs.

    Rows per key on each side come from key-only partial counts; pairs are
    their product. Used to choose keys to split before a large reconciliation.
    """
    per_key = key_counts(spark, folder).withColumn("joined_pairs", F.col("left_rows") * F.col("right_rows"))
    total = per_key.agg(F.sum("joined_pairs")).scalar()
    order = [F.col("joined_pairs").desc(), F.col("left_rows").desc(), F.col(KEY)]
    ranked = top_k(per_key.where(F.col("joined_pairs") > 0), order, top)
    return ranked.select(
        F.col("rank").cast("int"),
        KEY,
        "left_rows",
        "right_rows",
        "joined_pairs",
        (F.col("joined_pairs") / total).cast("double").alias("pair_share"),
    )


def _single_comparison(spark: SparkSession, folder: str, spec: str) -> DataFrame:
    rec = statement_to_ledger(spark, folder, [spec])
    check = rec.checks[0]
    a, b = rec.check_columns(check)
    return rec.discrepancies_with_sides.select(*PAIR_COLUMNS, a.alias("a"), b.alias("b"))


def compare_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose currencies differ."""
    return _single_comparison(spark, folder, "currency:currency")


def compare_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose amount and net amount differ by more than 0.01."""
    return _single_comparison(spark, folder, "amount:net_amount:0.01")


def compare_abs(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose amount and net amount differ in magnitude."""
    return _single_comparison(spark, folder, "amount:net_amount:abs")


def compare_abs_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose magnitudes differ by more than 0.01."""
    return _single_comparison(spark, folder, "amount:net_amount:abs:0.01")


def compare_opposite(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose amount and net amount do not cancel."""
    return _single_comparison(spark, folder, "amount:net_amount:opposite")


def compare_opposite_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose amount and net amount miss cancelling by more than 0.01."""
    return _single_comparison(spark, folder, "amount:net_amount:opposite:0.01")


def _spec_flags(rec: Reconciliation, spec: str):
    """Failure flag of one spec on ``rec``'s rows, or the error that prevents it."""
    try:
        (check,) = resolve_checks(rec.left_columns, rec.right_columns, [spec], rec.left_prefix, rec.right_prefix)
        a, b = rec.check_columns(check)
        ltype = rec.left.schema[check.left_column].dataType
        rtype = rec.right.schema[check.right_column].dataType
        comp = check.comparison
        flag = disagreement(a, b, ltype, rtype, comp.mode, comp.tolerance)
        rec.rows.select(flag)  # types that can't be compared raise here, for this spec alone
        return flag, None
    except (ComparisonError, AnalysisException) as exc:
        return None, str(exc)


_SPEC_RESULT = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("suite", T.StringType()),
        T.StructField("spec", T.StringType()),
        T.StructField("discrepancies", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def compare_mapped_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Failing matched pairs for every comparison spec, counted in one pass over one join."""
    suites = comparison_suites(spark, folder)
    rec = statement_to_ledger(spark, folder)
    matched = rec.matched
    aggs, entries = [], []
    for suite, specs in suites.items():
        for spec_id, spec in specs:
            flag, error = _spec_flags(rec, spec)
            if flag is None:
                entries.append((spec_id, suite, spec, None, error))
            else:
                name = f"_c{len(aggs)}"
                aggs.append(F.count_if(flag).cast("long").alias(name))
                entries.append((spec_id, suite, spec, name, None))
    counts = matched.agg(*aggs) if aggs else spark.range(1).select()
    structs = [
        F.struct(
            F.lit(spec_id).cast("long").alias("spec_id"),
            F.lit(suite).alias("suite"),
            F.lit(spec).alias("spec"),
            (F.col(name) if name else F.lit(None)).cast("long").alias("discrepancies"),
            F.lit(error).cast("string").alias("error"),
        )
        for spec_id, suite, spec, name, error in entries
    ]
    return counts.select(F.inline(F.array(*structs)))


def reconcile_suites(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and discrepant counts for every comparison suite, over one join."""
    suites = comparison_suites(spark, folder)
    rec = statement_to_ledger(spark, folder)
    matched = rec.matched
    aggs = [F.count(F.lit(1)).cast("long").alias("_matched")]
    entries = []
    for suite, specs in suites.items():
        flags, error = [], None
        for _, spec in specs:
            flag, err = _spec_flags(rec, spec)
            if err is not None:
                error = err
                break
            flags.append(flag)
        if error is not None:
            entries.append((suite, None, error))
            continue
        name = f"_s{len(aggs)}"
        any_fail = F.lit(False)
        for f in flags:
            any_fail = any_fail | f
        aggs.append(F.count_if(any_fail).cast("long").alias(name))
        entries.append((suite, name, None))
    counts = matched.agg(*aggs)
    structs = [
        F.struct(
            F.lit(suite).alias("suite"),
            F.col("_matched").alias("matched_records"),
            (F.col(name) if name else F.lit(None)).cast("long").alias("discrepancies"),
            F.lit(error).cast("string").alias("error"),
        )
        for suite, name, error in entries
    ]
    return counts.select(F.inline(F.array(*structs)))


EXPORT_COLUMNS = ["status", KEY, "bank_transaction_id", "bank_amount", "gl_gl_transaction_id", "gl_net_amount", "failed_checks"]


def export_reconciliation(rec: Reconciliation, path: str, fmt: str = "parquet") -> None:
    """Write every classified row, partitioned by ``status``, replacing ``path``.

    Text takes several times the room of Parquet, so CSV and JSON are compressed with gzip.
    """
    rows = rec.classified
    if fmt.lower() == "csv":
        rows = rows.withColumn("failed_checks", F.to_json("failed_checks"))
    export(rows, path, fmt, partition_by=["status"], compression=None if fmt.lower() == "parquet" else "gzip")


def export_reconciliation_json(spark: SparkSession, folder: str) -> DataFrame:
    """The classified rows exported as JSON Lines by status and read back."""
    return export_reconciliation_by_status(spark, folder, "json")


def export_reconciliation_by_status(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the classified rows by status and read them back."""
    rec = classified(spark, folder)
    path = run_path(spark, f"reconciliation_by_status_{fmt.lower()}")
    export_reconciliation(rec, path, fmt)
    schema = rec.classified.drop("status").schema
    if fmt.lower() != "csv":
        return load(spark, path, fmt, schema=schema).select(*EXPORT_COLUMNS)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "failed_checks" else f for f in schema.fields])
    back = load(spark, path, fmt, schema=as_text, multi_line=True)
    return back.withColumn("failed_checks", F.from_json("failed_checks", "array<string>")).select(*EXPORT_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.

_SIDES_SQL = """
WITH l AS (SELECT *, TRUE AS _lp FROM bank_statement),
r AS (SELECT *, debit_amount - credit_amount AS net_amount, TRUE AS _rp FROM ledger_entries),
j AS (
  SELECT l.*, r.gl_transaction_id, r.posting_date, r.net_amount, r._rp,
         r.reference_number AS r_reference_number, r.currency AS r_currency, r.description AS r_description,
         coalesce(_lp AND _rp AND abs(abs(l.amount) - abs(r.net_amount)) > 0.01, FALSE) AS f1,
         coalesce(_lp AND _rp AND l.transaction_date <> r.posting_date, FALSE) AS f2,
         coalesce(_lp AND _rp AND l.currency <> r.currency, FALSE) AS f3,
         coalesce(_lp AND _rp AND l.description <> r.description, FALSE) AS f4
  FROM l FULL OUTER JOIN r ON l.reference_number = r.reference_number
)
"""

ROWS_SQL = _SIDES_SQL + """
SELECT CASE WHEN _lp IS NULL THEN 'missing_left' WHEN _rp IS NULL THEN 'missing_right' ELSE 'matched' END AS status,
       coalesce(reference_number, r_reference_number) AS reference_number,
       transaction_id AS bank_transaction_id, amount AS bank_amount, transaction_date AS bank_transaction_date,
       gl_transaction_id AS gl_gl_transaction_id, net_amount AS gl_net_amount, posting_date AS gl_posting_date
FROM j
"""

MATCHED_SQL = _SIDES_SQL + """
SELECT reference_number, transaction_id AS bank_transaction_id, amount AS bank_amount,
       transaction_date AS bank_transaction_date, gl_transaction_id AS gl_gl_transaction_id,
       net_amount AS gl_net_amount, posting_date AS gl_posting_date
FROM j WHERE _lp AND _rp
"""

MISSING_LEFT_SQL = """
SELECT * FROM ledger_entries r
WHERE NOT EXISTS (SELECT 1 FROM bank_statement l WHERE l.reference_number = r.reference_number)
"""

MISSING_RIGHT_SQL = """
SELECT * FROM bank_statement l
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries r WHERE l.reference_number = r.reference_number)
"""

DISCREPANCIES_SQL = _SIDES_SQL + """
SELECT reference_number, transaction_id AS bank_transaction_id, gl_transaction_id AS gl_gl_transaction_id,
       amount AS bank_amount, net_amount AS gl_net_amount,
       list_filter([CASE WHEN f1 THEN 'amount:net_amount:abs:0.01' END,
                    CASE WHEN f2 THEN 'transaction_date:posting_date' END,
                    CASE WHEN f3 THEN 'currency' END,
                    CASE WHEN f4 THEN 'description' END], lambda x: x IS NOT NULL) AS failed_checks
FROM j WHERE _lp AND _rp AND (f1 OR f2 OR f3 OR f4)
"""

_COUNTS_SQL = """
, c AS (
  SELECT (SELECT count(*) FROM bank_statement) AS t1, (SELECT count(*) FROM ledger_entries) AS t2,
         count(*) FILTER (WHERE _lp AND _rp) AS m, count(*) FILTER (WHERE _lp IS NULL) AS ml,
         count(*) FILTER (WHERE _rp IS NULL) AS mr,
         count(*) FILTER (WHERE _lp AND _rp AND (f1 OR f2 OR f3 OR f4)) AS d
  FROM j
)
"""

SUMMARY_SQL = _SIDES_SQL + _COUNTS_SQL + """
SELECT t1::BIGINT AS total_records_source1, t2::BIGINT AS total_records_source2, m::BIGINT AS matched_records,
       ml::BIGINT AS missing_in_source1, mr::BIGINT AS missing_in_source2, d::BIGINT AS discrepancies,
       (CASE WHEN t1 + ml = 0 THEN 0.0 ELSE m / (t1 + ml) END)::DOUBLE AS match_rate
FROM c
"""

DISTRIBUTION_SQL = _SIDES_SQL + _COUNTS_SQL + """
SELECT o.outcome, o.n::BIGINT AS record_count,
       (CASE WHEN c.m + c.ml + c.mr = 0 THEN 0.0 ELSE o.n / (c.m + c.ml + c.mr) END)::DOUBLE AS share
FROM c, LATERAL (VALUES ('matched', c.m), ('missing_in_source1', c.ml), ('missing_in_source2', c.mr),
                        ('total_missing', c.ml + c.mr)) o(outcome, n)
"""

GATE_SQL = _SIDES_SQL + _COUNTS_SQL + """
SELECT (CASE WHEN t1 + ml = 0 THEN 0.0 ELSE m / (t1 + ml) END)::DOUBLE AS match_rate, 0.90::DOUBLE AS threshold,
       (CASE WHEN t1 + ml = 0 THEN 0.0 ELSE m / (t1 + ml) END) >= 0.90 AS gate_passed
FROM c
"""

EXCEPTION_SAMPLES_SQL = _SIDES_SQL + """
, k AS (
  SELECT CASE WHEN _lp IS NULL THEN 'missing_left' WHEN _rp IS NULL THEN 'missing_right' ELSE 'discrepant' END AS status,
         coalesce(reference_number, r_reference_number) AS reference_number,
         transaction_id AS bank_transaction_id, gl_transaction_id AS gl_gl_transaction_id
  FROM j WHERE _lp IS NULL OR _rp IS NULL OR f1 OR f2 OR f3 OR f4
)
SELECT status, rank::INTEGER AS rank, reference_number, bank_transaction_id, gl_gl_transaction_id FROM (
  SELECT *, row_number() OVER (PARTITION BY status ORDER BY reference_number NULLS LAST,
         bank_transaction_id NULLS LAST, gl_gl_transaction_id NULLS LAST) AS rank FROM k)
WHERE rank <= 100
"""


def _pair_sql(predicate: str, a: str, b: str) -> str:
    return f"""
SELECT l.reference_number, l.transaction_id AS bank_transaction_id, r.gl_transaction_id AS gl_gl_transaction_id,
       l.{a} AS a, r.{b} AS b
FROM bank_statement l
JOIN (SELECT *, debit_amount - credit_amount AS net_amount FROM ledger_entries) r
  ON l.reference_number = r.reference_number
WHERE l.{a} IS NOT NULL AND r.{b} IS NOT NULL AND ({predicate})
"""


COMPARE_EXACT_SQL = _pair_sql("l.currency <> r.currency", "currency", "currency")
COMPARE_TOLERANCE_SQL = _pair_sql("abs(l.amount - r.net_amount) > 0.01", "amount", "net_amount")
COMPARE_ABS_SQL = _pair_sql("abs(l.amount) <> abs(r.net_amount)", "amount", "net_amount")
COMPARE_ABS_TOLERANCE_SQL = _pair_sql("abs(abs(l.amount) - abs(r.net_amount)) > 0.01", "amount", "net_amount")
COMPARE_OPPOSITE_SQL = _pair_sql("l.amount <> -r.net_amount", "amount", "net_amount")
COMPARE_OPPOSITE_TOLERANCE_SQL = _pair_sql("abs(l.amount + r.net_amount) > 0.01", "amount", "net_amount")

_PLAIN_COUNTS = """
WITH l AS (SELECT *, TRUE AS _lp FROM bank_statement), r AS (SELECT *, TRUE AS _rp FROM ledger_entries),
j AS (SELECT l._lp, r._rp, {flag} AS f FROM l FULL OUTER JOIN r ON {cond}),
c AS (SELECT (SELECT count(*) FROM bank_statement) AS t1, (SELECT count(*) FROM ledger_entries) AS t2,
             count(*) FILTER (WHERE _lp AND _rp) AS m, count(*) FILTER (WHERE _lp IS NULL) AS ml,
             count(*) FILTER (WHERE _rp IS NULL) AS mr, count(*) FILTER (WHERE _lp AND _rp AND f) AS d FROM j)
SELECT t1::BIGINT AS total_records_source1, t2::BIGINT AS total_records_source2, m::BIGINT AS matched_records,
       ml::BIGINT AS missing_in_source1, mr::BIGINT AS missing_in_source2, d::BIGINT AS discrepancies,
       (CASE WHEN t1 + ml = 0 THEN 0.0 ELSE m / (t1 + ml) END)::DOUBLE AS match_rate
FROM c
"""

COMPOSITE_KEY_SQL = _PLAIN_COUNTS.format(
    flag="FALSE", cond="l.reference_number = r.reference_number AND l.currency = r.currency"
)
COMMON_COLUMNS_SQL = _PLAIN_COUNTS.format(
    flag="coalesce(l.description <> r.description, FALSE) OR coalesce(l.currency <> r.currency, FALSE)"
    " OR coalesce(l.upload_id <> r.upload_id, FALSE)",
    cond="l.reference_number = r.reference_number",
)

KEY_DUPLICATES_SQL = """
WITH a AS (SELECT reference_number, count(*) AS n FROM bank_statement WHERE reference_number IS NOT NULL GROUP BY 1),
b AS (SELECT reference_number, count(*) AS n FROM ledger_entries WHERE reference_number IS NOT NULL GROUP BY 1)
SELECT coalesce(a.reference_number, b.reference_number) AS reference_number,
       coalesce(a.n, 0)::BIGINT AS left_rows, coalesce(b.n, 0)::BIGINT AS right_rows,
       (coalesce(a.n, 0) * coalesce(b.n, 0))::BIGINT AS joined_pairs
FROM a FULL OUTER JOIN b ON a.reference_number = b.reference_number
WHERE coalesce(a.n, 0) > 1 OR coalesce(b.n, 0) > 1
"""

LABEL_SIDES_SQL = """
SELECT reference_number, transaction_id AS bank_transaction_id, transaction_date AS bank_transaction_date,
       description AS bank_description, amount AS bank_amount, balance AS bank_balance,
       transaction_type AS bank_transaction_type, channel AS bank_channel, currency AS bank_currency,
       account_id AS bank_account_id, upload_id AS bank_upload_id, received_at AS bank_received_at
FROM bank_statement
"""

NET_AMOUNT_SQL = "SELECT *, debit_amount - credit_amount AS net_amount FROM ledger_entries"

CLASSIFIED_SQL = _SIDES_SQL + """
SELECT CASE WHEN _lp IS NULL THEN 'missing_left' WHEN _rp IS NULL THEN 'missing_right'
            WHEN f1 OR f2 OR f3 OR f4 THEN 'discrepant' ELSE 'matched' END AS status,
       coalesce(reference_number, r_reference_number) AS reference_number,
       transaction_id AS bank_transaction_id, amount AS bank_amount, gl_transaction_id AS gl_gl_transaction_id,
       net_amount AS gl_net_amount,
       list_filter([CASE WHEN f1 THEN 'amount:net_amount:abs:0.01' END,
                    CASE WHEN f2 THEN 'transaction_date:posting_date' END,
                    CASE WHEN f3 THEN 'currency' END,
                    CASE WHEN f4 THEN 'description' END], lambda x: x IS NOT NULL) AS failed_checks
FROM j
"""

SKEW_REPORT_SQL = """
WITH k AS (
  SELECT reference_number, sum(l)::BIGINT AS left_rows, sum(r)::BIGINT AS right_rows FROM (
    SELECT reference_number, 1 AS l, 0 AS r FROM bank_statement WHERE reference_number IS NOT NULL
    UNION ALL SELECT reference_number, 0, 1 FROM ledger_entries WHERE reference_number IS NOT NULL)
  GROUP BY reference_number),
p AS (SELECT *, left_rows * right_rows AS joined_pairs FROM k)
SELECT CAST(row_number() OVER (ORDER BY joined_pairs DESC, left_rows DESC, reference_number) AS INTEGER) AS rank,
       reference_number, left_rows, right_rows, joined_pairs,
       CAST(joined_pairs / (SELECT sum(joined_pairs) FROM p) AS DOUBLE) AS pair_share
FROM p WHERE joined_pairs > 0
ORDER BY joined_pairs DESC, left_rows DESC, reference_number LIMIT 100
"""

BY_MONTH_SQL = _SIDES_SQL + """
SELECT strftime(coalesce(transaction_date, posting_date), '%Y-%m') AS month,
       count(*) FILTER (WHERE _lp AND _rp)::BIGINT AS matched_records,
       count(*) FILTER (WHERE _lp IS NULL)::BIGINT AS missing_in_source1,
       count(*) FILTER (WHERE _rp IS NULL)::BIGINT AS missing_in_source2,
       count(*) FILTER (WHERE _lp AND _rp AND (f1 OR f2 OR f3 OR f4))::BIGINT AS discrepancies
FROM j GROUP BY 1
"""

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "reconcile_by_month": (reconcile_by_month, BY_MONTH_SQL),
    "reconcile_skew_report": (reconcile_skew_report, SKEW_REPORT_SQL),
    "export_reconciliation_by_status": (export_reconciliation_by_status, CLASSIFIED_SQL),
    "export_reconciliation": (export_reconciliation_json, CLASSIFIED_SQL),
    "reconcile_rows": (reconcile_rows, ROWS_SQL),
    "reconcile_matched": (reconcile_matched, MATCHED_SQL),
    "reconcile_missing_left": (reconcile_missing_left, MISSING_LEFT_SQL),
    "reconcile_missing_right": (reconcile_missing_right, MISSING_RIGHT_SQL),
    "reconcile_discrepancies": (reconcile_discrepancies, DISCREPANCIES_SQL),
    "reconcile_summary": (reconcile_summary, SUMMARY_SQL),
    "reconcile_hot_keys": (reconcile_hot_keys, SUMMARY_SQL),
    "reconcile_distribution": (reconcile_distribution, DISTRIBUTION_SQL),
    "reconcile_gate": (reconcile_gate, GATE_SQL),
    "reconcile_exception_samples": (reconcile_exception_samples, EXCEPTION_SAMPLES_SQL),
    "compare_exact": (compare_exact, COMPARE_EXACT_SQL),
    "compare_tolerance": (compare_tolerance, COMPARE_TOLERANCE_SQL),
    "compare_abs": (compare_abs, COMPARE_ABS_SQL),
    "compare_abs_tolerance": (compare_abs_tolerance, COMPARE_ABS_TOLERANCE_SQL),
    "compare_opposite": (compare_opposite, COMPARE_OPPOSITE_SQL),
    "compare_opposite_tolerance": (compare_opposite_tolerance, COMPARE_OPPOSITE_TOLERANCE_SQL),
    "reconcile_composite_key": (reconcile_composite_key, COMPOSITE_KEY_SQL),
    "reconcile_common_columns": (reconcile_common_columns, COMMON_COLUMNS_SQL),
    "reconcile_key_duplicates": (reconcile_key_duplicates, KEY_DUPLICATES_SQL),
    "label_sides": (label_statement, LABEL_SIDES_SQL),
    "net_amount": (ledger_net_amount, NET_AMOUNT_SQL),
}
