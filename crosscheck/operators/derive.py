"""Table-to-table steps that derive ledgers and defective copies from a statement.

They let rules and reconciliations be tried on realistic inputs at full scale.
Every random choice comes from ``unit_hash`` of a row key, so results are the
same on every run and partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscheck.functions.hashing import DEFAULT_SEED, unit_hash
from crosscheck.sources.tables import MONEY

LEDGER_COLUMNS = [
    "gl_transaction_id",
    "posting_date",
    "debit_amount",
    "credit_amount",
    "description",
    "reference_number",
    "currency",
    "source_document",
]


def net_amount(ledger: DataFrame, debit: str = "debit_amount", credit: str = "credit_amount") -> DataFrame:
    """Add ``net_amount = debit - credit`` (a debit is positive; NULL if either is)."""
    return ledger.withColumn("net_amount", F.col(debit) - F.col(credit))


def post_to_ledger(statement: DataFrame) -> DataFrame:
    """Post statement lines in ledger form.

    ``|amount|`` goes to the debit side for ``DEBIT`` lines and to the credit side
    for ``CREDIT`` lines (exact, case-sensitive); the other side is 0. The id
    ``TXN…`` becomes ``GL…`` and ``source_document`` is ``BANK_STMT_yyyy-MM``.
    """
    magnitude = F.abs(F.col("amount")).cast(MONEY)
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    ttype = F.col("transaction_type")
    return statement.select(
        F.concat(F.lit("GL"), F.expr("substring(transaction_id, 4)")).alias("gl_transaction_id"),
        F.col("transaction_date").alias("posting_date"),
        F.when(ttype == "DEBIT", magnitude).otherwise(zero).alias("debit_amount"),
        F.when(ttype == "CREDIT", magnitude).otherwise(zero).alias("credit_amount"),
        "description",
        "reference_number",
        "currency",
        F.concat(F.lit("BANK_STMT_"), F.date_format("transaction_date", "yyyy-MM")).alias("source_document"),
    )


def sample_rows(df: DataFrame, key: str, rate: float, salt: str = "sample", seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep rows whose ``unit_hash(key)`` is below ``rate``; equal keys go together."""
    return df.where(unit_hash(key, salt, seed) < F.lit(float(rate)))


def _money_step(u: Column) -> Column:
    """0.10 plus a whole number of cents below 9.91, as an exact amount."""
    cents = F.floor(u * F.lit(991)).cast("long") + F.lit(10)
    return (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def perturb_values(
    ledger: DataFrame,
    key: str = "gl_transaction_id",
    amount_rate: float = 0.10,
    date_rate: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add 0.10 to 10.00 to the non-zero side of some postings, move some dates 1 to 3 days."""
    k = F.col(key)
    bump = unit_hash(k, "amount", seed) < F.lit(amount_rate)
    step = _money_step(unit_hash(k, "amount_size", seed))
    debit, credit = F.col("debit_amount"), F.col("credit_amount")
    new_debit = F.when(bump & (debit > 0), (debit + step).cast(MONEY)).otherwise(debit)
    new_credit = F.when(bump & ~F.coalesce(debit > 0, F.lit(False)) & (credit > 0), (credit + step).cast(MONEY)).otherwise(
        credit
    )
    shift = unit_hash(k, "date", seed) < F.lit(date_rate)
    days = (F.floor(unit_hash(k, "days", seed) * F.lit(3)) + F.lit(1)).cast("int")
    new_date = F.when(shift, F.date_add(F.col("posting_date"), days)).otherwise(F.col("posting_date"))
    return ledger.withColumns({"debit_amount": new_debit, "credit_amount": new_credit, "posting_date": new_date})


def manual_entries(statement: DataFrame, rate: float = 0.10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Debit-only ``MANUAL_ENTRY`` ledger rows with keys that match no statement line."""
    t = F.col("transaction_id")
    picked = statement.where(t.isNotNull() & (unit_hash(t, "extra", seed) < F.lit(rate)))
    return picked.select(
        F.concat(F.lit("GLX"), t).alias("gl_transaction_id"),
        F.col("transaction_date").alias("posting_date"),
        F.coalesce(F.abs(F.col("amount")), F.lit(Decimal("0.00"))).cast(MONEY).alias("debit_amount"),
        F.lit(Decimal("0.00")).cast(MONEY).alias("credit_amount"),
        F.lit("Manual entry").alias("description"),
        F.concat(F.lit("MAN"), t).alias("reference_number"),
        F.lit("USD").alias("currency"),
        F.lit("MANUAL_ENTRY").alias("source_document"),
    )


def inject_unmatched(ledger: DataFrame, statement: DataFrame, rate: float = 0.10, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ledger's rows followed by manual entries derived from ``statement``."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(manual_entries(statement, rate, seed))


def inject_nulls(
    df: DataFrame,
    key: str = "transaction_id",
    targets: dict[str, tuple[str, float]] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set columns to NULL where ``unit_hash(key, salt) < rate``, per ``{column: (salt, rate)}``."""
    if targets is None:
        targets = {"transaction_id": ("null_id", 0.05), "amount": ("null_amount", 0.03)}
    k = F.col(key)
    replaced = {
        col: F.when(unit_hash(k, salt, seed) < F.lit(rate), F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col))
        for col, (salt, rate) in targets.items()
    }
    return df.withColumns(replaced)


def inject_duplicates(
    df: DataFrame,
    key: str = "transaction_id",
    rate: float = 0.02,
    hash_key: Column | None = None,
    salt: str = "dup",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Give a share of rows the smallest non-NULL ``key`` of the table.

    ``hash_key`` chooses the rows (default: ``key`` itself). The smallest key is
    a scalar subquery (one aggregate), so nothing is collected or broadcast.
    """
    hk = F.col(key) if hash_key is None else hash_key
    first = df.agg(F.min(F.col(key))).scalar()
    picked = unit_hash(hk, salt, seed) < F.lit(rate)
    return df.withColumn(key, F.when(picked, first).otherwise(F.col(key)))
