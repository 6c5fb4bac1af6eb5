"""Table profiles: shape and schema, NULL counts, sample values, distinct estimates.

Every profile reads its table once, whatever the number of columns: all
per-column measures are aggregates of one ``agg`` and are unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.operators.topk import top_k
from crosscheck.functions.rules import quote_identifier


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _columns_struct(df: DataFrame, values: Sequence[Column], value_names: Sequence[str]) -> Column:
    """``array(struct(position, name, type, values...))``, one element per column."""
    items = []
    for pos, field in enumerate(df.schema.fields, start=1):
        items.append(
            F.struct(
                F.lit(pos).alias("column_position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                *[v[pos - 1].alias(n) for v, n in zip(values, value_names)],
            )
        )
    return F.array(*items)


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: table, position, name, type, the table's rows and columns."""
    parts = []
    for name, df in tables.items():
        rows = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                F.lit(len(df.columns)).alias("column_count"),
                "row_count",
                F.inline(_columns_struct(df, [], [])),
            ).select("table_name", "column_position", "column_name", "data_type", "row_count", "column_count")
        )
    return _union(parts)


def null_profile(tables: Mapping[str, DataFrame], with_schema: bool = False) -> DataFrame:
    """Per column: NULL count and share of rows (rounded half up to one decimal, 0.0 if empty)."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).cast("long").alias("_rows"),
            *[F.count_if(F.col(quote_identifier(c)).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        nulls = [F.col(f"_n{i}") for i in range(len(cols))]
        exploded = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("row_count"),
            F.lit(len(cols)).alias("column_count"),
            F.inline(_columns_struct(df, [nulls], ["null_count"])),
        )
        pct = F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(
            F.round(F.col("null_count").cast("decimal(20,0)") * 100 / F.col("row_count"), 1).cast("double")
        )
        out = exploded.withColumn("null_percentage", pct)
        if with_schema:
            out = out.select(
                "table_name", "column_position", "column_name", "data_type", "row_count", "column_count", "null_count", "null_percentage"
            )
        else:
            out = out.select("table_name", "column_name", "null_count", "null_percentage")
        parts.append(out)
    return _union(parts)


def as_text(c: Column, dt: T.DataType) -> Column:
    """A value as display text: dates ``yyyy-MM-dd``, decimals with their scale, timestamps to the needed fraction."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        return F.when(c.isNull(), F.lit(None)).when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def sample_values(df: DataFrame, order: Sequence[Column], n: int = 3) -> DataFrame:
    """Each column's values in the first ``n`` rows of ``order``, as text."""
    head = top_k(df, order, n, rank_column="sample_rank")
    items = [
        F.struct(F.lit(f.name).alias("column_name"), as_text(F.col(quote_identifier(f.name)), f.dataType).alias("value"))
        for f in df.schema.fields
    ]
    return head.select(F.col("sample_rank").cast("int"), F.inline(F.array(*items))).select("column_name", "sample_rank", "value")


def distinct_estimates(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column, in one pass.

    Each column feeds a HyperLogLog sketch (``hll_sketch_agg``, relative
    error about 0.8% at ``lg_config_k=14``); sketches merge across partitions,
    so the pass is map-side and the state per column is fixed-size. Columns of
    types the sketch does not take are sketched as their exact text.
    """

    def key(field: T.StructField) -> Column:
        c = F.col(quote_identifier(field.name))
        if isinstance(field.dataType, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)):
            return c
        if isinstance(field.dataType, (T.ShortType, T.ByteType)):
            return c.cast("int")
        return c.cast("string")

    est = df.agg(
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key(f), lg_config_k)), F.lit(0)).alias(f"_d{i}")
            for i, f in enumerate(df.schema.fields)
        ]
    )
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("distinct_estimate"))
        for i, c in enumerate(df.columns)
    ]
    return est.select(F.inline(F.array(*items)))


def preview(df: DataFrame, order: Sequence[Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``row_rank``."""
    return top_k(df, order, n, rank_column="row_rank").withColumn("row_rank", F.col("row_rank").cast("int"))
