"""Loading tables from files: format routing, CSV, Parquet, JSON and workbooks."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.sources.sinks import CSV_OPTIONS, JSON_OPTIONS
from crosscheck.sources.xlsx import read_xlsx
from crosscheck.workspace import materialize

# File extensions each reader accepts, compared without case.
EXTENSIONS = {".csv": "csv", ".xlsx": "excel", ".xls": "excel", ".parquet": "parquet", ".json": "json", ".jsonl": "json"}
# Declared types that name a reader directly, compared without case or edge spaces.
DECLARED = {"csv": "csv", "excel": "excel"}


def format_for(file_name: str, declared_type: str | None = "auto") -> str | None:
    """Reader for one file: the declared type, else the extension; None if unsupported."""
    declared = (declared_type or "auto").strip().lower()
    if declared in DECLARED:
        return DECLARED[declared]
    ext = os.path.splitext(file_name or "")[1].lower()
    fmt = EXTENSIONS.get(ext)
    return fmt if fmt in ("csv", "excel") else None


def format_column(file_name: Column, declared_type: Column) -> Column:
    """``format_for`` as a column expression over an uploads table."""
    declared = F.lower(F.trim(F.coalesce(declared_type, F.lit("auto"))))
    name = F.lower(file_name)
    by_extension = (
        F.when(name.endswith(".csv"), F.lit("csv"))
        .when(name.endswith(".xlsx") | name.endswith(".xls"), F.lit("excel"))
        .otherwise(F.lit(None).cast("string"))
    )
    return F.when(declared == "csv", F.lit("csv")).when(declared == "excel", F.lit("excel")).otherwise(by_extension)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    infer: bool = False,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row; quotes are doubled inside quoted fields.

    With no ``schema`` and ``infer=False`` every column is text. Declaring a
    schema avoids the extra pass that inference makes over the files. Only with
    ``multi_line`` may quoted fields hold line ends; each file is then one task.
    """
    opts = dict(CSV_OPTIONS)
    # An empty unquoted field is always NULL; a NULL marker that never occurs in
    # text keeps a quoted empty field ("") as empty text.
    opts["nullValue"] = "\u0001"
    opts["emptyValue"] = ""
    opts["multiLine"] = "true" if multi_line else "false"
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths)


def load(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "auto",
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Load a table by format; ``auto`` picks it from the file extension."""
    fmt = (fmt or "auto").strip().lower()
    if fmt == "auto":
        first = path[0] if isinstance(path, list) else path
        ext = os.path.splitext(first.rstrip("/"))[1].lower()
        if ext not in EXTENSIONS:
            raise ValueError(f"cannot tell the format of {first!r}; unsupported extension {ext!r}")
        fmt = EXTENSIONS[ext]
    if fmt == "csv":
        return read_csv(spark, path, schema=schema, infer=schema is None, **options)
    if fmt in ("json", "jsonl"):
        reader = spark.read.options(**JSON_OPTIONS).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    if fmt == "parquet":
        reader = spark.read.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt in ("excel", "xlsx"):
        return read_xlsx(spark, path, **options)
    raise ValueError(f"unknown format {fmt!r}")


def _numbered_lines(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Text lines of every file with ``line_no`` (from 1 within the file) and the file's first line.

    Lines of one file block are read in order by one task, so a row's position
    in its block is its id minus the block's first id. Each block's offset is
    the number of lines in the earlier blocks of the same file, from a small
    aggregate with one row per block; the same aggregate keeps each file's
    first line as ``_header``. Returns the lines and the block table.
    """
    # The lines are written once with their numbers: a second scan could split the files elsewhere.
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        ).withColumn("value", F.regexp_replace("value", r"\r\z", "")),
        "csv-lines",
    )
    blocks = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"), F.min_by("value", "_id").alias("_head")
    )
    by_file = Window.partitionBy("_file").orderBy("_block")
    blocks = blocks.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.first("_head").over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_header"),
    )
    blocks = materialize(blocks, "csv-blocks")
    out = lines.join(blocks, ["_file", "_block"])
    out = out.withColumn("line_no", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int"))
    return out.drop("_block", "_first", "_offset", "_id"), blocks


def _header_names(header: Column) -> Column:
    """Column names of a header line: comma-separated, a leading U+FEFF dropped, names trimmed."""
    return F.transform(F.split(F.regexp_replace(header, "^\ufeff", ""), ","), lambda x: F.trim(x))


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files line by line, every field as text, keeping each record's line number.

    Line 1 of each file names its columns (a leading U+FEFF is ignored) and is
    not a record; blank lines are skipped; fields split on commas, a quoted
    field runs to its closing quote on its line with doubled quotes meaning
    one; empty fields are NULL, missing trailing fields NULL and fields beyond
    the header dropped. Fields are matched to names by each file's own header,
    so files may order their columns differently; the output has every name
    any header carries, in the order of the first file (by path) that has it.
    Partition columns of the folder layout are kept.
    """
    lines, blocks = _numbered_lines(spark, path)
    heads = blocks.select("_file", F.posexplode(_header_names(F.col("_header"))).alias("pos", "name"))
    first_seen = F.min(F.struct(F.col("_file"), F.col("pos"))).alias("first")
    named = heads.groupBy("name").agg(first_seen).orderBy("first", "name").collect()
    if not named:
        raise ValueError(f"no lines in {path!r}")
    names = [r["name"] for r in named]
    width = blocks.agg(F.max(F.size(_header_names(F.col("_header"))))).collect()[0][0]
    generic = ", ".join(f"c{i} string" for i in range(width))
    extra = [c for c in lines.columns if c not in ("value", "_file", "_header", "line_no")]
    records = lines.where((F.col("line_no") != 1) & (F.col("value") != ""))
    opts = {"escape": '"', "quote": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = records.select(
        *extra,
        "line_no",
        _header_names(F.col("_header")).alias("_names"),
        F.from_csv(F.col("value"), generic, opts).alias("_r"),
    )
    fields = F.array(*[F.col("_r").getField(f"c{i}") for i in range(width)])
    return parsed.select(
        *extra,
        "line_no",
        *[F.get(fields, F.array_position("_names", n).cast("int") - 1).alias(n) for n in names],
    )
