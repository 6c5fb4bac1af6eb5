"""Loading jobs: routing uploads to readers, parsing raw statement lines, writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscheck.operators import lineage
from crosscheck.sources import uploads as raw
from crosscheck.sources.files import format_column, load
from crosscheck.sources.sinks import export
from crosscheck.sources.tables import BANK_STATEMENT, read_table, table_path
from crosscheck.workspace import job_path, run_path


def route_uploads(uploads: DataFrame) -> DataFrame:
    """Reader per uploaded file from its declared type or extension; unsupported files get NULL."""
    fmt = format_column(F.col("file_name"), F.col("declared_type"))
    return uploads.select("upload_id", "dataset", "file_name", fmt.alias("format")).withColumn(
        "accepted", F.col("format").isNotNull()
    )


def route_uploads_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Which reader loads each uploaded file, and which files are rejected."""
    return route_uploads(read_table(spark, folder, "uploads"))


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    log: lineage.AuditLog | None = None,
) -> DataFrame:
    """Parse raw lines, write accepted rows and quarantined lines, audit each upload.

    Parsing runs once: the classified lines are written to a staging table
    and both outputs are read from it, so no line is parsed twice.
    """
    staging = accepted_path.rstrip("/") + "_staging"
    export(raw.parse_lines(lines), staging, "parquet")
    parsed = spark.read.parquet(staging)
    export(raw.accepted(parsed), accepted_path, "parquet")
    export(raw.quarantined(parsed), quarantine_path, "parquet")
    good = spark.read.parquet(accepted_path)
    if log is not None:
        # Uploads without any accepted row are audited too, those with only a header included.
        rows = good.groupBy("upload_id").agg(F.count(F.lit(1)).cast("long").alias("_rows"))
        per_upload = lines.select("upload_id").distinct().join(rows, "upload_id", "left").fillna(0, ["_rows"])
        payload = F.struct(
            F.concat(F.lit("upload:"), F.col("upload_id").cast("string")).alias("source_path"),
            F.lit("csv").alias("source_type"),
            F.lit(len(raw.STATEMENT_FIELDS)).alias("column_count"),
            F.col("_rows").alias("row_count"),
        )
        start = log._next_seq(per_upload.count())
        rank = F.row_number().over(Window.orderBy("upload_id"))
        ev = lineage.event_frame(
            per_upload,
            log.run_id,
            F.lit(start - 1) + rank,
            lineage.derived_uuid(F.lit(log.run_id), F.lit("upload"), F.col("upload_id")),
            lineage.SOURCE,
            log.clock,
            [],
            payload,
        )
        log.append(ev, small=False)
    return good


def ingest_statement_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed statement rows parsed from raw upload lines; bad lines quarantined."""
    log = lineage.AuditLog(spark, job_path(spark, "audit"))
    return ingest_lines(
        spark,
        read_table(spark, folder, "upload_lines"),
        run_path(spark, "ingested_statement"),
        run_path(spark, "ingest_quarantine"),
        log,
    )


def _round_trip(spark: SparkSession, folder: str, fmt: str, name: str, single_file: bool = False) -> DataFrame:
    src = read_table(spark, folder, "bank_statement")
    path = run_path(spark, "sinks", name)
    export(src, path, fmt, single_file=single_file)
    # Quoted fields may hold line ends, as the writer keeps them.
    options = {"multi_line": True} if fmt == "csv" else {}
    return load(spark, path, fmt, schema=BANK_STATEMENT, **options)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The statement written as Parquet and read back."""
    return _round_trip(spark, folder, "parquet", "statement_parquet")


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The statement written as CSV with a header (one part file per task) and read back."""
    return _round_trip(spark, folder, "csv", "statement_csv")


def sink_json(spark: SparkSession, folder: str) -> DataFrame:
    """The statement written as JSON Lines and read back."""
    return _round_trip(spark, folder, "json", "statement_json")


def load_auto(spark: SparkSession, folder: str) -> DataFrame:
    """The statement loaded by its file extension, with its loading recorded as a SOURCE event."""
    path = table_path(folder, "bank_statement")
    df = load(spark, path, "auto", schema=BANK_STATEMENT)
    log = lineage.AuditLog(spark, job_path(spark, "audit"))
    log.source(df, path, "parquet")
    log.flush()
    return df


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above.

ROUTE_SQL = """
SELECT upload_id, dataset, file_name, format, format IS NOT NULL AS accepted FROM (
  SELECT *, CASE
      WHEN lower(trim(coalesce(declared_type, 'auto'))) = 'csv' THEN 'csv'
      WHEN lower(trim(coalesce(declared_type, 'auto'))) = 'excel' THEN 'excel'
      WHEN lower(file_name) LIKE '%.csv' THEN 'csv'
      WHEN lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xls' THEN 'excel'
    END AS format
  FROM uploads)
"""

STATEMENT_SQL = "SELECT * FROM bank_statement"

# Query name: (job, reference SQL).
REFERENCE_SQL = {
    "route_uploads_by_type": (route_uploads_by_type, ROUTE_SQL),
    "sink_parquet": (sink_parquet, STATEMENT_SQL),
    "sink_csv": (sink_csv, STATEMENT_SQL),
    "sink_json": (sink_json, STATEMENT_SQL),
    "load_auto": (load_auto, STATEMENT_SQL),
}
