"""Writing result tables as Parquet, CSV or JSON Lines.

Every write replaces the target folder, so writing twice leaves one copy. Writes
run in parallel (one part file per task); ``single_file=True`` funnels the rows
into one task with ``repartition(1)`` after the upstream work has run in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Text formats that keep every value: microsecond timestamps and edge spaces.
# In CSV, NULL is an empty field and empty text a quoted empty field ("") by
# Spark's defaults on both sides, so the two stay distinct.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
JSON_OPTIONS = {
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

#: Folders that this process wrote; only these may be written again.
_written: set[str] = set()

SINK_FORMATS = ("parquet", "csv", "json")


def export(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    single_file: bool = False,
    partition_by: Sequence[str] | None = None,
    compression: str | None = None,
) -> None:
    """Write ``df`` to ``path`` as ``parquet``, ``csv`` or ``json`` (JSON Lines).

    ``compression`` names a codec such as ``gzip``; without it, text is written plain.

    Writing again to a folder that the same run wrote leaves one copy. Any
    other folder that exists is left alone and raises.
    """
    fmt = fmt.lower().strip()
    if fmt == "jsonl":
        fmt = "json"
    if fmt not in SINK_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {SINK_FORMATS}")
    if single_file:
        df = df.repartition(1)
    writer = df.write.mode("overwrite" if path in _written else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**JSON_OPTIONS).json(path)
    else:
        writer.parquet(path)
    _written.add(path)
