"""Continuous ingestion of raw statement CSV lines.

Lines are parsed per micro-batch with the same rules as the batch ingestion;
accepted rows and quarantined lines go to their own tables. The batch is
parsed once and kept in memory for both writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosscheck.sources import uploads as raw
from crosscheck.sources.tables import UPLOAD_LINES
from crosscheck.streaming.common import read_batches, read_stream, write_batch


def start_ingest(lines: DataFrame, out_folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start parsing a stream of ``upload_id, line_no, line`` rows into ``out_folder``."""
    accepted_base = os.path.join(out_folder, "accepted")
    quarantine_base = os.path.join(out_folder, "quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = raw.parse_lines(batch).persist()
        try:
            write_batch(raw.accepted(parsed), accepted_base, batch_id)
            write_batch(raw.quarantined(parsed), quarantine_base, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_folder(spark: SparkSession, folder: str, out_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every upload-line file in ``folder`` that has not been ingested yet; return all accepted rows."""
    lines = read_stream(spark, folder, "upload_lines", UPLOAD_LINES, max_files_per_trigger)
    query = start_ingest(lines, out_folder, os.path.join(out_folder, "_checkpoint"))
    query.awaitTermination()
    accepted = read_batches(spark, os.path.join(out_folder, "accepted"), raw.ACCEPTED)
    return accepted.select(*raw.ACCEPTED.fieldNames())
