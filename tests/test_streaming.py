"""Streaming jobs resume after a stop and end with the batch results."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from crosscheck.operators.derive import net_amount
from crosscheck.plans.validation import load_rules
from crosscheck.sources import uploads as raw
from crosscheck.sources.tables import  UPLOAD_LINES, read_table
from crosscheck.streaming.ingest import ingest_folder

SPECS = ["amount:net_amount:abs:0.01", "transaction_date:posting_date", "currency", "description"]


def _land(df, folder, name, order_col, parts, start, stop):
    """Write parts ``start..stop-1`` of ``df`` (split by arrival order) as files of ``folder``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(start, stop):
        out = os.path.join(folder, f"_{name}_{p}")
        ranked.where(F.col("_part") == p + 1).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.replace(os.path.join(out, part), os.path.join(folder, f"{name}_{p:03d}.parquet"))


def test_ingest_stream_resumes(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    lines = read_table(spark, sf001, "upload_lines")
    out = os.path.join(work, "out")
    _land(lines, landing, "upload_lines", "upload_id", 2, 0, 1)
    ingest_folder(spark, landing, out)
    _land(lines, landing, "upload_lines", "upload_id", 2, 1, 2)
    ingest_folder(spark, landing, out)
    got = ingest_folder(spark, landing, out)
    want = raw.accepted(raw.parse_lines(lines))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert UPLOAD_LINES.fieldNames() == ["upload_id", "line_no", "line"]
