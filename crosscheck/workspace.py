"""Where jobs write the tables they produce.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor can read it back, and it outlives lost executors). The folder
is read from the session; only a local-mode session without one gets a scratch
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A session running in local mode without one gets a fresh scratch folder
    as its checkpoint folder; on a cluster the setting is required, since a
    machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosscheck-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder every executor can reach")


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table written by a job, below the shared folder."""
    return os.path.join(shared_root(spark), "crosscheck", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new path below the shared folder, so that no run replaces another's tables."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to a new folder below the shared one and read it back.

    Later steps then reuse the written rows instead of recomputing them, also
    after an executor is lost.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parallel(tasks):
    """Run independent Spark jobs from threads and return their results in order.

    Jobs of different tables (each a scan and an aggregate) then share the
    cluster instead of waiting for one another.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
