"""Audit lineage as an append-only table.

Every step of a run (loading a source, a transformation, a validation, a
reconciliation, a rule definition) appends one event row with a fixed schema:
``run_id, seq, event_id, event_type, event_time, parent_event_ids`` and one
payload struct per event type (NULL for the others). Payload numbers are
measured by Spark from the data, and the log is queried with ordinary
DataFrame operations across runs.

Event ids of single events are UUID4s made once on the driver; ids of events
made per row are derived from the run id and the row's key, so a recomputed
partition yields the same ids.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.sources.tables import AUDIT_EVENTS

SOURCE = "SOURCE"
TRANSFORMATION = "TRANSFORMATION"
VALIDATION = "VALIDATION"
RECONCILIATION = "RECONCILIATION"
RULE_CREATION = "RULE_CREATION"

PAYLOADS = {
    SOURCE: "source",
    TRANSFORMATION: "transformation",
    VALIDATION: "validation",
    RECONCILIATION: "reconciliation",
    RULE_CREATION: "rule",
}

EVENT_COLUMNS = ["run_id", "seq", "event_id", "event_type", "event_time", "parent_event_ids"]


def derived_uuid(*parts: Column) -> Column:
    """A name-based UUID (version 3 layout) from the md5 of ``parts``."""
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    variant = F.lower(F.conv((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3) + 8).cast("string"), 10, 16))
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def _payload_type(name: str) -> T.StructType:
    return AUDIT_EVENTS[name].dataType


def event_frame(
    base: DataFrame,
    run_id: str,
    seq: Column | int,
    event_id: Column | str,
    event_type: str,
    event_time: dt.datetime,
    parents: Column | Sequence[str],
    payload: Column | None,
) -> DataFrame:
    """Rows of ``base`` shaped as audit events of one type."""
    if not isinstance(parents, Column):
        parents = F.array(*[F.lit(p) for p in parents]) if parents else F.array()
    cols = [
        F.lit(run_id).alias("run_id"),
        (seq if isinstance(seq, Column) else F.lit(seq)).cast("long").alias("seq"),
        (event_id if isinstance(event_id, Column) else F.lit(event_id)).alias("event_id"),
        F.lit(event_type).alias("event_type"),
        F.lit(event_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("event_time"),
        parents.cast(T.ArrayType(T.StringType())).alias("parent_event_ids"),
    ]
    own = PAYLOADS[event_type]
    for name in PAYLOADS.values():
        ptype = _payload_type(name)
        if name == own and payload is not None:
            cols.append(payload.cast(ptype).alias(name))
        else:
            cols.append(F.lit(None).cast(ptype).alias(name))
    return base.select(*cols)


class AuditLog:
    """Appends the events of one run to an audit table at ``path``.

    The table is Parquet partitioned by ``event_date``. ``run_id`` and ``clock``
    can be fixed for repeatable output; by default the run id is a UUID4 and
    the clock is the time the log was opened.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None, clock: dt.datetime | None = None):
        self.spark = spark
        self.path = path
        self.run_id = run_id or str(uuid.uuid4())
        self.clock = clock or dt.datetime.now()
        self.seq = 0
        self._pending: list = []

    def _next_seq(self, n: int = 1) -> int:
        start = self.seq + 1
        self.seq += n
        return start

    def append(self, events: DataFrame, small: bool = True) -> DataFrame:
        """Add ``events`` (audit schema) to the run and return them.

        ``small`` events (one per step, or one per rule) are computed once on the
        driver and held until ``flush`` writes the whole run in one job; other
        events are written straight from the executors and read back by run
        and type.
        """
        events = events.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_EVENTS.fields])
        if small:
            rows = events.collect()
            self._pending.extend(rows)
            return self.spark.createDataFrame(rows, AUDIT_EVENTS)
        self._write(events)
        types = [r[0] for r in events.select("event_type").distinct().collect()]
        return self.read().where((F.col("run_id") == self.run_id) & F.col("event_type").isin(types))

    def _write(self, events: DataFrame) -> None:
        events.withColumn("event_date", F.to_date("event_time")).write.mode("append").partitionBy("event_date").parquet(
            self.path
        )

    def flush(self) -> None:
        """Write the events held so far in one append."""
        if not self._pending:
            return
        self._write(self.spark.createDataFrame(self._pending, AUDIT_EVENTS).coalesce(1))
        self._pending = []

    def _one(self) -> DataFrame:
        return self.spark.range(1)

    def source(
        self, df: DataFrame, source_path: str, source_type: str, row_count: int | None = None
    ) -> tuple[str, DataFrame]:
        """Record loading ``df``: its path, format, column count and row count.

        Pass ``row_count`` when an earlier pass already counted the rows.
        """
        event_id = str(uuid.uuid4())
        if row_count is None:
            counted = df.agg(F.count(F.lit(1)).cast("long").alias("_rows"))
        else:
            counted = self._one().select(F.lit(row_count).cast("long").alias("_rows"))
        payload = F.struct(
            F.lit(source_path).alias("source_path"),
            F.lit(source_type).alias("source_type"),
            F.lit(len(df.columns)).alias("column_count"),
            F.col("_rows").alias("row_count"),
        )
        ev = event_frame(counted, self.run_id, self._next_seq(), event_id, SOURCE, self.clock, [], payload)
        return event_id, self.append(ev)

    def transformation(
        self, parent_id: str, kind: str, details: dict, output: DataFrame, output_rows: int | None = None
    ) -> tuple[str, DataFrame]:
        """Record a step that produced ``output`` from the parent event's data."""
        event_id = str(uuid.uuid4())
        if output_rows is None:
            base = output.agg(F.count(F.lit(1)).cast("long").alias("_rows"))
        else:
            base = self._one().select(F.lit(output_rows).cast("long").alias("_rows"))
        payload = F.struct(
            F.lit(kind).alias("transformation_type"),
            F.lit(json.dumps(details, sort_keys=True)).alias("details"),
            F.col("_rows").alias("output_row_count"),
        )
        ev = event_frame(base, self.run_id, self._next_seq(), event_id, TRANSFORMATION, self.clock, [parent_id], payload)
        return event_id, self.append(ev)

    def validation(self, dataset: str, score: DataFrame, parent_ids: Sequence[str]) -> tuple[str, DataFrame]:
        """Record a validation from a one-row score (``total_rows, rules_applied, rules_passed, rules_failed``)."""
        event_id = str(uuid.uuid4())
        payload = F.struct(
            F.lit(dataset).alias("dataset_name"),
            F.col("total_rows").cast("long").alias("total_rows"),
            F.col("rules_applied").cast("int").alias("rules_applied"),
            F.col("rules_passed").cast("int").alias("rules_passed"),
            F.col("rules_failed").cast("int").alias("rules_failed"),
        )
        ev = event_frame(score, self.run_id, self._next_seq(), event_id, VALIDATION, self.clock, list(parent_ids), payload)
        return event_id, self.append(ev)

    def reconciliation(self, parent_ids: Sequence[str], summary: DataFrame, kind: str = "full_reconciliation") -> tuple[str, DataFrame]:
        """Record a reconciliation from its one-row summary; parents are left then right."""
        event_id = str(uuid.uuid4())
        payload = F.struct(
            F.lit(kind).alias("reconciliation_type"),
            *[
                F.col(c)
                for c in (
                    "total_records_source1",
                    "total_records_source2",
                    "matched_records",
                    "missing_in_source1",
                    "missing_in_source2",
                    "discrepancies",
                    "match_rate",
                )
            ],
        )
        ev = event_frame(summary, self.run_id, self._next_seq(), event_id, RECONCILIATION, self.clock, list(parent_ids), payload)
        return event_id, self.append(ev)

    def rules(self, rules: DataFrame, key: str = "rule_id") -> DataFrame:
        """Record one definition event per row of a rule table, in ``key`` order."""
        n = rules.count()
        start = self._next_seq(n)
        ordered = rules.withColumn("_rank", F.row_number().over(Window.orderBy(key)))
        name = F.coalesce(F.col("rule_name"), F.concat_ws("_", F.col("rule_type"), F.col("column_name")))
        payload = F.struct(name.alias("rule_name"), F.col("rule_type"), F.col("column_name"))
        base = ordered.withColumn("_payload", payload).withColumn("_eid", derived_uuid(F.lit(self.run_id), F.col(key)))
        ev = event_frame(
            base, self.run_id, F.col("_rank") + F.lit(start - 1), F.col("_eid"), RULE_CREATION, self.clock, [], F.col("_payload")
        )
        return self.append(ev)

    def read(self) -> DataFrame:
        return read_log(self.spark, self.path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The audit table at ``path`` with its fixed schema."""
    schema = T.StructType(AUDIT_EVENTS.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*AUDIT_EVENTS.fieldNames())


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; rows repeated by restarted runs are equal and collapse."""
    return events.dropDuplicates(["event_id"])


def event_log(events: DataFrame) -> DataFrame:
    """Events once each, with ``parent_count``."""
    return distinct_events(events).select(*EVENT_COLUMNS, F.size("parent_event_ids").cast("int").alias("parent_count"))


def summary(events: DataFrame) -> DataFrame:
    """Count per event type and a total row with ``event_type`` NULL."""
    counts = distinct_events(events).groupBy("event_type").agg(F.count(F.lit(1)).cast("long").alias("event_count"))
    # A rollup would have no total row for an empty log.
    total = counts.agg(F.coalesce(F.sum("event_count"), F.lit(0)).alias("event_count"))
    return counts.unionByName(total.withColumn("event_type", F.lit(None).cast("string")))


def latest(events: DataFrame) -> DataFrame:
    """Per run, the event with the greatest time; on equal times the smallest ``seq``.

    An aggregate of ``max`` over a struct (time, then negated seq) picks it with
    map-side partial aggregation, however many events a run has.
    """
    best = F.max(F.struct(F.col("event_time"), (-F.col("seq")).alias("_neg_seq"), F.col("event_id"), F.col("event_type"), F.col("seq")))
    picked = events.groupBy("run_id").agg(best.alias("_b"))
    return picked.select("run_id", "_b.event_id", "_b.event_type", "_b.event_time", "_b.seq")


def run_summary(events: DataFrame) -> DataFrame:
    """Per run: distinct events, counts by kind, time span, match rate of its last reconciliation."""
    ev = distinct_events(events)
    last_rec = F.max(
        F.when(F.col("event_type") == RECONCILIATION, F.struct(F.col("seq"), F.col("reconciliation.match_rate").alias("m")))
    )
    out = ev.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("event_type") == SOURCE).cast("long").alias("sources"),
        F.count_if(F.col("event_type") == VALIDATION).cast("long").alias("validations"),
        F.count_if(F.col("event_type") == RECONCILIATION).cast("long").alias("reconciliations"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        last_rec.alias("_last"),
    )
    return out.select(
        "run_id",
        "events",
        "sources",
        "validations",
        "reconciliations",
        "first_event_time",
        "last_event_time",
        F.col("_last.m").cast("double").alias("match_rate"),
    )


def ancestors(events: DataFrame) -> DataFrame:
    """Every (event, ancestor) pair with the fewest links between them.

    Each round joins the pairs that are exactly as far apart as the last round
    reached with all pairs known, which doubles the reach; chains of thousands
    of events take a dozen rounds. It ends when no pair is that far apart,
    cycles included. Rounds are cut with reliable checkpoints.
    """
    ev = distinct_events(events)
    known = ev.select(F.col("event_id").alias("ancestor_event_id")).withColumn("ancestor_in_log", F.lit(True))
    found = ev.select("event_id", F.explode("parent_event_ids").alias("ancestor_event_id")).distinct()
    found, reach = found.withColumn("depth", F.lit(1)).checkpoint(), 1
    while not (farthest := found.where(F.col("depth") == reach)).isEmpty():
        further = (
            farthest.alias("f")
            .join(found.alias("g"), F.col("f.ancestor_event_id") == F.col("g.event_id"))
            .select("f.event_id", "g.ancestor_event_id", (F.col("g.depth") + reach).alias("depth"))
        )
        found = found.unionByName(further).groupBy("event_id", "ancestor_event_id").agg(F.min("depth").alias("depth")).checkpoint()
        reach *= 2
    return found.join(known, "ancestor_event_id", "left").select(
        "event_id",
        "ancestor_event_id",
        F.col("depth").cast("int"),
        F.coalesce(F.col("ancestor_in_log"), F.lit(False)).alias("ancestor_in_log"),
    )
