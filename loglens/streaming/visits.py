"""Visits kept current while the log streams in.

A visit is published when it closes: once the log has moved on by more than the longest
pause since the visit's last hit. Hits arrive late and out of order, so each batch of new
hits is put together with the open visits and with those published visits that it may
touch. Published visits that it extends or joins are published anew, and those that no
longer exist are withdrawn.

All tables lie under one folder:

* ``published``: what each batch published and withdrew. The newest entry of a visit counts.
* ``open``: the visits still open after each batch.
* ``commits``: one small record per finished batch, written last. It names the tables'
  parts that count, with the time that each part covers, so a batch reads only those that
  its hits fall near. A batch that stops halfway leaves no record and is done again.

Which hits are new is known from the stream's own state, which holds every ``log_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.visits import (MAX_PAUSE_MINUTES, described, merged, pause_micros, slots, visitor_hits_of,
                                      with_start)
from loglens.session import output_path
from loglens.sinks.tables import small_rows
from loglens.streaming.reports import first_copies, new_in_batch, report_keys_of, trigger

_HIT = "struct<ts: timestamp, log_id: bigint, Request: string, SearchKeyWords: string>"
VISIT_SCHEMA = f"visitor struct<IP: string, Agent: string>, started timestamp, first {_HIT}, last {_HIT}, hits bigint"
CHANGE_SCHEMA = f"{VISIT_SCHEMA}, ended timestamp, stands boolean, batch bigint"
COMMIT_SCHEMA = ("clock bigint, open string, parts array<struct<attempt: string, first: bigint, last: bigint>>, "
                 "batch bigint")
KEY = ["visitor", "started"]
VISIT = [*KEY, "first", "last", "hits"]


class VisitTable:
    """The visits found so far. One stream writes it at a time."""

    def __init__(self, spark: SparkSession, root: str, max_pause_minutes: int = MAX_PAUSE_MINUTES):
        self.spark, self.pause = spark, pause_micros(max_pause_minutes)
        self.published, self.open, self.commits = (output_path(root, t) for t in ("published", "open", "commits"))

    def _last_commit(self) -> tuple[int, int, str | None, list[tuple[str, int, int]]]:
        """Batch, newest hit's time, part with the open visits and published parts of the newest record."""
        try:
            records = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits)
        except Exception as exc:  # no batch yet
            if "PATH_NOT_FOUND" in str(exc):
                return -1, 0, None, []
            raise
        record = records.orderBy(F.desc("batch")).first()
        return record.batch, record.clock, record.open, [tuple(p) for p in record.parts]

    def _published(self, parts: list[tuple[str, int, int]], low: int | None = None, high: int | None = None) -> DataFrame:
        """Published visits, at least all that end from ``low`` on and start up to ``high``.

        A visit's later entries never start or end earlier than its older ones, so the
        newest one is among those read if any is.
        """
        near = [p for p in parts if low is None or (p[1] <= high and low <= p[2])]
        if not near:
            return small_rows(self.spark, [], VISIT_SCHEMA)
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(*[output_path(self.published, p[0]) for p in near])
        if low is not None:
            changes = changes.where((F.col("ended") >= F.timestamp_micros(F.lit(low)))
                                    & (F.col("started") <= F.timestamp_micros(F.lit(high))))
        newest = changes.groupBy(KEY).agg(F.max_by(F.struct("first", "last", "hits", "stands"), "batch").alias("newest"))
        return newest.select(*KEY, "newest.*").where("stands").select(*VISIT)

    def _open(self, part: str | None) -> DataFrame:
        if part is None:
            return small_rows(self.spark, [], VISIT_SCHEMA)
        return self.spark.read.schema(VISIT_SCHEMA).parquet(output_path(self.open, part))

    def add(self, hits: DataFrame, batch: int) -> None:
        """Fold the new ``hits`` (visitor, hit) of a batch in; a batch that was finished before is left out."""
        done, clock, part, parts = self._last_commit()
        if batch <= done:
            return
        pieces = slots(hits, self.pause).select("visitor", F.col("first.ts").alias("started"), "first", "last", "hits").persist()
        try:
            low, high = pieces.agg(F.min(F.unix_micros("started")), F.max(F.unix_micros("last.ts"))).first()
            if low is None:
                return
            clock, attempt = max(clock, high), uuid.uuid4().hex
            near = self._published(parts, low - self.pause, high + self.pause).join(
                pieces.select("visitor"), "visitor", "left_semi").persist()
            known = pieces.unionByName(near).unionByName(self._open(part))
            visits = merged(with_start(known.drop("started"), self.pause)).persist()
            waited = F.lit(clock) - F.unix_micros("last.ts")
            closed = visits.where(waited > self.pause)
            visits.where(waited <= self.pause).select(*VISIT).write.parquet(output_path(self.open, attempt))
            new = closed.join(near, [*KEY, "hits"], "left_anti").withColumn("stands", F.lit(True))
            gone = near.join(closed, KEY, "left_anti").withColumn("stands", F.lit(False))
            changes = output_path(self.published, attempt)
            new.unionByName(gone).select(
                *VISIT, F.col("last.ts").alias("ended"), "stands", F.lit(batch).cast("bigint").alias("batch")).sort(
                "ended").write.parquet(changes)
            covered = self.spark.read.schema(CHANGE_SCHEMA).parquet(changes).agg(
                F.min(F.unix_micros("started")), F.max(F.unix_micros("ended"))).first()
            near.unpersist()
            visits.unpersist()
        finally:
            pieces.unpersist()
        if covered[0] is not None:
            parts.append((attempt, *covered))
        named = [dict(zip(("attempt", "first", "last"), part, strict=True)) for part in parts]
        record = {"clock": clock, "open": attempt, "parts": named, "batch": batch}
        small_rows(self.spark, [record], COMMIT_SCHEMA).write.mode("append").parquet(self.commits)

    def closed_visits(self) -> DataFrame:
        """The published visits."""
        return described(self._published(self._last_commit()[3]))

    def all_visits(self) -> DataFrame:
        """The published visits and those still open, as when the log ended here."""
        _, _, part, parts = self._last_commit()
        return described(self._published(parts).unionByName(self._open(part)))


def start_live_visits(stream: DataFrame, root: str, checkpoint: str, max_pause_minutes: int = MAX_PAUSE_MINUTES,
                      available_now: bool = True) -> StreamingQuery:
    """Start the job that keeps the visits under ``root`` current."""
    columns = ["ts", "IP", "Request", "Agent", "SearchKeyWords"]
    firsts = first_copies(report_keys_of(stream, keep=("ingested_at", "ts")), columns)
    table = VisitTable(stream.sparkSession, root, max_pause_minutes)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(visitor_hits_of(new_in_batch(batch, columns)), batch_id)

    return trigger(firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add),
                   available_now).start()
