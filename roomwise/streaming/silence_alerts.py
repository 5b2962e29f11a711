"""Alerts for silent sensor feeds, raised and closed while messages arrive.

Each micro-batch adds the runs it heard to a log, finds the silences of the whole log and writes only
the alerts that changed: ``open`` when a feed falls silent, ``closed`` when it returns, ``withdrawn`` when a
message that came late shows that there was no such silence. A batch that runs again after a failure
overwrites what it wrote, and both logs are compacted on the way, so a batch reads about as much as there are silences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.operators.silences import SILENT_AFTER, heard, joined_runs, silences
from roomwise.sources import batch_log

RUNS = "topic string, room_id string, first_seen timestamp, last_seen timestamp"
ALERTS = ("site_id string, room_id string, topic string, last_seen_at timestamp, alert_at timestamp, "
          "back_at timestamp, status string")
KEY = ["room_id", "topic", "last_seen_at"]
COMPACT_EVERY = 50


def _newest(alerts: DataFrame) -> DataFrame:
    """The last word on each alert."""
    rest = [c for c in alerts.columns if c not in KEY]
    return alerts.groupBy(*KEY).agg(F.max_by(F.struct(*rest), "batch_id").alias("a")).select(*KEY, "a.*")


def changes(current: DataFrame, told: DataFrame) -> DataFrame:
    """Alerts to tell now: silences that are new or ended otherwise than told, and told ones that are none."""
    now = current.withColumn("status", F.when(F.col("back_at").isNull(), "open").otherwise("closed"))
    before = told.select(*KEY, *[F.col(c).alias(f"_{c}") for c in ("site_id", "alert_at", "back_at", "status")])
    both = now.join(before, KEY, "full")
    gone = F.col("status").isNull()
    pick = lambda c: F.when(gone, F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
    changed = F.when(gone, F.col("_status") != "withdrawn").otherwise(
        ~F.col("status").eqNullSafe(F.col("_status")) | ~F.col("back_at").eqNullSafe(F.col("_back_at")))
    return both.where(changed).select(pick("site_id"), *KEY, pick("alert_at"), pick("back_at"), F.coalesce("status", F.lit("withdrawn")).alias("status"))


def watch(messages: DataFrame, registry: DataFrame, runs_log: str, alerts_log: str, checkpoint: str,
          silent_after: str = SILENT_AFTER, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the standing query; ``read_alerts`` and ``read_changes`` show what it tells."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % compact_every == 0:
            batch_log.compact(spark, runs_log, RUNS, lambda rows: joined_runs(rows, silent_after), ["room_id"], batch_id - 1)
            batch_log.compact(spark, alerts_log, ALERTS, _newest, ["room_id"], batch_id - 1)
        runs = joined_runs(heard(batch, silent_after), silent_after)
        batch_log.write_batch(spark, runs_log, runs.withColumn("date", F.to_date("last_seen")), batch_id)
        current = silences(batch_log.read_versions(spark, runs_log, RUNS, batch_id), registry, silent_after)
        told = _newest(batch_log.read_versions(spark, alerts_log, ALERTS, batch_id - 1))
        batch_log.write_batch(spark, alerts_log, changes(current, told).withColumn("date", F.to_date("last_seen_at")), batch_id)

    w = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_changes(spark: SparkSession, alerts_log: str) -> DataFrame:
    """What was told since the last compaction, with the batch that told it, for a pager to follow."""
    return batch_log.read_versions(spark, alerts_log, ALERTS).drop("date")


def read_alerts(spark: SparkSession, alerts_log: str) -> DataFrame:
    """All silences as they stand; ``back_at`` is null while a feed is silent."""
    alerts = _newest(batch_log.read_versions(spark, alerts_log, ALERTS)).where("status <> 'withdrawn'")
    return alerts.select("site_id", "room_id", "topic", "last_seen_at", "alert_at", "back_at")
