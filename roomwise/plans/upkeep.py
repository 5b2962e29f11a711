"""Upkeep of written tables: whole jobs with typed inputs and output places, for schedulers and the command line.

``score`` is a function that adds ``is_occupied`` to readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.operators import accounts, readings, usage
from roomwise.operators.decode import decode_messages
from roomwise.session import scratch_dir, use_utc
from roomwise.sources import store as minute_store
from roomwise.sources.batch_log import Writer, exists, files
from roomwise.sources.tables import read_table, room_registry, sensor_messages
from roomwise.sources.versioned import write_version

Score = Callable[[DataFrame], DataFrame]


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared scratch folder and read again."""
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def all_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the topics, the light-device polls and the thermostat files, each with the reason why it does not count."""
    landed = readings.landed_readings(read_table(spark, base, "light_polls"), read_table(spark, base, "thermo_files"))
    found = readings.message_readings(decode_messages(sensor_messages(use_utc(spark), base))).unionByName(landed)
    return readings.checked(found, room_registry(spark, base))


def rebuild_store(spark: SparkSession, base: str, score: Score, root: str, rejects: str, batch_id: int = 0) -> None:
    """Write the whole store anew from every source as one batch, and readings that do not count to ``rejects``."""
    found = saved(spark, all_readings(spark, base), "readings")
    found.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejects)
    entries = readings.complete_entries(found.where(F.col("reason").isNull()), room_registry(spark, base))
    minute_store.write_batch(spark, root, score(entries), batch_id)


def repair_store(spark: SparkSession, repairs: DataFrame, score: Score, root: str, batch_id: int) -> int:
    """Upsert those repairs that the written store still lacks; returns how many. A second run finds none and writes nothing."""
    due = saved(spark, readings.differing(repairs, minute_store.read_store(spark, root)), "repairs")
    if n := due.count():
        minute_store.write_batch(spark, root, score(due), batch_id)
    return n


def remove_replaced_files(spark: SparkSession, writer: Writer, grace_seconds: float) -> DataFrame:
    """Delete what the writer replaced at least ``grace_seconds`` ago; per day: entries, files and bytes removed, files kept."""
    removed = saved(spark, files(spark, writer.removable(grace_seconds)).groupBy("date").agg(
        F.count("*").alias("files_removed"), F.sum("length").alias("bytes_removed")), "removed")
    writer.remove_replaced(grace_seconds)
    kept = files(spark, [f"{writer.root}/{kind}" for kind in ("batches", "compacted") if exists(spark, f"{writer.root}/{kind}")])
    entries = minute_store.read_store(spark, writer.root).groupBy(F.to_date("timestamp").alias("date")).agg(F.count("*").alias("entries"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return entries.join(removed, "date", "left").join(kept.groupBy("date").agg(F.count("*").alias("files_kept")), "date", "left").select(
        F.col("date").alias("day"), "entries", number("files_removed"), number("bytes_removed"), number("files_kept"))


def publish_dashboard(spark: SparkSession, root: str, registry: DataFrame, out: str) -> int:
    """Write what dashboards show as one version, all from the store's files of this moment; returns its number."""
    return write_version(spark, out, usage.dashboard(minute_store.versions(spark, root), registry, saved=lambda df, purpose: saved(spark, df, purpose)))


def update_accounts(spark: SparkSession, base: str, out: str) -> int:
    """Write the updated accounts, refused registrations and conflicting identities to ``out`` as one version; returns its number."""
    tables = accounts.updated_accounts(*[read_table(use_utc(spark), base, name) for name in ("accounts", "signups", "social_logins", "verify_clicks")],
                                saved=lambda df, purpose: saved(spark, df, purpose))
    return write_version(spark, out, tables)
