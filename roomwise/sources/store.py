"""The per-minute store on a shared file system: a batch log of scored readings.

The version of a (site_id, timestamp, room_id) that was written last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.sources import batch_log

KEY = ["site_id", "timestamp", "room_id"]
SCHEMA = ("site_id string, timestamp timestamp, room_id string, "
          + ", ".join(f"{c} double" for c in S.STORE_COLUMNS[3:-1]) + ", is_occupied boolean")


def write_batch(spark: SparkSession, root: str, rows: DataFrame, batch_id: int) -> None:
    """Upsert one batch of store rows (columns of ``S.STORE_COLUMNS``)."""
    batch_log.write_batch(spark, root, stored(rows), batch_id)


def writer(spark: SparkSession, root: str) -> batch_log.Writer:
    """A hold on the store for a job that writes, compacts and cleans up after itself; batches need ``stored`` rows."""
    return batch_log.Writer(spark, root, SCHEMA, resolve, ["site_id", "timestamp"])


def stored(rows: DataFrame) -> DataFrame:
    """Rows as they are written: the store's columns and the day."""
    return rows.select(*S.STORE_COLUMNS).withColumn("date", F.to_date("timestamp"))


def resolve(versions: DataFrame) -> DataFrame:
    """The version written last per key (partial aggregation, so a hot key stays cheap)."""
    cols = [c for c in versions.columns if c not in KEY]
    g = versions.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
    return g.select(*KEY, "v.*")


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all rows, with ``batch_id`` and ``date``, in the files of this moment."""
    return batch_log.read_versions(spark, root, SCHEMA)


def read_store(spark: SparkSession, root: str, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """The store's current content: one row per (site_id, timestamp, room_id).

    Dates (yyyy-mm-dd, both included) prune the folders before versions are resolved.
    """
    rows = versions(spark, root)
    if first_date:
        rows = rows.where(F.col("date") >= F.lit(first_date).cast("date"))
    if last_date:
        rows = rows.where(F.col("date") <= F.lit(last_date).cast("date"))
    return resolve(rows).select(*S.STORE_COLUMNS)


def compact(spark: SparkSession, root: str, upto: int | None = None) -> int:
    """Rewrite superseded and small batches as few files; see ``batch_log.compact``."""
    return batch_log.compact(spark, root, SCHEMA, resolve, ["site_id", "timestamp"], upto)
