"""Silences of sensor feeds: stretches in which a room's device sent nothing, by the broker's clock.

What is kept of the messages are runs: stretches in which a room was heard on a topic without a
silence. Runs found in parts of the messages, in any order, join to the runs of all of them, so
silences do not depend on how the messages were divided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.operators.decode import DECODED_MESSAGES_SQL, decode_messages

SILENT_AFTER = "15 minutes"
FEED = ["topic", "room_id"]


def heard(messages: DataFrame, silent_after: str = SILENT_AFTER) -> DataFrame:
    """(topic, room_id, first_seen, last_seen) of the messages in each window as long as the shortest silence.

    Every message counts that names a room, also corrupt, late and repeated ones. Those that name none
    are kept as room null: they tell how far their topic has come. No silence fits into a window, and a busy
    feed is down to a row per window before anything is sorted.
    """
    window = F.window("broker_ts", silent_after)
    return decode_messages(messages).groupBy(*FEED, window).agg(
        F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")).drop("window")


def joined_runs(runs: DataFrame, silent_after: str = SILENT_AFTER) -> DataFrame:
    """Runs of the same feed made one where no silence lies between them; further columns keep their greatest value."""
    feed = Window.partitionBy(*FEED).orderBy("first_seen", "last_seen")
    before = F.max("last_seen").over(feed.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("first_seen") > before + F.expr(f"interval {silent_after}"))
    numbered = runs.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(feed.rowsBetween(Window.unboundedPreceding, 0)))
    rest = [c for c in runs.columns if c not in (*FEED, "first_seen", "last_seen")]
    return numbered.groupBy(*FEED, "_run").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *[F.max(c).alias(c) for c in rest]).drop("_run")


def silences(runs: DataFrame, registry: DataFrame, silent_after: str = SILENT_AFTER) -> DataFrame:
    """Each silence of a registered room's feed, with the end of the wait (``alert_at``) and the return, if any.

    A feed that has not returned is silent once its topic has messages from after ``alert_at``; while
    the whole topic stands still, no device is to blame. Rooms retired by then raise no alert.
    """
    alert_at = F.col("last_seen") + F.expr(f"interval {silent_after}")
    back_at = F.lead("first_seen").over(Window.partitionBy(*FEED).orderBy("first_seen"))
    ends = joined_runs(runs, silent_after).select(*FEED, F.col("last_seen").alias("last_seen_at"), alert_at.alias("alert_at"), back_at.alias("back_at"))
    # One row a topic.
    clocks = F.broadcast(runs.groupBy("topic").agg(F.max("last_seen").alias("topic_at")))
    rooms = registry.select("room_id", "site_id", "retired_at")
    return (ends.join(clocks, "topic").where(F.col("back_at").isNotNull() | (F.col("topic_at") > F.col("alert_at")))
            .join(rooms, "room_id").where(F.col("retired_at").isNull() | (F.col("retired_at") > F.col("alert_at")))
            .select("site_id", "room_id", "topic", "last_seen_at", "alert_at", "back_at"))


# The silences in DuckDB's SQL, from each message to the next.
SILENCES_SQL = DECODED_MESSAGES_SQL + """,
clocks AS (SELECT topic, max(broker_ts) AS topic_at FROM decoded GROUP BY topic),
steps AS (
  SELECT topic, room_id, broker_ts AS last_seen_at, broker_ts + INTERVAL 15 MINUTE AS alert_at,
         lead(broker_ts) OVER (PARTITION BY topic, room_id ORDER BY broker_ts) AS back_at
  FROM decoded)
SELECT r.site_id, s.room_id, s.topic, s.last_seen_at, s.alert_at, s.back_at
FROM steps s JOIN clocks c ON s.topic = c.topic JOIN room_registry r ON s.room_id = r.room_id
WHERE coalesce(s.back_at, c.topic_at) > s.alert_at AND (r.retired_at IS NULL OR r.retired_at > s.alert_at)
"""
