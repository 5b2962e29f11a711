"""Quality reports over the landed feed messages: quarantine, registration, coverage,
repeated deliveries and delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.decode import DECODED_MESSAGES_SQL, decode_messages
from roomwise.operators.fusion import usable_measures

LATENESS_LIMIT_SECONDS = 15 * 60


def with_registration(decoded: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``accepted``: the decoded room equals a registered room id exactly.

    The registry is joined by room id; Catalyst/AQE broadcast it when it is measured small
    and fall back to a shuffled join otherwise.
    """
    reg = registry.select(F.col("room_id").alias("_reg_room")).distinct()
    j = decoded.join(reg, decoded["room_id"] == reg["_reg_room"], "left")
    return j.withColumn("accepted", F.col("_reg_room").isNotNull()).drop("_reg_room")


def missing_measure():
    """True when a measure of the row's own feed is missing or NaN."""
    return F.coalesce(*[F.when(F.col("topic") == f, ~usable_measures(f)) for f in S.FEEDS])


def checked_messages(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Every decoded message with ``reason``: the first rule it fails, null when usable."""
    d = with_registration(decode_messages(messages), registry)
    reason = (
        F.when(F.col("unparsable"), "unparsable")
        .when(F.col("corrupt"), "wrong_type")
        .when(F.col("timestamp").isNull() | F.col("room_id").isNull() | (F.col("room_id") == ""), "missing_key")
        .when(missing_measure(), "missing_measure")
        .when(~F.col("accepted"), "unknown_room")
    )
    return d.withColumn("reason", reason)


def quarantine_bad_messages(messages: DataFrame, registry: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """Messages that cannot yield a usable reading, with the first failing rule and the raw text.

    With ``keep_bytes`` the original message bytes are kept too (``value``), so the
    quarantine table can be replayed byte for byte.
    """
    v = checked_messages(messages, registry)
    cols = ["topic", "partition", "offset", "reason", "raw"] + (["value"] if keep_bytes else [])
    return v.where(F.col("reason").isNotNull()).select(*cols)


def known_room_split(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Each decoded message marked accepted when its room is registered (exact match)."""
    d = with_registration(decode_messages(messages), registry)
    return d.select("topic", "partition", "offset", "room_id", "accepted")


def unregistered_rooms(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Room ids that send readings but are not registered, with counts and first/last reading."""
    d = decode_messages(messages).where(F.col("room_id").isNotNull()).select("room_id", "timestamp")
    reg = registry.select("room_id").distinct()
    unknown = d.join(reg, "room_id", "left_anti")
    return unknown.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def feed_coverage(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered room and feed: minutes received, first and last reading, missing minutes.

    Distinct minutes are counted exactly after a partial de-duplication per
    (room, topic, minute), so repeats never travel through the shuffle twice.
    """
    d = decode_messages(messages).where(F.col("timestamp").isNotNull()).select("topic", "room_id", "timestamp")
    reg = registry.select("room_id").distinct()
    d = d.join(reg, "room_id", "left_semi")
    per_minute = d.groupBy("room_id", "topic", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    g = per_minute.groupBy("room_id", "topic").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.min("minute").alias("m0"),
        F.max("minute").alias("m1"),
    )
    span = ((F.unix_seconds(F.col("m1")) - F.unix_seconds(F.col("m0"))) / 60).cast("long") + 1
    return g.select("room_id", "topic", "minutes", "first_seen", "last_seen",
                    (span - F.col("minutes")).alias("gap_minutes"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Bodies delivered more than once on a topic (byte-identical), with count and delivery interval.

    Repeats are counted before the shuffle, which carries each different body of a task once.
    """
    groups = messages.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_delivery"),
        F.max("timestamp").alias("last_delivery"),
    ).where(F.col("copies") > 1)
    return groups.withColumn("value", F.make_valid_utf8(F.col("value").cast("string")))


def _lateness_seconds():
    return (F.unix_micros(F.col("broker_ts")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)


def late_message_report(messages: DataFrame, limit_seconds: int = LATENESS_LIMIT_SECONDS) -> DataFrame:
    """Messages delivered more than ``limit_seconds`` after the reading they carry."""
    d = decode_messages(messages).where(F.col("timestamp").isNotNull())
    d = d.select("topic", "partition", "offset", "room_id", F.col("timestamp").alias("payload_ts"),
                 "broker_ts", _lateness_seconds().alias("lateness_seconds"))
    return d.where(F.col("lateness_seconds") > limit_seconds)


def message_lateness_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact count and maximum of delivery delay, approximate median, p90 and p99.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    partitions, so a topic of any size costs constant memory.
    """
    d = decode_messages(messages).where(F.col("timestamp").isNotNull()).select(
        "topic", _lateness_seconds().alias("s"))
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("s").alias("max_s"))
    return g.select("topic", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s"), "max_s")


def active_rooms_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and payload hour: exact message count and approximate distinct rooms (HyperLogLog++)."""
    d = decode_messages(messages).where(
        F.col("timestamp").isNotNull() & F.col("room_id").isNotNull() & (F.col("room_id") != ""))
    return d.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("room_id", rsd).alias("rooms"),
    )


# DuckDB statement over the same tables stating what ``duplicate_deliveries`` returns.
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, decode(value) AS value, count(*) AS copies,
       min("timestamp") AS first_delivery, max("timestamp") AS last_delivery
FROM sensor_messages GROUP BY topic, value HAVING count(*) > 1
"""

_MISSING_MEASURE_SQL = """
  (topic = 'co2' AND (co2 IS NULL OR isnan(co2)))
  OR (topic = 'humidity' AND (humidity IS NULL OR isnan(humidity) OR humidity_ratio IS NULL OR isnan(humidity_ratio)))
  OR (topic = 'light' AND (light_level IS NULL OR isnan(light_level)))
  OR (topic = 'temperature' AND (temperature_in_fahrenheit IS NULL OR isnan(temperature_in_fahrenheit)))
"""

QUARANTINE_BAD_MESSAGES_SQL = DECODED_MESSAGES_SQL + f"""
SELECT topic, "partition", "offset", reason, raw FROM (
  SELECT d.*, CASE
    WHEN unparsable THEN 'unparsable'
    WHEN corrupt THEN 'wrong_type'
    WHEN "timestamp" IS NULL OR room_id IS NULL OR room_id = '' THEN 'missing_key'
    WHEN {_MISSING_MEASURE_SQL} THEN 'missing_measure'
    WHEN room_id NOT IN (SELECT room_id FROM room_registry) THEN 'unknown_room'
  END AS reason
  FROM decoded d) WHERE reason IS NOT NULL
"""

KNOWN_ROOM_SPLIT_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", room_id,
       coalesce(room_id IN (SELECT room_id FROM room_registry), false) AS accepted
FROM decoded
"""

UNREGISTERED_ROOMS_SQL = DECODED_MESSAGES_SQL + """
SELECT room_id, count(*) AS messages, min("timestamp") AS first_reading, max("timestamp") AS last_reading
FROM decoded WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM room_registry)
GROUP BY room_id
"""

LATE_MESSAGE_REPORT_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", room_id, "timestamp" AS payload_ts, broker_ts,
       (epoch_us(broker_ts) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM decoded
WHERE "timestamp" IS NOT NULL AND (epoch_us(broker_ts) - epoch_us("timestamp")) > 15 * 60 * 1000000
"""

FEED_COVERAGE_SQL = DECODED_MESSAGES_SQL + """
SELECT room_id, topic, count(DISTINCT date_trunc('minute', "timestamp")) AS minutes,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       (epoch(date_trunc('minute', max("timestamp"))) - epoch(date_trunc('minute', min("timestamp")))) // 60 + 1
         - count(DISTINCT date_trunc('minute', "timestamp")) AS gap_minutes
FROM decoded
WHERE "timestamp" IS NOT NULL AND room_id IN (SELECT room_id FROM room_registry)
GROUP BY room_id, topic
"""


def feed_freshness(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered room and feed: newest reading, newest delivery, and whole minutes the feed
    trails the newest reading of any feed — a stale-device report. Feeds that never reported
    are listed with nulls.

    The newest reading overall is a scalar subquery over the per-room result, so only the small
    aggregated table is scanned twice.
    """
    d = decode_messages(messages).where(F.col("timestamp").isNotNull()).select("topic", "room_id", "timestamp",
                                                                               "broker_ts")
    d = d.join(registry.select("room_id").distinct(), "room_id", "left_semi")
    g = d.groupBy("room_id", "topic").agg(F.max("timestamp").alias("last_reading"),
                                          F.max("broker_ts").alias("last_delivery"))
    newest = g.agg(F.max("last_reading")).scalar()
    behind = F.floor((F.unix_micros(newest) - F.unix_micros(F.col("last_reading"))) / F.lit(60_000_000)).cast("long")
    feeds = registry.where("room_id is not null").select("room_id").distinct().select(
        "room_id", F.explode(F.array(*map(F.lit, S.FEEDS))).alias("topic"))
    return feeds.join(g, ["room_id", "topic"], "left").select(
        "room_id", "topic", "last_reading", "last_delivery", behind.alias("minutes_behind"))


# DuckDB statement of ``feed_freshness``.
FEED_FRESHNESS_SQL = DECODED_MESSAGES_SQL + """,
g AS (
  SELECT room_id, topic, max("timestamp") AS last_reading, max(broker_ts) AS last_delivery
  FROM decoded WHERE "timestamp" IS NOT NULL AND room_id IN (SELECT room_id FROM room_registry)
  GROUP BY room_id, topic)
SELECT room_id, topic, last_reading, last_delivery,
       CAST(floor((epoch_us((SELECT max(last_reading) FROM g)) - epoch_us(last_reading)) / 60000000) AS BIGINT)
         AS minutes_behind
FROM (SELECT DISTINCT room_id FROM room_registry WHERE room_id IS NOT NULL)
CROSS JOIN (VALUES ('co2'), ('humidity'), ('light'), ('temperature')) feeds(topic)
LEFT JOIN g USING (room_id, topic)
"""
