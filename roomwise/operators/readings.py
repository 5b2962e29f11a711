"""Readings of all sources in one shape, and what is made of them: a rebuilt store, late repairs, filled gaps.

A reading is one feed's measures for a room and instant, with ``delivered``: when and how it came.
Of several readings of a feed for the same room and instant, the one delivered last counts. Every
job here is a single aggregation over (timestamp, room_id) that keeps one reading a feed, so repeats
are resolved before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.devices import fresh_light_readings
from roomwise.operators.fusion import usable_measures
from roomwise.operators.quality import LATENESS_LIMIT_SECONDS, missing_measure, with_registration
from roomwise.operators.store import STORE_ROWS_SQL
from roomwise.operators.thermo import parse_thermo_lines

FILL_MINUTES = 15
READING = ["topic", *S.KEY, *S.ALL_MEASURES, "delivered"]


def _delivered(at: str, **place: Column) -> Column:
    """Sorts deliveries by time; on a tie a message beats landed data, then the greatest place wins."""
    types = {"partition": "int", "offset": "long", "path": "string", "line": "int"}
    return F.struct(F.col(at).alias("at"), F.lit("partition" in place).alias("message"),
                    *[place.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()]).alias("delivered")


def message_readings(decoded: DataFrame) -> DataFrame:
    """Readings of decoded topic messages."""
    return decoded.select(*READING[:-1], _delivered("broker_ts", partition=F.col("partition"), offset=F.col("offset")))


def landed_readings(polls: DataFrame, files: DataFrame) -> DataFrame:
    """Readings that exist only as light-device polls and dropped thermostat files."""
    asked = polls.select("poll_id", "polled_at")
    light = fresh_light_readings(polls).join(asked, "poll_id").select(F.lit("light").alias("topic"), *S.KEY, "light_level", _delivered("polled_at"))
    lines = parse_thermo_lines(files).select(
        F.lit("temperature").alias("topic"), *S.KEY, *S.FEED_MEASURES["temperature"],
        _delivered("modification_time", path=F.col("path"), line=F.col("line_number")))
    return light.unionByName(lines, allowMissingColumns=True).select(
        *[F.col(c) if c in light.columns or c in lines.columns else F.lit(None).cast("double").alias(c) for c in READING])


def checked(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with ``reason``: why one does not count (missing_key, missing_measure, unknown_room), or null."""
    reason = (F.when(F.col("timestamp").isNull() | F.col("room_id").isNull() | (F.col("room_id") == ""), "missing_key")
              .when(missing_measure(), "missing_measure").when(~F.col("accepted"), "unknown_room"))
    return with_registration(readings, registry).withColumn("reason", reason).drop("accepted")


def counting(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """The readings that count."""
    return checked(readings, registry).where(F.col("reason").isNull()).drop("reason")


def _last(feed: str, only: Column | None = None) -> Column:
    """A feed's measures in its reading delivered last, null without one."""
    on_feed = F.col("topic") == feed
    return F.max_by(F.struct(*S.FEED_MEASURES[feed]), F.when(on_feed if only is None else on_feed & only, F.col("delivered")))


def _all(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def _with_site(rows: DataFrame, registry: DataFrame, *more: str) -> DataFrame:
    measures = [F.col(feed)[m].alias(m) for feed in S.FEEDS for m in S.FEED_MEASURES[feed]]
    return rows.join(registry.select("room_id", "site_id"), "room_id").select("site_id", *S.KEY, *measures, *more)


def complete_entries(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """The store's rows, before scoring, from readings that count: every room and instant that all four feeds have."""
    rows = readings.groupBy(*S.KEY).agg(*[_last(feed).alias(feed) for feed in S.FEEDS])
    return _with_site(rows.where(_all(S.FEEDS)), registry)


def punctual(limit_seconds: int = LATENESS_LIMIT_SECONDS) -> Column:
    """Whether a reading was delivered at most ``limit_seconds`` after its time."""
    return F.unix_micros("delivered.at") - F.unix_micros("timestamp") <= limit_seconds * 1_000_000


def late_repairs(readings: DataFrame, registry: DataFrame, limit_seconds: int = LATENESS_LIMIT_SECONDS) -> DataFrame:
    """Entries that a store without late messages lacks (``missing``) or holds with other measures (``outdated``).

    Both versions of the store, with and without messages over ``limit_seconds`` late, come from the
    same aggregation. Upserting the result into the one without them gives the one with them.
    """
    live = {feed: f"live_{feed}" for feed in S.FEEDS}
    rows = readings.groupBy(*S.KEY).agg(*[_last(feed).alias(feed) for feed in S.FEEDS], *[_last(feed, punctual(limit_seconds)).alias(name) for feed, name in live.items()])
    same = reduce(lambda a, b: a & b, [F.col(feed).eqNullSafe(F.col(name)) for feed, name in live.items()])
    status = F.when(~_all([*live.values()]), "missing").when(~same, "outdated").alias("status")
    rows = rows.where(_all(S.FEEDS)).select("*", status).where(F.col("status").isNotNull())
    return _with_site(rows, registry, "status").select("site_id", *S.KEY, "status", *S.ALL_MEASURES)


def first_seen_minutes(readings: DataFrame, registry: DataFrame, cutoff: Column) -> DataFrame:
    """(site_id, timestamp, room_count, from_seen): each stored minute as it was when first seen.

    Minutes complete enough to be stored before ``cutoff`` keep their rooms of then; others count all readings.
    """
    def rooms(only: Column) -> Column:
        return reduce(lambda a, b: a & b, [F.coalesce(F.bool_or((F.col("topic") == feed) & only), F.lit(False)) for feed in S.FEEDS])

    entries = readings.groupBy(*S.KEY).agg(rooms(F.lit(True)).alias("complete"), rooms(F.col("delivered.at") < cutoff).alias("seen")).where("complete")
    minutes = entries.join(registry.select("room_id", "site_id"), "room_id").groupBy("site_id", "timestamp").agg(
        F.count("*").alias("rooms"), F.count_if("seen").alias("seen"))
    from_seen = F.col("seen") > 0
    return minutes.select("site_id", "timestamp", F.when(from_seen, F.col("seen")).otherwise(F.col("rooms")).cast("int").alias("room_count"), from_seen.alias("from_seen"))


def differing(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Entries that a store lacks or holds with other measures."""
    held = stored.select("site_id", *S.KEY, F.struct(*S.ALL_MEASURES).alias("held"))
    return entries.join(held, ["site_id", *S.KEY], "left").where(~F.struct(*S.ALL_MEASURES).eqNullSafe(F.col("held"))).drop("held")


def filled_entries(readings: DataFrame, registry: DataFrame, minutes: int = FILL_MINUTES) -> DataFrame:
    """Rooms and instants that some feeds missed, completed with the room's last values of up to ``minutes`` before.

    ``filled`` names the feeds filled in. A room's readings are worked through in pieces of an hour, each
    with the last ``minutes`` of the one before, so that one busy room does not fall to one task. The
    window reads the feeds' columns as they are: what it would have to derive from them, Spark works out
    before the shuffle and sends along.
    """
    rows = readings.groupBy(*S.KEY).agg(*[_last(feed).alias(feed) for feed in S.FEEDS])
    seconds = F.unix_micros("timestamp") / 1_000_000
    own, reach = F.floor(seconds / 3600), F.floor((seconds + 60 * minutes) / 3600)
    rows = rows.select("*", F.explode(F.sequence(own, reach)).alias("piece"))
    before = Window.partitionBy("room_id", "piece").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.last(feed, ignorenulls=True).over(before).alias(f"last_{feed}") for feed in S.FEEDS]
    since = [F.max(F.when(F.col(feed).isNotNull(), F.col("timestamp"))).over(before).alias(f"since_{feed}") for feed in S.FEEDS]
    rows = rows.select("*", *known, *since).where(own == F.col("piece")).where(~_all(S.FEEDS))
    recent = {feed: F.when(F.col(f"since_{feed}") >= F.col("timestamp") - F.expr(f"INTERVAL {minutes} MINUTES"), F.col(f"last_{feed}")) for feed in S.FEEDS}
    filled = F.array_compact(F.array(*[F.when(F.col(feed).isNull(), feed) for feed in S.FEEDS])).alias("filled")
    rows = rows.select(*S.KEY, filled, *[F.coalesce(feed, recent[feed]).alias(feed) for feed in S.FEEDS])
    return _with_site(rows.where(_all(S.FEEDS)), registry, "filled")


# DuckDB statement of the late repairs over ``sensor_messages`` and ``room_registry``: the store with all
# messages (``store_rows``), held against the one without late messages.
_LATE = "epoch_us(broker_ts) - epoch_us(\"timestamp\") > 15 * 60 * 1000000"
LATE_REPAIRS_SQL = STORE_ROWS_SQL + """,
punctual AS (
  SELECT topic, "timestamp", room_id,
         arg_max({'co2': co2, 'humidity': humidity, 'humidity_ratio': humidity_ratio, 'light_level': light_level,
                  'temperature_in_fahrenheit': temperature_in_fahrenheit}, (broker_ts, "partition", "offset")) AS v
  FROM usable WHERE NOT (""" + _LATE + """) GROUP BY topic, "timestamp", room_id),
live AS (
  SELECT c."timestamp", c.room_id, c.v.co2 AS co2, h.v.humidity AS humidity, h.v.humidity_ratio AS humidity_ratio,
         l.v.light_level AS light_level, t.v.temperature_in_fahrenheit AS fahrenheit
  FROM punctual c
  JOIN punctual h ON h."timestamp" = c."timestamp" AND h.room_id = c.room_id AND h.topic = 'humidity'
  JOIN punctual l ON l."timestamp" = c."timestamp" AND l.room_id = c.room_id AND l.topic = 'light'
  JOIN punctual t ON t."timestamp" = c."timestamp" AND t.room_id = c.room_id AND t.topic = 'temperature'
  WHERE c.topic = 'co2')
SELECT f.site_id, f."timestamp", f.room_id, CASE WHEN v.room_id IS NULL THEN 'missing' ELSE 'outdated' END AS status,
       f.co2, f.humidity, f.humidity_ratio, f.light_level, f.temperature_in_fahrenheit, f.temperature_in_celsius
FROM store_rows f LEFT JOIN live v ON v."timestamp" = f."timestamp" AND v.room_id = f.room_id
WHERE v.room_id IS NULL OR v.co2 <> f.co2 OR v.humidity <> f.humidity OR v.humidity_ratio <> f.humidity_ratio
   OR v.light_level <> f.light_level OR v.fahrenheit <> f.temperature_in_fahrenheit
"""
