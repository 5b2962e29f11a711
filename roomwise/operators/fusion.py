"""Fusion of the four feeds into one reading per room and instant.

Two plans are used, by what the result needs:

* Multiplying joins (every combination of repeated deliveries is a row) are a fold of
  inner equi-joins on (timestamp, room_id). Each feed is a topic-filtered scan of the
  landed records, so a landing table partitioned by topic is read once in total, and the
  three joins share one hash partitioning on the key (one shuffle per feed, none after).
* Resolving joins (one row per key, the last delivery winning per feed) need no join at
  all: one ``groupBy(key)`` with a conditional ``max_by`` per feed. Partial aggregation
  runs before the shuffle, so a key repeated many times costs one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.decode import DECODED_MESSAGES_SQL, decode_messages, keyed_readings


def feed_readings(messages: DataFrame, feed: str) -> DataFrame:
    """Keyed readings of one feed: (timestamp, room_id, *measures), corrupt rows included."""
    d = keyed_readings(decode_messages(messages, [feed]))
    return d.select(*S.KEY, *S.FEED_MEASURES[feed])


def fuse(feeds: list[DataFrame], keys: list[str] = S.KEY) -> DataFrame:
    """Inner-join keyed feeds; null keys never match and repeats multiply."""
    return reduce(lambda a, b: a.join(b, keys, "inner"), feeds)


def fuse_air(messages: DataFrame) -> DataFrame:
    """CO2 and humidity readings of the same room and instant."""
    return fuse([feed_readings(messages, "co2"), feed_readings(messages, "humidity")]).select(
        *S.KEY, "co2", "humidity", "humidity_ratio")


def fuse_air_light(messages: DataFrame) -> DataFrame:
    """The CO2-humidity join extended with light readings."""
    return fuse([fuse_air(messages), feed_readings(messages, "light")]).select(
        *S.KEY, "co2", "humidity", "humidity_ratio", "light_level")


def fuse_feeds(co2: DataFrame, humidity: DataFrame, light: DataFrame, temperature: DataFrame) -> DataFrame:
    """The eight fused columns from four keyed feeds."""
    return fuse([co2, humidity, light, temperature]).select(*S.FUSED_COLUMNS)


def fuse_room_minutes(messages: DataFrame) -> DataFrame:
    """All four topics joined per room and instant, every combination of deliveries kept."""
    return fuse_feeds(*[feed_readings(messages, f) for f in S.FEEDS])


def fuse_decoded(decoded: DataFrame) -> DataFrame:
    """Fusion over an already decoded table (for example the one the ingest stream writes,
    partitioned by topic): each feed reads only its own topic, with no parsing at all."""
    feeds = [keyed_readings(decoded.where(F.col("topic") == f)).select(*S.KEY, *S.FEED_MEASURES[f]) for f in S.FEEDS]
    return fuse_feeds(*feeds)


# --- resolution by last delivery -------------------------------------------------------

def _delivery_order() -> Column:
    return F.struct(F.col("broker_ts"), F.col("partition"), F.col("offset"))


def usable_measures(feed: str) -> Column:
    """True when every measure of the feed is present and not NaN."""
    cols = S.FEED_MEASURES[feed]
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in cols])


def last_delivery_per_feed(decoded: DataFrame, usable_only: bool = False) -> DataFrame:
    """One row per key with, for each feed, whether it has the key and the values of its last delivery.

    ``decoded`` holds decoded rows of any topics (see ``decode_messages``). With
    ``usable_only`` a feed's row only counts when its measures are present and not NaN.
    Output: timestamp, room_id, has_<feed> for each feed, the measures, and ``version``,
    the latest delivery among the chosen messages.
    """
    keyed = keyed_readings(decoded)
    aggs = []
    for feed in S.FEEDS:
        on_feed = F.col("topic") == feed
        if usable_only:
            on_feed = on_feed & usable_measures(feed)
        order = F.when(on_feed, _delivery_order())
        aggs.append(F.max(on_feed).alias(f"has_{feed}"))
        aggs.append(F.max_by(F.struct(*S.FEED_MEASURES[feed]), order).alias(f"v_{feed}"))
        aggs.append(F.max(order).alias(f"o_{feed}"))
    g = keyed.groupBy(*S.KEY).agg(*aggs)
    return g.select(
        *S.KEY,
        *[F.coalesce(F.col(f"has_{f}"), F.lit(False)).alias(f"has_{f}") for f in S.FEEDS],
        *[F.col(f"v_{f}")[m].alias(m) for f in S.FEEDS for m in S.FEED_MEASURES[f]],
        F.greatest(*[F.col(f"o_{f}") for f in S.FEEDS]).alias("version"),
    )


def _all_feeds() -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"has_{f}") for f in S.FEEDS])


def dedupe_last_write(messages: DataFrame) -> DataFrame:
    """One fused row per key that fusion produces, each feed's last delivery winning."""
    resolved = last_delivery_per_feed(decode_messages(messages))
    return resolved.where(_all_feeds()).select(*S.FUSED_COLUMNS)


def partial_room_minutes(messages: DataFrame) -> DataFrame:
    """Keys reported by at least one feed but not all four, with the feeds that have them."""
    presence = keyed_readings(decode_messages(messages)).groupBy(*S.KEY).agg(
        *[F.max(F.col("topic") == f).alias(f"has_{f}") for f in S.FEEDS])
    flags = [F.coalesce(F.col(f"has_{f}"), F.lit(False)) for f in S.FEEDS]
    return presence.select(*S.KEY, *[c.alias(f"has_{f}") for c, f in zip(flags, S.FEEDS)]).where(
        ~reduce(lambda a, b: a & b, [F.col(f"has_{f}") for f in S.FEEDS]))


# DuckDB statements of the fusion results over ``sensor_messages``, built on the decoding
# statement; the tests compare the jobs above with them.

_KEYED_SQL = DECODED_MESSAGES_SQL + """,
keyed AS (SELECT * FROM decoded WHERE "timestamp" IS NOT NULL AND room_id IS NOT NULL)
"""


def _join_sql(alias: str, topic: str) -> str:
    return (f' JOIN keyed {alias} ON {alias}."timestamp" = c."timestamp" AND {alias}.room_id = c.room_id '
            f"AND {alias}.topic = '{topic}'")


FUSE_AIR_SQL = _KEYED_SQL + f"""
SELECT c."timestamp", c.room_id, c.co2, h.humidity, h.humidity_ratio
FROM keyed c {_join_sql("h", "humidity")} WHERE c.topic = 'co2'
"""

FUSE_AIR_LIGHT_SQL = _KEYED_SQL + f"""
SELECT c."timestamp", c.room_id, c.co2, h.humidity, h.humidity_ratio, l.light_level
FROM keyed c {_join_sql("h", "humidity")} {_join_sql("l", "light")} WHERE c.topic = 'co2'
"""

FUSE_ROOM_MINUTES_SQL = _KEYED_SQL + f"""
SELECT c."timestamp", c.room_id, c.co2, h.humidity, h.humidity_ratio, l.light_level,
       t.temperature_in_fahrenheit, t.temperature_in_celsius
FROM keyed c {_join_sql("h", "humidity")} {_join_sql("l", "light")} {_join_sql("t", "temperature")}
WHERE c.topic = 'co2'
"""

DEDUPE_LAST_WRITE_SQL = _KEYED_SQL + """,
last AS (
  SELECT topic, "timestamp", room_id,
         arg_max({'co2': co2, 'humidity': humidity, 'humidity_ratio': humidity_ratio, 'light_level': light_level,
                  'temperature_in_fahrenheit': temperature_in_fahrenheit,
                  'temperature_in_celsius': temperature_in_celsius},
                 (broker_ts, "partition", "offset")) AS v
  FROM keyed GROUP BY topic, "timestamp", room_id)
SELECT c."timestamp", c.room_id, c.v.co2, h.v.humidity, h.v.humidity_ratio, l.v.light_level,
       t.v.temperature_in_fahrenheit, t.v.temperature_in_celsius
FROM last c
JOIN last h ON h."timestamp" = c."timestamp" AND h.room_id = c.room_id AND h.topic = 'humidity'
JOIN last l ON l."timestamp" = c."timestamp" AND l.room_id = c.room_id AND l.topic = 'light'
JOIN last t ON t."timestamp" = c."timestamp" AND t.room_id = c.room_id AND t.topic = 'temperature'
WHERE c.topic = 'co2'
"""

PARTIAL_ROOM_MINUTES_SQL = _KEYED_SQL + """
SELECT "timestamp", room_id, bool_or(topic = 'co2') AS has_co2, bool_or(topic = 'humidity') AS has_humidity,
       bool_or(topic = 'light') AS has_light, bool_or(topic = 'temperature') AS has_temperature
FROM keyed GROUP BY "timestamp", room_id
HAVING NOT (bool_or(topic = 'co2') AND bool_or(topic = 'humidity') AND bool_or(topic = 'light')
            AND bool_or(topic = 'temperature'))
"""


def late_drop_impact(messages: DataFrame, limit_seconds: int = 15 * 60) -> DataFrame:
    """Per payload hour: fused rows, and how many have a source message delivered more than
    ``limit_seconds`` after its reading — rows a stream with that lateness may drop.

    A key's fused rows are the product of its messages on each feed, so counts replace the joins.
    """
    late = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) > F.lit(limit_seconds * 1_000_000)
    keyed = keyed_readings(decode_messages(messages)).select("topic", *S.KEY, F.coalesce(late, F.lit(False)).alias("late"))
    counts = keyed.groupBy(*S.KEY).agg(
        *[F.count_if(F.col("topic") == f).alias(f"all_{f}") for f in S.FEEDS],
        *[F.count_if((F.col("topic") == f) & ~F.col("late")).alias(f"punctual_{f}") for f in S.FEEDS])
    fused, safe = [reduce(lambda a, b: a * b, [F.col(f"{kind}_{f}") for f in S.FEEDS]) for kind in ("all", "punctual")]
    return counts.select("timestamp", fused.alias("fused"), safe.alias("safe")).where("fused > 0").groupBy(
        F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum("fused").alias("fused_rows"), F.sum(F.col("fused") - F.col("safe")).alias("at_risk_rows"))


LATE_DROP_IMPACT_SQL = _KEYED_SQL + """,
flagged AS (SELECT *, epoch_us(broker_ts) - epoch_us("timestamp") > 15 * 60 * 1000000 AS late FROM keyed)
SELECT date_trunc('hour', c."timestamp") AS hour, count(*) AS fused_rows,
       count(*) FILTER (WHERE c.late OR h.late OR l.late OR t.late) AS at_risk_rows
FROM flagged c
JOIN flagged h ON h."timestamp" = c."timestamp" AND h.room_id = c.room_id AND h.topic = 'humidity'
JOIN flagged l ON l."timestamp" = c."timestamp" AND l.room_id = c.room_id AND l.topic = 'light'
JOIN flagged t ON t."timestamp" = c."timestamp" AND t.room_id = c.room_id AND t.topic = 'temperature'
WHERE c.topic = 'co2'
GROUP BY 1
"""
