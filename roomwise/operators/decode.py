"""Decoding of the four device topics into typed readings.

All four topics are decoded in one pass over the landed records: each body is parsed once,
with the explicit schema of its topic, whatever the number of feeds a job needs.
Every decoded row keeps ``partition`` and ``offset`` (the record's identity within its topic)
and the broker timestamp as ``broker_ts`` for ordering deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.functions.json import body_text, is_corrupt, is_text, is_unparsable, parse_body
from roomwise.functions.text import decimal_or_null
from roomwise.functions.timestamps import parse_instant

DECODED_FIELDS = ["timestamp", "room_id", *S.ALL_MEASURES, "corrupt", "unparsable"]


def fahrenheit_to_celsius(f: Column) -> Column:
    """(F - 32) * 5 / 9 in doubles; 32, 68 and 212 give exactly 0, 20 and 100."""
    return (f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def _fields_co2(j: Column) -> dict:
    return {"timestamp": j["timestamp"], "room_id": j["room_id"], "co2": j["co2"]}


def _fields_humidity(j: Column) -> dict:
    return {"timestamp": j["timestamp"], "room_id": j["room_id"],
            "humidity": j["humidity"], "humidity_ratio": j["humidity_ratio"]}


def _fields_light(j: Column) -> dict:
    m = j["measurements"]
    return {"timestamp": m["timestamp"], "room_id": j["room_id"], "light_level": m["light_level"]}


def split_temperature_line(line: Column) -> tuple[Column, Column, Column]:
    """Items 1, 2 and 3 of a comma-separated line (no quote handling): time text, room, Fahrenheit."""
    items = F.split(line, ",", -1)
    return F.get(items, 1), F.get(items, 2), decimal_or_null(F.get(items, 3))


def _fields_temperature(j: Column) -> dict:
    fahrenheit = F.col("fahrenheit")
    return {"timestamp": F.get("items", F.lit(1)), "room_id": F.get("items", F.lit(2)), "temperature_in_fahrenheit": fahrenheit,
            "temperature_in_celsius": fahrenheit_to_celsius(fahrenheit)}


_FEED_SPECS = {
    "co2": (S.CO2_BODY, _fields_co2),
    "humidity": (S.HUMIDITY_BODY, _fields_humidity),
    "light": (S.LIGHT_BODY, _fields_light),
    "temperature": (S.TEMPERATURE_BODY, _fields_temperature),
}


def decode_messages(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Decode landed records of the device topics.

    Output: topic, partition, offset, broker_ts, value (message bytes), raw (body text) and
    DECODED_FIELDS; columns a job does not use are pruned before the scan. Only the
    named topics are kept (all four by default) and the topic filter reaches the scan.

    Plan: one projection parses each body once with the schema of its topic (one
    conditional ``from_json`` column per topic, only the matching one runs); a second
    projection derives the typed fields and a third applies the rules on odd bodies. The
    finished fields are then emitted through a one-row ``inline`` so that later filters on
    them (null keys, join constraints, reasons) are evaluated on the finished values instead
    of being pushed below the rules and the parse and working them out again.
    """
    topics = topics or S.FEEDS
    src = messages.where(F.col("topic").isin(topics))
    body = body_text(F.col("value"))
    parsed = src.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "value", body.alias("raw"),
        *[(F.when(F.col("topic") == t, parse_body(body, _FEED_SPECS[t][0])) if len(topics) > 1
           else parse_body(body, _FEED_SPECS[t][0])).alias(f"p_{t}") for t in topics],
    )
    per_topic = {t: _FEED_SPECS[t][1](F.col(f"p_{t}")) for t in topics}

    def pick(field: str) -> Column:
        cands = [(t, fs[field]) for t, fs in per_topic.items() if field in fs]
        if not cands:
            return F.lit(None).cast("double")
        if len(cands) == 1 and len(topics) == 1:
            return cands[0][1]
        expr = None
        for t, c in cands:
            expr = F.when(F.col("topic") == t, c) if expr is None else expr.when(F.col("topic") == t, c)
        return expr

    def any_topic(fn) -> Column:
        if len(topics) == 1:
            return fn(F.col(f"p_{topics[0]}"))
        return F.coalesce(*[F.when(F.col("topic") == t, fn(F.col(f"p_{t}"))) for t in topics])

    # What several fields read is worked out once, before the fields.
    if "temperature" in topics:
        parsed = parsed.withColumn("items", F.split(F.col("p_temperature")["column1"], ",", -1))
        parsed = parsed.withColumn("fahrenheit", decimal_or_null(F.get("items", F.lit(3))))
    parsed = parsed.withColumn("time_text", pick("timestamp"))
    fields = [
        parse_instant(F.col("time_text")).alias("timestamp"),
        pick("room_id").alias("room_id"),
        *[pick(m).alias(m) for m in S.ALL_MEASURES],
        any_topic(is_corrupt).alias("corrupt"),
    ]
    unparsable = F.coalesce(*[F.when(F.col("topic") == t, is_unparsable(F.col("raw"), F.col(f"p_{t}"), _NESTED.get(t, lambda j: None)(F.col(f"p_{t}"))))
                              for t in topics])
    record = ["topic", "partition", "offset", "broker_ts", "value", "raw"]
    typed = parsed.select(*record, *[f"p_{t}" for t in topics], *fields)
    finished = _finalise(typed, unparsable, {m: path for t in topics for m, path in _JSON_MEASURES.get(t, {}).items()})
    return finished.select(*record, F.struct(*DECODED_FIELDS).alias("fields")).select(*record, F.inline(F.array("fields")))


# Paths in the body of what the feeds read as JSON numbers (temperature comes from CSV text instead).
_JSON_MEASURES = {"co2": {"co2": "$.co2"}, "humidity": {"humidity": "$.humidity", "humidity_ratio": "$.humidity_ratio"},
                  "light": {"light_level": "$.measurements.light_level"}}
# The object that ordinary bodies hold besides their own.
_NESTED = {"light": lambda j: j["measurements"]}
# Text that Spark may have rendered from a non-string JSON value (number, boolean, object, array).
_LOOKS_RENDERED = r"^(-?[0-9]|true\z|false\z|\{|\[)"


def _finalise(typed: DataFrame, unparsable: Column, measures: dict[str, str]) -> DataFrame:
    """Apply the rules ``from_json`` alone does not give.

    * A body that is not one complete object yields no fields at all (the parser keeps top-level
      fields read before a failure inside a nested object).
    * A number, boolean, object or array where text is expected (room_id, timestamp, column1) is a
      wrong type: the field is null and the row corrupt. The parser renders such values as text.
    * A quoted "NaN" or "Infinity" is text, not a number: it is nulled and marks the row corrupt.

    The types are read from the body a second time, but only where a value looks odd or is missing.
    Each such look stands behind a ``when``, because Spark may work out both sides of an ``and`` first.
    The looks are columns of their own, beside ``unparsable``: written out in every field that depends on
    them, they make a generated method too long for the JVM to compile.
    """
    raw, topic = F.col("raw"), F.col("topic")

    def only(odd: Column, wrong: Column) -> Column:
        return F.coalesce(F.when(odd, wrong), F.lit(False))

    json_key = topic.isin("co2", "humidity", "light")
    time_is_text = F.when(topic == "light", is_text(raw, "$.measurements.timestamp")).otherwise(is_text(raw, "$.timestamp"))
    bracket = F.contains(raw, F.lit("[")) | (F.locate("{", raw, 2) > 0)
    looks = {
        "unparsable": unparsable,
        "bad_room": only(json_key & F.col("room_id").rlike(_LOOKS_RENDERED), ~is_text(raw, "$.room_id")),
        "bad_ts": only(json_key & F.col("timestamp").isNull(), ~time_is_text),
        "bad_line": only((topic == "temperature") & (F.col("temperature_in_fahrenheit").isNull() | bracket), ~is_text(raw, "$.column1")),
        **{f"quoted_{m}": only(F.isnan(m) | (F.abs(m) == float("inf")), is_text(raw, path)) for m, path in measures.items()},
    }
    looked = typed.select("*", *[look.alias(name) for name, look in looks.items()])
    spoilt = {"room_id": "bad_room", **{m: f"quoted_{m}" for m in measures}}

    def kept(field: str) -> Column:
        wrong = ["unparsable", "bad_line", *([spoilt[field]] if field in spoilt else [])]
        return F.when(reduce(lambda a, b: a & b, [~F.col(name) for name in wrong]), F.col(field))

    corrupt = reduce(lambda a, b: a | b, [F.col(name) for name in ["corrupt", *looks]])
    return looked.withColumns({**{field: kept(field) for field in ["timestamp", "room_id", *S.ALL_MEASURES]}, "corrupt": corrupt})


def decode_feed(messages: DataFrame, feed: str) -> DataFrame:
    """The decoded readings of one topic in its published form."""
    d = decode_messages(messages, [feed])
    return d.select("partition", "offset", "timestamp", "room_id", *S.FEED_MEASURES[feed], "corrupt")


def keyed_readings(decoded: DataFrame) -> DataFrame:
    """Decoded rows that can take part in a join: both key fields non-null."""
    return decoded.where(F.col("timestamp").isNotNull() & F.col("room_id").isNotNull())


# DuckDB statement of the decoding rules over ``sensor_messages`` (a view of the landed
# records), used by the tests as an independent statement of what the decoders return.
# It defines the CTE ``decoded`` with the columns of ``decode_messages``.
_ISO_SQL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$'"
_DECIMAL_SQL = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$'"


def _ts_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_ISO_SQL}) "
            f"THEN TRY_CAST(replace(regexp_replace({x}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")


def _dec_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_DECIMAL_SQL}) "
            f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


DECODED_MESSAGES_SQL = f"""
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, decode(value) AS body
  FROM sensor_messages WHERE topic IN ('co2', 'humidity', 'light', 'temperature')),
valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS j FROM raw),
ok AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_obj FROM valid),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(j, '$.timestamp') END AS k_ts,
    CASE WHEN is_obj THEN json_type(j, '$.room_id') END AS k_room,
    CASE WHEN is_obj THEN json_type(j, '$.co2') END AS k_co2,
    CASE WHEN is_obj THEN json_type(j, '$.humidity') END AS k_hum,
    CASE WHEN is_obj THEN json_type(j, '$.humidity_ratio') END AS k_ratio,
    CASE WHEN is_obj THEN json_type(j, '$.measurements') END AS k_meas,
    CASE WHEN is_obj AND json_type(j, '$.measurements') = 'OBJECT'
         THEN json_type(j, '$.measurements.timestamp') END AS k_mts,
    CASE WHEN is_obj AND json_type(j, '$.measurements') = 'OBJECT'
         THEN json_type(j, '$.measurements.light_level') END AS k_level,
    CASE WHEN is_obj THEN json_type(j, '$.column1') END AS k_col1
  FROM ok),
fields AS (
  SELECT *,
    CASE WHEN k_ts = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS s_ts,
    CASE WHEN k_room = 'VARCHAR' THEN json_extract_string(j, '$.room_id') END AS s_room,
    CASE WHEN k_mts = 'VARCHAR' THEN json_extract_string(j, '$.measurements.timestamp') END AS s_mts,
    CASE WHEN k_col1 = 'VARCHAR' THEN json_extract_string(j, '$.column1') END AS s_col1,
    CASE WHEN k_co2 IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.co2') AS DOUBLE) END AS n_co2,
    CASE WHEN k_hum IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.humidity') AS DOUBLE) END AS n_hum,
    CASE WHEN k_ratio IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.humidity_ratio') AS DOUBLE) END AS n_ratio,
    CASE WHEN k_level IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.measurements.light_level') AS DOUBLE) END AS n_level
  FROM typed),
decoded AS (
  SELECT topic, "partition", "offset", broker_ts, body AS raw,
    {_ts_sql("CASE topic WHEN 'light' THEN s_mts WHEN 'temperature' THEN string_split(s_col1, ',')[2] ELSE s_ts END")} AS "timestamp",
    CASE topic WHEN 'light' THEN s_room WHEN 'temperature' THEN string_split(s_col1, ',')[3] ELSE s_room END AS room_id,
    CASE WHEN topic = 'co2' THEN n_co2 END AS co2,
    CASE WHEN topic = 'humidity' THEN n_hum END AS humidity,
    CASE WHEN topic = 'humidity' THEN n_ratio END AS humidity_ratio,
    CASE WHEN topic = 'light' THEN n_level END AS light_level,
    CASE WHEN topic = 'temperature' THEN {_dec_sql("string_split(s_col1, ',')[4]")} END AS temperature_in_fahrenheit,
    CASE WHEN topic = 'temperature' THEN ({_dec_sql("string_split(s_col1, ',')[4]")} - 32.0) * 5.0 / 9.0 END AS temperature_in_celsius,
    NOT is_obj OR (
      (topic IN ('co2', 'humidity') AND coalesce(k_ts NOT IN ('VARCHAR', 'NULL'), false))
      OR coalesce(k_room NOT IN ('VARCHAR', 'NULL'), false)
      OR (topic = 'co2' AND coalesce(k_co2 NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false))
      OR (topic = 'humidity' AND (coalesce(k_hum NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
                                  OR coalesce(k_ratio NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)))
      OR (topic = 'light' AND (coalesce(k_meas NOT IN ('OBJECT', 'NULL'), false)
                               OR coalesce(k_mts NOT IN ('VARCHAR', 'NULL'), false)
                               OR coalesce(k_level NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)))
      OR (topic = 'temperature' AND coalesce(k_col1 NOT IN ('VARCHAR', 'NULL'), false))
    ) AS corrupt,
    NOT is_obj AS unparsable
  FROM fields)
"""

DECODE_CO2_FEED_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", room_id, co2, corrupt FROM decoded WHERE topic = 'co2'
"""

DECODE_HUMIDITY_FEED_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", room_id, humidity, humidity_ratio, corrupt FROM decoded WHERE topic = 'humidity'
"""

DECODE_LIGHT_FEED_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", room_id, light_level, corrupt FROM decoded WHERE topic = 'light'
"""

DECODE_TEMPERATURE_FEED_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", room_id, temperature_in_fahrenheit, temperature_in_celsius, corrupt
FROM decoded WHERE topic = 'temperature'
"""
