"""Encoding fused readings as messages, and replaying them in the four device formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.functions.timestamps import format_instant, parse_instant
from roomwise.operators.decode import split_temperature_line
from roomwise.operators.thermo import data_lines


def _json_number(c: Column) -> Column:
    """A double as JSON number text that reads back to the same value; NaN stays bare NaN."""
    return c.cast("string")


def json_object(fields: list[tuple[str, Column, bool]]) -> Column:
    """JSON object text from (name, value, is_number) items; null values are omitted."""
    parts = []
    for name, value, is_number in fields:
        if is_number:
            text = _json_number(value)
        else:
            # to_json of a one-field struct escapes the string; strip the braces and name.
            text = F.regexp_extract(F.to_json(F.struct(value.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
        parts.append(F.when(value.isNotNull(), F.concat(F.lit(f'"{name}":'), text)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def encode_fused_messages(fused: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """One JSON message body per fused reading (``value``); parsing it gives the row back. ``flags`` are boolean columns to add."""
    fields = [("timestamp", format_instant(F.col("timestamp")), False), ("room_id", F.col("room_id"), False)]
    fields += [(c, F.col(c), True) for c in [*S.FUSED_COLUMNS[2:], *flags]]
    return fused.select(json_object(fields).alias("value"))


def export_device_feeds(fused: DataFrame) -> DataFrame:
    """Four device messages per fused reading: feed, timestamp, room_id and the body text.

    The temperature line's first item is the row's 0-based position among that minute's
    lines (ordered by room and instant), as in a thermostat's CSV file for the minute.
    """
    ts_text = format_instant(F.col("timestamp"))
    room = ("room_id", F.col("room_id"), False)
    stamp = ("timestamp", ts_text, False)
    co2 = json_object([stamp, room, ("co2", F.col("co2"), True)])
    hum = json_object([stamp, room, ("humidity", F.col("humidity"), True),
                       ("humidity_ratio", F.col("humidity_ratio"), True)])
    measurement = json_object([stamp, ("light_level", F.col("light_level"), True)])
    light = F.concat(F.regexp_replace(json_object([room]), r"\}$", ""),
                     F.when(F.col("room_id").isNotNull(), F.lit(",")).otherwise(F.lit("")),
                     F.lit('"measurements":'), measurement, F.lit("}"))
    w = Window.partitionBy(F.date_trunc("minute", "timestamp")).orderBy("room_id", "timestamp")
    index = F.row_number().over(w) - 1
    line = F.concat_ws(",", index.cast("string"), F.coalesce(ts_text, F.lit("")),
                       F.coalesce(F.col("room_id"), F.lit("")),
                       F.coalesce(_json_number(F.col("temperature_in_fahrenheit")), F.lit("")))
    temp = json_object([("column1", line, False)])
    rows = fused.select("timestamp", "room_id", F.array(
        F.struct(F.lit("co2").alias("feed"), co2.alias("body")),
        F.struct(F.lit("humidity").alias("feed"), hum.alias("body")),
        F.struct(F.lit("light").alias("feed"), light.alias("body")),
        F.struct(F.lit("temperature").alias("feed"), temp.alias("body")),
    ).alias("msgs"))
    return rows.select("timestamp", "room_id", F.inline("msgs")).select("feed", "timestamp", "room_id", "body")


def write_device_feeds(feeds: DataFrame, out: str) -> None:
    """Write exported feeds: JSON feeds as text partitioned by feed and date, temperature as one
    CSV file per minute with the thermostat header ``,timestamp,room_id,temperature``."""
    json_feeds = feeds.where(F.col("feed") != "temperature").select(
        F.col("body").alias("value"), "feed", F.to_date("timestamp").alias("date"))
    json_feeds.write.mode("overwrite").partitionBy("feed", "date").text(f"{out}/json")
    line = F.get_json_object(F.col("body"), "$.column1")
    items = F.split(line, ",", -1)
    temp = feeds.where(F.col("feed") == "temperature").select(
        F.get(items, 0).alias(""), F.get(items, 1).alias("timestamp"), F.get(items, 2).alias("room_id"),
        F.get(items, 3).alias("temperature"),
        F.date_format(F.date_trunc("minute", "timestamp"), "yyyy-MM-dd'T'HH-mm").alias("minute"))
    # One task per minute writes that minute's single file.
    (temp.repartition("minute").sortWithinPartitions("minute", "").write.mode("overwrite")
     .option("header", "true").option("emptyValue", "").partitionBy("minute").csv(f"{out}/temperature"))


def _light_body() -> Column:
    stamp = ("timestamp", format_instant(F.col("timestamp")), False)
    measurement = json_object([stamp, ("light_level", F.col("light_level"), True)])
    head = json_object([("room_id", F.col("room_id"), False)])
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"measurements":'), measurement, F.lit("}"))


def light_bodies(fresh: DataFrame) -> DataFrame:
    """Light-topic messages for fresh device readings: topic, room_id, timestamp, poll_id, value."""
    return fresh.select(F.lit("light").alias("topic"), "room_id", "timestamp", "poll_id", _light_body().alias("value"))


# --- messages to publish: their topic, where they come from, the body, and what readers will decode from it ---

MESSAGE = ("topic string, source string, line int, value string, timestamp timestamp, room_id string, "
           "light_level double, temperature_in_fahrenheit double")


def _message(topic: str, source: Column, line: Column, value: Column, **measures: Column) -> list[Column]:
    given = {"topic": F.lit(topic), "source": source, "line": line, "value": value, "timestamp": F.col("timestamp"), "room_id": F.col("room_id"), **measures}
    kinds = dict(field.split() for field in MESSAGE.split(", "))
    return [given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]


def light_messages(readings: DataFrame) -> DataFrame:
    """Device readings for the light topic; ``source`` is the poll that brought them."""
    return readings.select(*_message("light", F.col("poll_id"), F.lit(0), _light_body(), light_level=F.col("light_level")))


def temperature_messages(files: DataFrame) -> DataFrame:
    """Each data line of dropped thermostat files for the temperature topic, as it is; ``source`` is the file."""
    time, room, fahrenheit = split_temperature_line(F.col("line"))
    lines = data_lines(files).select("path", "line_number", "line", parse_instant(time).alias("timestamp"), room.alias("room_id"), fahrenheit.alias("fahrenheit"))
    return lines.select(*_message("temperature", F.col("path"), F.col("line_number"), json_object([("column1", F.col("line"), False)]),
                                  temperature_in_fahrenheit=F.col("fahrenheit")))


def fused_messages(fused: DataFrame, topic: str) -> DataFrame:
    """Fused readings, scored or not, for a topic of their own."""
    return encode_fused_messages(fused, ["is_occupied"] if "is_occupied" in fused.columns else []).select(F.lit(topic).alias("topic"), "value")


def as_records(messages: DataFrame, batch_id: int) -> DataFrame:
    """Messages in the shape of landed broker records, each with a place of its own within the batch."""
    return messages.select("topic", F.spark_partition_id().alias("partition"),
                           (F.shiftleft(F.lit(int(batch_id)).cast("long"), 33) + F.monotonically_increasing_id() % (1 << 33)).alias("offset"),
                           F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
