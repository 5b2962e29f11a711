"""Thermostat file drops: CSV objects landed in a bucket, one file per site and minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.functions.text import decimal_or_null
from roomwise.functions.timestamps import parse_instant
from roomwise.operators.decode import fahrenheit_to_celsius

CSV_SUFFIX = ".csv"
# Fields of one thermostat CSV line: row index, timestamp, room, degrees Fahrenheit.
_LINE_SCHEMA = "c0 STRING, c1 STRING, c2 STRING, c3 STRING"
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
# A line with at least three fields.
_HAS_ROOM = r"""^(?:(?:"(?:[^"]|"")*"|[^,"][^,]*)?,){2}"""


def _lines(content: Column) -> Column:
    return F.split(F.make_valid_utf8(content.cast("string")), r"\r?\n", -1)


def _is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*\z")


def room_field(room: Column, line: Column) -> Column:
    """The third field of a line: the CSV parser gives null for an empty field as for a missing one."""
    return F.coalesce(room, F.when(line.rlike(_HAS_ROOM), ""))


def data_lines(files: DataFrame) -> DataFrame:
    """Data lines of CSV objects: path, modification_time, line_number (header is 1) and the line's text."""
    csv = files.where(F.col("path").endswith(CSV_SUFFIX)).select("path", "modification_time", F.posexplode(_lines(F.col("content"))))
    csv = csv.select("path", "modification_time", (F.col("pos") + 1).alias("line_number"), F.col("col").alias("line"))
    return csv.where((F.col("line_number") > 1) & ~_is_blank(F.col("line")))


def parse_thermo_lines(files: DataFrame) -> DataFrame:
    """Data lines of CSV objects: path, modification_time, line_number (header is 1) and the typed fields."""
    csv = data_lines(files)
    f = F.from_csv(F.col("line"), _LINE_SCHEMA, _CSV_OPTIONS)
    fahrenheit = F.when(F.col("f.c3").isNotNull(), decimal_or_null(F.col("f.c3")))
    return csv.select("path", "modification_time", "line_number", "line", f.alias("f")).select(
        "path", "modification_time",
        F.col("line_number").cast("int").alias("line_number"),
        F.when(F.col("f.c0").rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.trim(F.col("f.c0")).try_cast("int")).alias("row_index"),
        parse_instant(F.col("f.c1")).alias("timestamp"),
        room_field(F.col("f.c2"), F.col("line")).alias("room_id"),
        fahrenheit.alias("temperature_in_fahrenheit"),
        fahrenheit_to_celsius(fahrenheit).alias("temperature_in_celsius"),
    )


def ingest_thermo_drop(files: DataFrame) -> DataFrame:
    """Typed temperature readings of every '.csv' object, one row per data line."""
    return parse_thermo_lines(files).drop("modification_time")


def _data_lines(content: Column) -> Column:
    lines = F.slice(_lines(content), 2, 1 << 30)
    return F.size(F.filter(lines, lambda line: ~_is_blank(line)))


def thermo_drop_audit(files: DataFrame) -> DataFrame:
    """Each landed object classified as csv, copy, empty or ignored, with its data line count.

    Copies are found by content digest: the first object of each digest (by modification
    time, then path) is aggregated with ``min`` (partial aggregation, so a digest shared by
    a huge number of objects stays cheap) and joined back.
    """
    f = files.select("path", "modification_time",
                     _data_lines(F.col("content")).alias("lines"),
                     F.sha2(F.col("content"), 256).alias("digest"),
                     F.col("path").endswith(CSV_SUFFIX).alias("is_csv"),
                     (F.octet_length("content") == 0).alias("is_empty"))
    firsts = f.where(F.col("is_csv")).groupBy("digest").agg(
        F.min(F.struct("modification_time", "path")).alias("first"))
    j = f.join(firsts, "digest", "left")
    kind = (
        F.when(~F.col("is_csv"), "ignored")
        .when(F.col("is_empty"), "empty")
        .when(F.col("first.path") != F.col("path"), "copy")
        .otherwise("csv")
    )
    return j.select("path", kind.alias("kind"), "lines").select(
        "path", "kind", F.when(F.col("kind").isin("csv", "copy"), F.col("lines")).otherwise(0).cast("int").alias("data_lines"))
