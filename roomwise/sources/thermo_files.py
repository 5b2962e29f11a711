"""Thermostat CSV drops read straight from the landing bucket as a file stream.

Each object is one site-minute: a header ``,timestamp,room_id,temperature`` and one line per
room. Only names ending in ``.csv`` are read (uploads in progress end in ``.part``); the
checkpoint records processed files so each is read once across restarts, and
``clean_source`` may archive or delete files after they are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwise.functions.text import decimal_or_null
from roomwise.functions.timestamps import parse_instant
from roomwise.operators.decode import fahrenheit_to_celsius
from roomwise.operators.thermo import room_field

THERMO_CSV = T.StructType([
    T.StructField("row_index", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("short_line", T.StringType()),
])


def read_thermo_stream(spark: SparkSession, folder: str, clean_source: str | None = None,
                       archive_dir: str | None = None) -> DataFrame:
    """Typed readings from CSV files landing in ``folder`` (subfolders included)."""
    r = (spark.readStream.schema(THERMO_CSV)
         # Thermostats name files by ISO time, so names contain colons; the checksumming
         # local file system cannot open them, the raw one can (other schemes are unaffected).
         .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
         .option("fs.file.impl.disable.cache", "true")
         .option("header", "true")
         .option("pathGlobFilter", "*.csv")
         .option("recursiveFileLookup", "true")
         .option("escape", '"')
         .option("columnNameOfCorruptRecord", "short_line"))
    if clean_source:
        r = r.option("cleanSource", clean_source)
        if archive_dir:
            r = r.option("sourceArchiveDir", archive_dir)
    raw = r.csv(folder)
    fahrenheit = decimal_or_null(F.col("temperature"))
    return raw.select(
        F.input_file_name().alias("path"),
        F.when(F.col("row_index").rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.trim("row_index").try_cast("int")).alias("row_index"),
        parse_instant(F.col("timestamp")).alias("timestamp"),
        # Lines with a field too few or too many are kept as text; all others have a room, if only an empty one.
        F.when(F.col("short_line").isNull(), F.coalesce("room_id", F.lit(""))).otherwise(room_field(F.col("room_id"), F.col("short_line"))).alias("room_id"),
        fahrenheit.alias("temperature_in_fahrenheit"),
        fahrenheit_to_celsius(fahrenheit).alias("temperature_in_celsius"),
    )
