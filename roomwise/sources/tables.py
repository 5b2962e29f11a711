"""Parquet tables of the service, one file or folder per table under a base location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table as a stream of what has landed in it: its file, or the files of its folder, later ones included."""
    return (spark.readStream.schema(read_table(spark, base, name).schema).option("recursiveFileLookup", "true")
            .parquet(table_path(base, name)))


def sensor_messages(spark: SparkSession, base: str) -> DataFrame:
    """Landed broker records of the four device topics (topic, partition, offset, timestamp, key, value)."""
    return read_table(spark, base, "sensor_messages")


def room_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "room_registry")
