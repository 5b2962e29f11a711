"""The labelled training file: a CSV with a header, read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwise import schemas as S


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Columns date, Temperature, Humidity, Light, CO2, HumidityRatio, Occupancy.

    Values that do not fit their type read as null (PERMISSIVE), so row checks can name them.
    """
    return (spark.read.schema(S.TRAINING_FILE).option("header", "true").option("mode", "PERMISSIVE")
            .csv(path))
