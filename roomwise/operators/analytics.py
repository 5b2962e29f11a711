"""Climate summaries over resolved readings (one row per room and instant)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.operators.fusion import DEDUPE_LAST_WRITE_SQL


def _clean(c: str) -> Column:
    """The value with NaN treated as missing, so averages and maxima skip it."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def hourly_climate(readings: DataFrame) -> DataFrame:
    """Per room and UTC hour: readings, mean and peak CO2, mean °C, humidity and light."""
    return readings.groupBy("room_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_clean("co2")).alias("co2_avg"),
        F.max(_clean("co2")).alias("co2_max"),
        F.avg(_clean("temperature_in_celsius")).alias("temp_c_avg"),
        F.avg(_clean("humidity")).alias("humidity_avg"),
        F.avg(_clean("light_level")).alias("light_avg"),
    )


def co2_daily_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per room and UTC day: exact count and approximate median and 95th percentile of CO2.

    ``percentile_approx`` returns values of the data, keeps a bounded sketch per group and
    merges partial sketches, so a room with any number of readings costs fixed memory.
    """
    r = readings.where(F.col("co2").isNotNull() & ~F.isnan("co2"))
    q = F.percentile_approx("co2", [0.5, 0.95], accuracy)
    g = r.groupBy("room_id", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("room_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# DuckDB statement of ``hourly_climate`` over the last-write readings; the tests compare
# the job with it.


def _avg_sql(c: str) -> str:
    return f"avg(CASE WHEN NOT isnan({c}) THEN {c} END)"


HOURLY_CLIMATE_SQL = f"""
WITH r AS ({DEDUPE_LAST_WRITE_SQL})
SELECT room_id, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
       {_avg_sql("co2")} AS co2_avg, max(CASE WHEN NOT isnan(co2) THEN co2 END) AS co2_max,
       {_avg_sql("temperature_in_celsius")} AS temp_c_avg, {_avg_sql("humidity")} AS humidity_avg,
       {_avg_sql("light_level")} AS light_avg
FROM r GROUP BY room_id, date_trunc('hour', "timestamp")
"""
