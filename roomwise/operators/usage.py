"""Use of rooms by local day, and what dashboards show, from the written minute store."""

from __future__ import annotations

from collections.abc import Callable
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.store import N_ROOMS, PER_PAGE
from roomwise.sources.store import KEY, resolve


def room_usage(store: DataFrame, sites: DataFrame) -> DataFrame:
    """Per room and local day of its site: stored and occupied minutes, first and last use, sessions and the longest.

    Sites without a time zone, or with one that the time-zone database lacks, count in UTC. Sessions are
    runs of consecutive occupied minutes and end at local midnight. Within a day, a minute's number less
    its place among the occupied ones is the same all through a run.
    """
    zones = sites.where(F.col("time_zone").isin(*available_timezones())).select("site_id", "time_zone")
    minutes = store.groupBy("site_id", "room_id", F.date_trunc("minute", "timestamp").alias("minute")).agg(F.max("is_occupied").alias("occupied"))
    local = F.from_utc_timestamp("minute", F.coalesce("time_zone", F.lit("UTC")))
    minutes = minutes.join(zones, "site_id", "left").select("site_id", "room_id", F.to_date(local).alias("day"), "minute", F.coalesce("occupied", F.lit(False)).alias("occupied"))
    day = ["site_id", "room_id", "day"]
    place = F.row_number().over(Window.partitionBy(*day, "occupied").orderBy("minute"))
    run = F.when(F.col("occupied"), (F.unix_seconds("minute") / 60).cast("long") - place).alias("run")
    runs = minutes.select(*day, "minute", run).groupBy(*day, "run").agg(F.count("*").alias("n"), F.min("minute").alias("first"), F.max("minute").alias("last"))
    used = F.col("run").isNotNull()
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return runs.groupBy(*day).agg(
        F.sum("n").alias("minutes"), total(F.sum(F.when(used, F.col("n")))).alias("occupied_minutes"), F.min(F.when(used, F.col("first"))).alias("first_occupied"),
        F.max(F.when(used, F.col("last"))).alias("last_occupied"), F.count("run").alias("sessions"), total(F.max(F.when(used, F.col("n")))).alias("longest_session"))


def dashboard(versions: DataFrame, registry: DataFrame, n_rooms: int = N_ROOMS, per_page: int = PER_PAGE,
              saved: Callable[[DataFrame, str], DataFrame] = lambda df, purpose: df) -> dict[str, DataFrame]:
    """What a dashboard shows first: ``summary`` of each site, its ``latest_state`` and its ``history`` page, room by room.

    ``versions`` are the store's rows with all their versions, as listed at one moment; everything is
    derived from them and so describes the same state. Sites and minutes are counted on the
    key columns alone. Measures are read, and versions resolved, only for the minutes on the page.
    ``saved`` keeps what several of the tables need, so that it is worked out once. The page read back
    has a known size, and while it is small the store's rows are picked without a shuffle.
    """
    minute = ["site_id", "timestamp", "date"]
    minutes = saved(versions.select(*KEY, "date").distinct().groupBy(*minute).agg(F.count("*").cast("int").alias("room_count")), "minutes")
    complete = F.col("room_count") == n_rooms
    counted = minutes.groupBy("site_id").agg(
        F.max("timestamp").alias("newest"), F.max(F.when(complete, F.col("timestamp"))).alias("newest_complete"),
        F.count("*").alias("total_records"), F.count_if(complete).alias("complete_records"))
    status = F.when(F.col("newest").isNull(), "no_data").when(F.col("newest") == F.col("newest_complete"), "ready").otherwise("not_ready")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    summary = registry.select("site_id").distinct().join(counted, "site_id", "left").select(
        "site_id", status.alias("status"), "newest", "newest_complete", number("total_records"), number("complete_records"),
        F.coalesce(F.col("total_records") > per_page, F.lit(False)).alias("has_more"))

    newest_first = Window.partitionBy("site_id").orderBy(F.desc("timestamp"))
    page = saved(minutes.withColumn("position", F.row_number().over(newest_first)).where(F.col("position") <= per_page), "page")
    rows = resolve(versions.join(page.select(*minute), minute, "left_semi")).select(*S.STORE_COLUMNS)
    history = saved(page.drop("date").join(rows, ["site_id", "timestamp"]), "history")
    latest = history.where((F.col("position") == 1) & complete).drop("position", "room_count")
    return {"summary": summary, "latest_state": latest, "history": history}
