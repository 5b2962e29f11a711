"""The per-minute store and its views.

The store holds one row per (site_id, timestamp, room_id): the room's fused, scored reading
for that minute, each feed's last usable delivery winning. Views answer dashboard questions
(latest state, history pages, completeness) as distributed jobs over whole sites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.decode import DECODED_MESSAGES_SQL, decode_messages
from roomwise.operators.fusion import last_delivery_per_feed

N_ROOMS = 4
PAGE = 2
PER_PAGE = 30
MEASURE_COLUMNS = S.FUSED_COLUMNS[2:]

# Adds ``is_occupied`` to store rows that lack it (scoring). Views that show only a few
# minutes per site select those rows first and score only them.
Enrich = Callable[[DataFrame], DataFrame] | None


def _enriched(rows: DataFrame, enrich: Enrich) -> DataFrame:
    return enrich(rows) if enrich is not None else rows


def _sites(registry: DataFrame) -> DataFrame:
    return registry.select("room_id", "site_id")


def resolve_readings(decoded: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows to store, before scoring: site_id, the fused columns and ``version``.

    Per key and feed the last usable delivery wins (rows the scorer would reject never
    reach the store); keys need all four feeds and a registered room.
    """
    resolved = last_delivery_per_feed(decoded, usable_only=True)
    complete = resolved.where(F.col("has_co2") & F.col("has_humidity") & F.col("has_light") & F.col("has_temperature"))
    return complete.join(_sites(registry), "room_id", "inner").select("site_id", *S.FUSED_COLUMNS, "version")


def store_rows(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Unscored store rows resolved from landed messages."""
    return resolve_readings(decode_messages(messages), registry)


def _room_entry() -> Column:
    return F.struct(*[F.col(c) for c in S.ROOM_ENTRY_FIELDS])


def minute_snapshots(store: DataFrame) -> DataFrame:
    """One record per site and minute: room_count and a map room_id -> entry (sorted by room).

    A group is one site's rooms at one minute, so its size is bounded by the site's rooms.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("room_id").alias("key"), _room_entry().alias("value"))))
    g = store.groupBy("site_id", "timestamp").agg(entries.alias("entries"))
    return g.select("site_id", "timestamp", F.size("entries").cast("int").alias("room_count"),
                    F.map_from_entries("entries").alias("rooms"))


def snapshot_completeness(store: DataFrame, n_rooms: int = N_ROOMS) -> DataFrame:
    """Each stored site-minute with its room count and whether exactly ``n_rooms`` reported."""
    g = store.groupBy("site_id", "timestamp").agg(F.count(F.lit(1)).cast("int").alias("room_count"))
    return g.withColumn("complete", F.col("room_count") == n_rooms)


def snapshot_count(store: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored minutes per registered site (0 when none)."""
    minutes = store.select("site_id", "timestamp").distinct().groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    sites = registry.select("site_id").distinct()
    return sites.join(minutes, "site_id", "left").select(
        "site_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_records"))


def latest_state(store: DataFrame, registry: DataFrame, n_rooms: int = N_ROOMS, enrich: Enrich = None) -> DataFrame:
    """Per registered site: its newest minute if complete ('ready'), else 'not_ready' or 'no_data'."""
    newest = store.groupBy("site_id").agg(F.max("timestamp").alias("timestamp"))
    rows = store.join(newest, ["site_id", "timestamp"], "left_semi")
    snap = minute_snapshots(_enriched(rows, enrich))
    sites = registry.select("site_id").distinct()
    j = sites.join(snap, "site_id", "left")
    status = (F.when(F.col("timestamp").isNull(), "no_data")
              .when(F.col("room_count") == n_rooms, "ready").otherwise("not_ready"))
    return j.select("site_id", status.alias("status"), "timestamp",
                    F.when(status == "ready", F.col("rooms")).alias("rooms"))


def latest_complete_state(store: DataFrame, n_rooms: int = N_ROOMS, enrich: Enrich = None) -> DataFrame:
    """Per site: the newest minute with exactly ``n_rooms`` rooms, with its snapshot."""
    complete = snapshot_completeness(store, n_rooms).where("complete")
    newest = complete.groupBy("site_id").agg(F.max("timestamp").alias("timestamp"))
    rows = store.join(newest, ["site_id", "timestamp"], "left_semi")
    return minute_snapshots(_enriched(rows, enrich)).select("site_id", "timestamp", "room_count", "rooms")


def history_page(store: DataFrame, page: int = PAGE, per_page: int = PER_PAGE, enrich: Enrich = None) -> DataFrame:
    """One page of each site's minutes, newest first (positions per_page*(page-1)+1 .. per_page*page).

    Positions come from ``row_number`` with an upper bound, which Spark turns into a
    per-partition group limit before the shuffle: a site with any number of minutes
    ships at most ``per_page * page`` rows per map task. Snapshots are built only for the
    page's minutes.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    lo, hi = per_page * (page - 1), per_page * page
    minutes = store.select("site_id", "timestamp").distinct()
    w = Window.partitionBy("site_id").orderBy(F.col("timestamp").desc())
    ranked = minutes.withColumn("position", F.row_number().over(w)).where(F.col("position") <= hi)
    on_page = ranked.where(F.col("position") > lo)
    rows = _enriched(store.join(on_page, ["site_id", "timestamp"], "inner"), enrich)
    snap = rows.groupBy("site_id", "timestamp", "position").agg(
        F.array_sort(F.collect_list(F.struct(F.col("room_id").alias("key"), _room_entry().alias("value")))).alias("e"))
    return snap.select("site_id", F.col("position").cast("int").alias("position"), "timestamp",
                       F.size("e").cast("int").alias("room_count"), F.map_from_entries("e").alias("rooms"))


def history_page_summary(store: DataFrame, registry: DataFrame, page: int = PAGE,
                         per_page: int = PER_PAGE) -> DataFrame:
    """Per registered site: total minutes, page, page size shown, newest minute, more pages left."""
    if page < 1:
        raise ValueError("page must be at least 1")
    minutes = store.select("site_id", "timestamp").distinct().groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("newest"))
    sites = registry.select("site_id").distinct()
    j = sites.join(minutes, "site_id", "left")
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select("site_id", total.alias("total_records"), F.lit(page).cast("int").alias("page"),
                    F.lit(per_page).cast("int").alias("showing"), "newest",
                    (F.lit(page * per_page) < total).alias("has_more"))


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One display row per site, minute and room from snapshot maps."""
    e = snapshots.select("site_id", "timestamp", F.explode("rooms").alias("room_id", "v"))
    return e.select("site_id", "timestamp", "room_id",
                    *[F.col("v")[c].alias(c) for c in
                      ["temperature_in_fahrenheit", "co2", "humidity", "humidity_ratio", "light_level", "is_occupied"]])


def room_status_board(latest_complete: DataFrame) -> DataFrame:
    """Each room of each site's newest complete minute: occupied or vacant, lit or dark, °F."""
    e = latest_complete.select("site_id", "timestamp", F.explode("rooms").alias("room_id", "v"))
    return e.select(
        "site_id", "room_id", "timestamp",
        F.when(F.col("v.is_occupied"), "occupied").otherwise("vacant").alias("occupancy"),
        (F.col("v.light_level") > 0).alias("lit"),
        F.col("v.temperature_in_fahrenheit").alias("temperature_in_fahrenheit"),
    )


def append_unseen_minutes(seen: DataFrame, incoming: DataFrame) -> DataFrame:
    """Seen minute records plus incoming ones whose (site_id, timestamp) is not seen yet."""
    keys = ["site_id", "timestamp"]
    old = seen.select(*keys, "room_count", F.lit(True).alias("from_seen"))
    new = incoming.join(seen.select(*keys), keys, "left_anti").select(*keys, "room_count", F.lit(False).alias("from_seen"))
    return old.unionByName(new)


def occupancy_share_by_hour(store: DataFrame) -> DataFrame:
    """Per site, room and UTC hour: stored minutes, occupied minutes and their share."""
    g = store.groupBy("site_id", "room_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"), F.count_if(F.col("is_occupied")).alias("occupied"))
    return g.withColumn("share", F.col("occupied") / F.col("minutes"))


def site_daily_summary(store: DataFrame, n_rooms: int = N_ROOMS) -> DataFrame:
    """Per site and UTC day: minutes, complete minutes, rooms, room-minutes, occupied room-minutes."""
    day = F.to_date("timestamp").alias("day")
    per_minute = store.groupBy("site_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_occupied")).alias("occ"))
    minutes = per_minute.groupBy("site_id", day).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count_if(F.col("n") == n_rooms).alias("complete_minutes"),
        F.sum("n").alias("room_minutes"),
        F.sum("occ").alias("occupied_room_minutes"),
    )
    rooms = store.select("site_id", day, "room_id").distinct().groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("rooms"))
    return minutes.join(rooms, ["site_id", "day"]).select(
        "site_id", "day", "minutes", "complete_minutes", "rooms",
        F.col("room_minutes").cast("long").alias("room_minutes"),
        F.col("occupied_room_minutes").cast("long").alias("occupied_room_minutes"))


# DuckDB statements over ``sensor_messages`` and ``room_registry`` stating what the store
# holds (before scoring) and what the occupancy-free views return; the tests compare the
# jobs with them.

STORE_ROWS_SQL = DECODED_MESSAGES_SQL + """,
usable AS (
  SELECT * FROM decoded
  WHERE "timestamp" IS NOT NULL AND room_id IS NOT NULL AND CASE topic
    WHEN 'co2' THEN co2 IS NOT NULL AND NOT isnan(co2)
    WHEN 'humidity' THEN humidity IS NOT NULL AND NOT isnan(humidity)
                         AND humidity_ratio IS NOT NULL AND NOT isnan(humidity_ratio)
    WHEN 'light' THEN light_level IS NOT NULL AND NOT isnan(light_level)
    ELSE temperature_in_fahrenheit IS NOT NULL AND NOT isnan(temperature_in_fahrenheit) END),
last AS (
  SELECT topic, "timestamp", room_id,
         arg_max({'co2': co2, 'humidity': humidity, 'humidity_ratio': humidity_ratio, 'light_level': light_level,
                  'temperature_in_fahrenheit': temperature_in_fahrenheit,
                  'temperature_in_celsius': temperature_in_celsius},
                 (broker_ts, "partition", "offset")) AS v
  FROM usable GROUP BY topic, "timestamp", room_id),
store_rows AS (
  SELECT g.site_id, c."timestamp", c.room_id, c.v.co2 AS co2, h.v.humidity AS humidity,
         h.v.humidity_ratio AS humidity_ratio, l.v.light_level AS light_level,
         t.v.temperature_in_fahrenheit AS temperature_in_fahrenheit,
         t.v.temperature_in_celsius AS temperature_in_celsius
  FROM last c
  JOIN last h ON h."timestamp" = c."timestamp" AND h.room_id = c.room_id AND h.topic = 'humidity'
  JOIN last l ON l."timestamp" = c."timestamp" AND l.room_id = c.room_id AND l.topic = 'light'
  JOIN last t ON t."timestamp" = c."timestamp" AND t.room_id = c.room_id AND t.topic = 'temperature'
  JOIN room_registry g ON g.room_id = c.room_id
  WHERE c.topic = 'co2')
"""

SNAPSHOT_COUNT_SQL = STORE_ROWS_SQL + """
SELECT s.site_id, count(DISTINCT r."timestamp") AS total_records
FROM (SELECT DISTINCT site_id FROM room_registry) s LEFT JOIN store_rows r ON r.site_id = s.site_id
GROUP BY s.site_id
"""

SNAPSHOT_COMPLETENESS_SQL = STORE_ROWS_SQL + """
SELECT site_id, "timestamp", CAST(count(*) AS INTEGER) AS room_count, count(*) = 4 AS complete
FROM store_rows GROUP BY site_id, "timestamp"
"""

HISTORY_PAGE_SUMMARY_SQL = STORE_ROWS_SQL + """
SELECT s.site_id, count(DISTINCT r."timestamp") AS total_records, 2 AS page, 30 AS showing,
       max(r."timestamp") AS newest, 2 * 30 < count(DISTINCT r."timestamp") AS has_more
FROM (SELECT DISTINCT site_id FROM room_registry) s LEFT JOIN store_rows r ON r.site_id = s.site_id
GROUP BY s.site_id
"""

UPSERT_MINUTE_STORE_MEASURES_SQL = STORE_ROWS_SQL + """
SELECT * FROM store_rows
"""

# The model-free parts of the dashboard views (everything except is_occupied).
MINUTE_ROOM_COUNTS_SQL = STORE_ROWS_SQL + """,
m AS (SELECT site_id, "timestamp", count(*) AS room_count FROM store_rows GROUP BY site_id, "timestamp")
"""

LATEST_STATE_STATUS_SQL = MINUTE_ROOM_COUNTS_SQL + """,
newest AS (SELECT site_id, max("timestamp") AS ts FROM m GROUP BY site_id)
SELECT s.site_id,
       CASE WHEN n.ts IS NULL THEN 'no_data' WHEN m.room_count = 4 THEN 'ready' ELSE 'not_ready' END AS status,
       n.ts AS "timestamp"
FROM (SELECT DISTINCT site_id FROM room_registry) s
LEFT JOIN newest n ON n.site_id = s.site_id
LEFT JOIN m ON m.site_id = n.site_id AND m."timestamp" = n.ts
"""

LATEST_COMPLETE_MINUTES_SQL = MINUTE_ROOM_COUNTS_SQL + """
SELECT site_id, max("timestamp") AS "timestamp", 4 AS room_count FROM m WHERE room_count = 4 GROUP BY site_id
"""

HISTORY_PAGE_POSITIONS_SQL = MINUTE_ROOM_COUNTS_SQL + """
SELECT site_id, position, "timestamp", room_count FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY "timestamp" DESC) AS position FROM m)
WHERE position > 30 AND position <= 60
"""

SITE_DAILY_COUNTS_SQL = MINUTE_ROOM_COUNTS_SQL + """,
days AS (
  SELECT site_id, CAST("timestamp" AS DATE) AS day, count(*) AS minutes,
         count(*) FILTER (WHERE room_count = 4) AS complete_minutes, sum(room_count) AS room_minutes
  FROM m GROUP BY site_id, CAST("timestamp" AS DATE)),
rooms AS (
  SELECT site_id, CAST("timestamp" AS DATE) AS day, count(DISTINCT room_id) AS rooms
  FROM store_rows GROUP BY site_id, CAST("timestamp" AS DATE))
SELECT d.site_id, d.day, d.minutes, d.complete_minutes, r.rooms, d.room_minutes
FROM days d JOIN rooms r ON r.site_id = d.site_id AND r.day = d.day
"""

HOURLY_STORED_MINUTES_SQL = STORE_ROWS_SQL + """
SELECT site_id, room_id, date_trunc('hour', "timestamp") AS hour, count(*) AS minutes
FROM store_rows GROUP BY site_id, room_id, date_trunc('hour', "timestamp")
"""


def occupancy_sessions(store: DataFrame) -> DataFrame:
    """Runs of consecutive occupied minutes of each room, with their length and occupied readings.

    A minute is occupied if any reading in it is. Numbering a room's occupied minutes in order and
    taking the number off the minute gives one value for each run without a gap.
    """
    occupied = (store.where("is_occupied").groupBy("site_id", "room_id", F.date_trunc("minute", "timestamp").alias("minute"))
                .agg(F.count("*").alias("readings")))
    place = F.row_number().over(Window.partitionBy("site_id", "room_id").orderBy("minute"))
    runs = occupied.withColumn("run", (F.unix_seconds("minute") / 60).cast("long") - place)
    return runs.groupBy("site_id", "room_id", "run").agg(
        F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"), F.count("*").alias("minutes"),
        F.sum("readings").alias("readings")).drop("run")
