"""Spark jobs against DuckDB statements of the same results, on the sf0.01 tables and the odd-rows tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from roomwise.operators import accounts, decode, model, quality, readings, store
from roomwise.plans import jobs

TABLES = ["accounts", "login_attempts", "reset_requests", "verify_clicks", "session_events", "social_logins",
          "sensor_messages", "occupancy_training", "room_registry", "signups", "light_polls"]


def test_store_measures_match_duckdb(spark, tables):
    """The stored measures (everything but the model's is_occupied) against DuckDB."""
    folder, con = tables
    got = jobs.upsert_minute_store(spark, folder).drop("is_occupied")
    got = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(store.UPSERT_MINUTE_STORE_MEASURES_SQL).fetchall()),
                  key=repr)
    assert got == want


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return folder, c


VIEW_CASES = {
    "latest_state": (["site_id", "status", "timestamp"], store.LATEST_STATE_STATUS_SQL),
    "latest_complete_state": (["site_id", "timestamp", "room_count"], store.LATEST_COMPLETE_MINUTES_SQL),
    "history_page": (["site_id", "position", "timestamp", "room_count"], store.HISTORY_PAGE_POSITIONS_SQL),
    "minute_snapshots": (["site_id", "timestamp", "room_count"],
                         store.MINUTE_ROOM_COUNTS_SQL + ' SELECT site_id, "timestamp", room_count FROM m'),
    "site_daily_summary": (["site_id", "day", "minutes", "complete_minutes", "rooms", "room_minutes"],
                           store.SITE_DAILY_COUNTS_SQL),
    "occupancy_share_by_hour": (["site_id", "room_id", "hour", "minutes"], store.HOURLY_STORED_MINUTES_SQL),
}


@pytest.mark.parametrize("name", sorted(VIEW_CASES))
def test_view_without_occupancy_matches_duckdb(spark, tables, name):
    folder, con = tables
    cols, sql = VIEW_CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).select(*cols).collect()),
                 key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
