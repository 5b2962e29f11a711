"""Silence alerts of sensor feeds: what is told while running, and the result against DuckDB."""

import datetime as dt
import os

import duckdb
import pytest
from helpers import T0, messages, naive, reading, record
from roomwise import schemas as S
from roomwise.operators.silences import SILENCES_SQL
from roomwise.plans import streams
from roomwise.session import scratch_dir
from roomwise.sources.tables import sensor_messages
from roomwise.sources.topics import read_landed_stream
from roomwise.streaming import silence_alerts


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _watch(spark, work, registry, **options):
    landed = read_landed_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    silence_alerts.watch(landed, registry, f"{work}/runs", f"{work}/alerts", f"{work}/checkpoint", **options).awaitTermination()


@pytest.mark.parametrize("compact_every", [1, 50])
def test_alert_opens_closes_and_is_withdrawn(spark, compact_every):
    registry = spark.createDataFrame([("a", "hq", None), ("b", "hq", at(20)), ("c", "hq", at(15))], "room_id string, site_id string, retired_at timestamp")
    work = scratch_dir(spark, "t-silences")

    def land(*heard):
        rows = [record("co2", reading(room)["co2"] if room else "{broken", int(m), broker=at(m)) for room, m in heard]
        messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        _watch(spark, work, registry, compact_every=compact_every)
        return sorted((r.room_id, r.last_seen_at, r.back_at) for r in silence_alerts.read_alerts(spark, f"{work}/alerts").collect())

    seen = lambda room, last, back=None: (room, naive(at(last)), naive(at(back)) if back is not None else None)
    assert land(("a", 0), ("b", 0), ("c", 0), ("unknown", 0), (None, 15)) == []
    # A broken message moves the topic's clock on; c had been retired when its alert was due.
    assert land((None, 16)) == [seen("a", 0), seen("b", 0)]
    assert land(("a", 40)) == [seen("a", 0, 40), seen("b", 0)]
    # Late messages split a silence, then fill it.
    assert land(("a", 20)) == [seen("a", 0, 20), seen("a", 20, 40), seen("b", 0)]
    assert land(("a", 10), ("a", 30)) == [seen("b", 0)]
    if compact_every > 1:
        told = silence_alerts.read_changes(spark, f"{work}/alerts").where("room_id = 'a'").orderBy("batch_id", "last_seen_at").collect()
        assert [r.status for r in told] == ["open", "closed", "closed", "closed", "withdrawn", "withdrawn"]


def _rows(found):
    utc = lambda v: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return sorted((tuple(utc(v) for v in r) for r in found), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_silences_match_duckdb_however_messages_arrive(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sensor_messages", "room_registry"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = _rows(con.execute(SILENCES_SQL).fetchall())
    assert want
    assert _rows(streams.stream_silent_sensors(spark, folder).collect()) == want
    work = scratch_dir(spark, "t-silences")
    # Dealt by offset, so every file holds messages of the whole span.
    sensor_messages(spark, folder).select(*S.LANDED_RECORD.fieldNames()).repartition(3, "offset").write.parquet(f"{work}/landing")
    _watch(spark, work, spark.read.parquet(f"{folder}/room_registry.parquet"), compact_every=2)
    assert _rows(silence_alerts.read_alerts(spark, f"{work}/alerts").collect()) == want
