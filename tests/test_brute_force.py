"""Jobs without a DuckDB statement, checked against plain-Python versions on the sf0.01 tables."""

import collections
import csv
import datetime as dt
import hashlib
import io
import json
import math
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from roomwise.operators.decode import DECODED_MESSAGES_SQL
from roomwise.plans import jobs

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\Z")
DECIMAL = re.compile(r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*\Z")


def _instant(text):
    if text is None or not ISO.match(text):
        return None
    return dt.datetime.fromisoformat(text.rstrip("Z").replace(" ", "T"))


def _number(text):
    return float(text.strip()) if text is not None and DECIMAL.match(text) else None


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(table, folder):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _thermo_lines(folder):
    out = []
    for f in _rows("thermo_files", folder):
        if not f["path"].endswith(".csv"):
            continue
        lines = f["content"].decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
        for i, line in enumerate(lines, start=1):
            if i == 1 or not line.strip():
                continue
            fields = next(csv.reader(io.StringIO(line)))
            fields += [None] * (4 - len(fields))
            idx = fields[0]
            fahrenheit = _number(fields[3])
            out.append((f["path"], i, int(idx) if idx is not None and re.match(r"^\s*[+-]?[0-9]+\s*\Z", idx) else None,
                        _instant(fields[1]), fields[2], fahrenheit,
                        None if fahrenheit is None else (fahrenheit - 32.0) * 5.0 / 9.0))
    return out


def test_ingest_thermo_drop(spark, folder):
    got = sorted((tuple(map(_key, r)) for r in jobs.ingest_thermo_drop(spark, folder).collect()), key=repr)
    want = sorted((tuple(map(_key, r)) for r in _thermo_lines(folder)), key=repr)
    assert got == want


def test_thermo_drop_audit(spark, folder):
    files = _rows("thermo_files", folder)
    firsts = {}
    for f in sorted(files, key=lambda f: (f["modification_time"], f["path"])):
        if f["path"].endswith(".csv"):
            firsts.setdefault(hashlib.sha256(f["content"]).hexdigest(), f["path"])
    want = {}
    for f in files:
        text = f["content"].decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
        lines = sum(1 for x in text[1:] if x.strip())
        if not f["path"].endswith(".csv"):
            want[f["path"]] = ("ignored", 0)
        elif len(f["content"]) == 0:
            want[f["path"]] = ("empty", 0)
        elif firsts[hashlib.sha256(f["content"]).hexdigest()] != f["path"]:
            want[f["path"]] = ("copy", lines)
        else:
            want[f["path"]] = ("csv", lines)
    got = {r.path: (r.kind, r.data_lines) for r in jobs.thermo_drop_audit(spark, folder).collect()}
    assert got == want


@pytest.fixture(scope="module")
def decoded(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{folder}/sensor_messages.parquet')")
    cols = ["topic", "partition", "offset", "broker_ts", "timestamp", "room_id", "co2", "humidity",
            "humidity_ratio", "light_level"]
    rows = con.execute(DECODED_MESSAGES_SQL + " SELECT " + ", ".join(f'"{c}"' for c in cols) + " FROM decoded").fetchall()
    return [dict(zip(cols, r)) for r in rows]


def test_recent_light_window(spark, folder, decoded):
    latest = {}
    for r in decoded:
        if r["topic"] != "light" or r["timestamp"] is None or r["room_id"] is None:
            continue
        k = (r["room_id"], r["timestamp"])
        order = (r["broker_ts"], r["partition"], r["offset"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, r["light_level"])
    by_room = collections.defaultdict(list)
    for (room, ts), (_, level) in latest.items():
        by_room[room].append((ts, _key(level)))
    want = {room: sorted(v)[-15:] for room, v in by_room.items()}
    got = {r.room_id: [(m.timestamp, _key(m.light_level)) for m in r.measurements]
           for r in jobs.recent_light_window(spark, folder).collect()}
    assert got == want


def test_backfill_recent_window(spark, folder, decoded):
    feeds = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in decoded:
        if r["topic"] in ("co2", "humidity") and r["timestamp"] is not None and r["room_id"] is not None:
            feeds[r["topic"]][(r["timestamp"], r["room_id"])].append(r)
    light = {(r.timestamp, r.room_id): r.light_level for r in jobs.fresh_light_readings(spark, folder).collect()}
    temps = collections.defaultdict(list)
    for _, _, _, ts, room, f, c in _thermo_lines(folder):
        if ts is not None and room is not None:
            temps[(ts, room)].append((f, c))
    want = collections.Counter()
    for key, co2s in feeds["co2"].items():
        if key in light:
            for a in co2s:
                for h in feeds["humidity"].get(key, []):
                    for f, c in temps.get(key, []):
                        want[tuple(map(_key, (key[0], key[1], a["co2"], h["humidity"], h["humidity_ratio"],
                                              light[key], f, c)))] += 1
    got = collections.Counter(tuple(map(_key, r)) for r in jobs.backfill_recent_window(spark, folder).collect())
    assert got == want


def test_assign_usernames_on_tables(spark, folder):
    identities = _rows("social_logins", folder)
    accounts = _rows("accounts", folder)
    new_ids = {r.identity_id for r in jobs.reconcile_social_logins(spark, folder).collect() if r.outcome == "new"}
    used = {a["username"] for a in accounts}
    want = {}
    for i in sorted((i for i in identities if i["identity_id"] in new_ids),
                    key=lambda i: (i["seen_at"], i["identity_id"])):
        cand = i["name"].replace(" ", "").lower()
        while cand in used:
            cand += str(i["identity_id"])
        used.add(cand)
        want[i["identity_id"]] = cand
    got = {r.identity_id: r.username for r in jobs.assign_usernames(spark, folder).collect()}
    assert got == want


def test_poll_light_devices_bodies(spark, sf001):
    from roomwise.plans import streams

    out = streams.poll_light_devices(spark, sf001).collect()
    fresh = {(r.room_id, r.timestamp): r for r in jobs.fresh_light_readings(spark, sf001).collect()}
    assert len(out) == len(fresh)
    for r in out:
        body = json.loads(r.value)
        assert body["room_id"] == r.room_id
        assert dt.datetime.fromisoformat(body["measurements"]["timestamp"]) == r.timestamp
        assert body["measurements"].get("light_level") == fresh[(r.room_id, r.timestamp)].light_level


def test_score_fused_readings_consistent(spark, sf001):
    scored = jobs.score_fused_readings(spark, sf001)
    accepted = jobs.scorable_split(spark, sf001).where("reason is null")
    assert scored.count() == accepted.count()
    by_vector = collections.defaultdict(set)
    for r in scored.collect():
        by_vector[(r.temperature_in_celsius, r.humidity, r.light_level, r.co2, r.humidity_ratio)].add(r.is_occupied)
    assert all(len(v) == 1 for v in by_vector.values())


def test_compaction_keeps_the_resolved_store(spark, sf001):
    compacted = jobs.compact_minute_store(spark, sf001).drop("is_occupied")
    store = jobs.upsert_minute_store(spark, sf001).drop("is_occupied")
    assert sorted(map(lambda r: tuple(map(_key, r)), compacted.collect()), key=repr) == \
        sorted(map(lambda r: tuple(map(_key, r)), store.collect()), key=repr)


def test_poll_latency_by_room(spark, folder):
    polls = _rows("light_polls", folder)
    minutes = collections.defaultdict(list)
    for p in polls:
        at = p["polled_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        minutes[(p["room_id"], at.replace(second=0, microsecond=0))].append((at, p))
    stats = collections.defaultdict(list)
    for (room, minute), items in minutes.items():
        fresh = []
        for at, p in items:
            try:
                body = json.loads(p["body"]) if p["status_code"] == 200 and p["body"] else None
                last = body["measurements"][-1] if isinstance(body, dict) and body.get("measurements") else None
                ts = _instant(last.get("timestamp")) if isinstance(last, dict) else None
            except (ValueError, TypeError, AttributeError):
                ts = None
            if ts is not None and ts == minute:
                fresh.append(at)
        if fresh:
            stats[room].append((len(items), (min(fresh) - minute).total_seconds()))
    got = {r.room_id: r for r in jobs.poll_latency_by_room(spark, folder).collect()}
    assert set(got) == set(stats)
    for room, v in stats.items():
        r = got[room]
        assert r.fresh_minutes == len(v)
        assert abs(r.polls_per_minute - sum(n for n, _ in v) / len(v)) < 1e-9
        assert abs(r.max_delay_s - max(d for _, d in v)) < 1e-6
        assert abs(r.mean_delay_s - sum(d for _, d in v) / len(v)) < 1e-6
