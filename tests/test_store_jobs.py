"""Jobs on readings of all sources and on the written store, against plain-Python versions of their results."""

import datetime as dt
import os
import re
from bisect import bisect_right
from collections import defaultdict
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pytest

from roomwise import schemas as S
from roomwise.operators import readings
from roomwise.plans import jobs, streams, upkeep
from roomwise.session import scratch_dir
from roomwise.sources import store as minute_store
from roomwise.sources.batch_log import exists
from roomwise.sources.tables import read_table, room_registry

USED = [m for m in S.ALL_MEASURES if m != "temperature_in_celsius"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def chosen(spark, folder):
    """(feed, room, timestamp) -> the measures of the reading delivered last, over all sources; and the sites of rooms."""
    sites = {r.room_id: r.site_id for r in room_registry(spark, folder).collect()}
    found = defaultdict(list)

    def add(feed, r, delivered, values):
        if r.timestamp is not None and r.room_id and r.room_id in sites and all(v is not None and v == v for v in values):
            found[feed, r.room_id, r.timestamp].append((delivered, values))

    broker = {(r.topic, r.partition, r.offset): r.timestamp for r in read_table(spark, folder, "sensor_messages").drop("value").collect()}
    for feed in S.FEEDS:
        for r in getattr(jobs, f"decode_{feed}_feed")(spark, folder).collect():
            add(feed, r, (broker[feed, r.partition, r.offset], 1, r.partition, r.offset), tuple(r[m] for m in S.FEED_MEASURES[feed]))
    polled = {r.poll_id: r.polled_at for r in read_table(spark, folder, "light_polls").collect()}
    for r in jobs.fresh_light_readings(spark, folder).collect():
        add("light", r, (polled[r.poll_id], 0, r.poll_id, 0), (r.light_level,))
    dropped = {r.path: r.modification_time for r in read_table(spark, folder, "thermo_files").drop("content").collect()}
    for r in jobs.ingest_thermo_drop(spark, folder).collect():
        add("temperature", r, (dropped[r.path], 0, r.path.encode(), r.line_number), (r.temperature_in_fahrenheit, r.temperature_in_celsius))
    return {key: max(rows, key=lambda x: x[0])[1] for key, rows in found.items()}, sites


def _complete(chosen):
    return {k[1:] for k in chosen if all((feed, *k[1:]) in chosen for feed in S.FEEDS)}


def _entry(sites, room, ts, values):
    return (sites[room], ts, room, *(v for feed in S.FEEDS for v in values[feed]))


def test_rebuilt_store(spark, folder, chosen):
    last, sites = chosen
    want = {_entry(sites, room, ts, {f: last[f, room, ts] for f in S.FEEDS}) for room, ts in _complete(last)}
    got = jobs.rebuild_minute_store(spark, folder).drop("is_occupied").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    keys = {(r.site_id, r.timestamp, r.room_id) for r in jobs.upsert_minute_store(spark, folder).collect()}
    assert keys <= {w[:3] for w in want}


def test_filled_entries(spark, folder, chosen):
    last, sites = chosen
    times = defaultdict(list)
    for feed, room, ts in sorted(last):
        times[feed, room].append(ts)
    want = set()
    for room, ts in {k[1:] for k in last} - _complete(last):
        values, filled = {}, []
        for feed in S.FEEDS:
            at = ts
            if (feed, room, ts) not in last:
                filled.append(feed)
                before = [t for t in times[feed, room] if t < ts][-1:]
                if not before or ts - before[0] > dt.timedelta(minutes=15):
                    break
                at = before[0]
            values[feed] = last[feed, room, at]
        if len(values) == 4:
            want.add((*_entry(sites, room, ts, values), tuple(filled)))
    got = [(*r[:-1], tuple(r.filled)) for r in jobs.fill_missing_readings(spark, folder).drop("is_occupied").collect()]
    assert len(got) == len(want) and set(got) == want


def test_filling_moves_each_measure_once(spark, folder):
    """What a window derives from its columns is worked out before its shuffle and sent along, so it derives only times."""
    reg = room_registry(spark, folder)
    plan = readings.filled_entries(jobs._message_readings(spark, folder), reg)._jdf.queryExecution().optimizedPlan()
    derived = re.findall(r" AS _w\d+", plan.toString())
    measures = re.findall(r"struct\(timestamp, [^)]*\) END AS _w\d+", plan.toString())
    assert len(derived) == len(S.FEEDS) and not measures


def test_filled_values_reach_exactly_fifteen_minutes_and_past_the_hour(spark):
    """Made-up readings: humidity is missing 15 minutes, and in the other room a second more, after its last value."""
    at = dt.datetime(2024, 1, 1, 9, 50)
    rows = []
    for room, gap in (("near", dt.timedelta(minutes=15)), ("far", dt.timedelta(minutes=15, seconds=1))):
        rows += [("humidity", at, room, None, 30.0, 0.004, None, None, None), ("humidity", at, None, None, 31.0, 0.004, None, None, None)]
        rows += [("co2", at + gap, room, 500.0, None, None, None, None, None), ("light", at + gap, room, None, None, None, 7.0, None, None),
                 ("temperature", at + gap, room, None, None, None, None, 68.0, 20.0)]
    found = spark.createDataFrame([(*r, (at,)) for r in rows + rows], "topic string, timestamp timestamp, room_id string, "
                                  + ", ".join(f"{m} double" for m in S.ALL_MEASURES) + ", delivered struct<at: timestamp>")
    reg = spark.createDataFrame([("near", "a"), ("far", "a")], "room_id string, site_id string")
    assert [(r.room_id, r.humidity, r.co2, r.filled) for r in readings.filled_entries(found, reg).collect()] == [("near", 30.0, 500.0, ["humidity"])]


def test_repairs_make_the_late_store_whole_and_come_once(spark, folder):
    reg = room_registry(spark, folder)
    found = jobs._message_readings(spark, folder)
    occupied = lambda rows: rows.selectExpr("*", "co2 > 600 as is_occupied")
    root = scratch_dir(spark, "t-repair")
    minute_store.write_batch(spark, root, occupied(readings.complete_entries(found.where(readings.punctual()), reg)), 0)
    repairs = readings.late_repairs(found, reg)
    assert upkeep.repair_store(spark, repairs, occupied, root, 1) == repairs.count() > 0
    assert set(minute_store.read_store(spark, root).collect()) == set(occupied(readings.complete_entries(found, reg)).select(*S.STORE_COLUMNS).collect())
    assert upkeep.repair_store(spark, repairs, occupied, root, 2) == 0 and not exists(spark, f"{root}/batches/batch_id=2")


def test_first_seen_minutes_equal_two_stores(spark, folder):
    from pyspark.sql import functions as F

    from roomwise.operators import store

    m, reg = jobs._messages(spark, folder), room_registry(spark, folder)
    low, high = m.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    seen, all_ = (store.snapshot_completeness(store.store_rows(x, reg)) for x in (m.where(F.unix_micros("timestamp") < low + (high - low) // 2), m))
    want = store.append_unseen_minutes(seen, all_)
    assert sorted(want.collect()) == sorted(jobs.append_unseen_minutes(spark, folder).collect())


def test_dashboard_agrees_with_the_views(spark, folder):
    got = {r.site_id: r for r in jobs.refresh_dashboard(spark, folder).collect()}
    state = {r.site_id: r for r in jobs.latest_state(spark, folder).collect()}
    complete = {r.site_id: r.timestamp for r in jobs.latest_complete_state(spark, folder).collect()}
    assert {s: (r.status, r.newest, r.newest_complete) for s, r in got.items()} == {s: (r.status, r.timestamp, complete.get(s)) for s, r in state.items()}
    assert {s: r.total_records for s, r in got.items()} == {r.site_id: r.total_records for r in jobs.snapshot_count(spark, folder).collect()}
    assert all(r.has_more == (r.total_records > 30) for r in got.values())


def test_input_drift_is_near_the_exact_distance(spark, folder):
    from roomwise.operators import model

    training = model.valid_training_rows(read_table(spark, folder, "occupancy_training")).toPandas()
    live = model.scorable_split(jobs.dedupe_last_write(spark, folder)).where("reason is null").toPandas()
    for r in jobs.model_input_drift(spark, folder).collect():
        a = training[dict(zip(S.FUSED_FEATURES, S.TRAINING_FEATURES, strict=True))[r.feature]].to_numpy(float)
        b = live[r.feature].to_numpy(float)
        a, b = np.sort(a[np.isfinite(a)]), np.sort(b[np.isfinite(b)])
        x = np.union1d(a, b)
        exact = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        assert abs(r.drift - exact) <= 0.01 and (r.training_rows, r.live_rows) == (len(a), len(b))
        assert r.outside_share == pytest.approx(((b < a[0]) | (b > a[-1])).mean()) and r.live_mean == pytest.approx(b.mean())


def test_room_usage_by_definition(spark, folder):
    zones = {r.site_id: ZoneInfo(r.time_zone) for r in read_table(spark, folder, "sites").collect() if r.time_zone in available_timezones()}
    days = defaultdict(dict)
    for r in jobs.upsert_minute_store(spark, folder).collect():
        minute = r.timestamp.replace(second=0, microsecond=0)
        day = minute.replace(tzinfo=dt.timezone.utc).astimezone(zones.get(r.site_id, dt.timezone.utc)).date()
        held = days[r.site_id, r.room_id, day]
        held[minute] = held.get(minute, False) or r.is_occupied
    want = set()
    for key, minutes in days.items():
        used = sorted(m for m, occupied in minutes.items() if occupied)
        runs = []
        for m in used:
            if runs and m - runs[-1][-1] == dt.timedelta(minutes=1):
                runs[-1].append(m)
            else:
                runs.append([m])
        want.add((*key, len(minutes), len(used), used[0] if used else None, used[-1] if used else None, len(runs), max(map(len, runs), default=0)))
    assert set(map(tuple, jobs.room_usage_report(spark, folder).collect())) == want


def test_accounts_updated_one_by_one(spark, folder):
    before = {r.id: r for r in read_table(spark, folder, "accounts").collect()}
    got = jobs.update_account_table(spark, folder).collect()
    imported = [r for r in jobs.import_accounts(spark, folder).collect() if r.id not in before]
    verified = {r.id: r.verified_at for r in jobs.apply_verifications(spark, folder).collect() if r.verified_now}
    want = [(*r[1:3], r.is_verified or i in verified, *r[4:9], max(r.updated_at, verified.get(i, r.updated_at)), r.auth_provider) for i, r in before.items()]
    want += [tuple(r[1:]) for r in imported]
    names, emails = {w[0] for w in want}, {w[1] for w in want}
    for r in sorted(read_table(spark, folder, "social_logins").collect(), key=lambda r: (r.seen_at, r.identity_id)):
        if r.email in emails:
            continue
        name = base = r.name.replace(" ", "").lower()
        while name in names:
            name += str(r.identity_id)
        names.add(name)
        emails.add(r.email)
        want.append((name, r.email, True, True, False, False, False, r.seen_at, r.seen_at, r.provider))
    assert len({r.id for r in got}) == len(got) and before.keys() <= {r.id for r in got}
    assert sorted(tuple(r[1:]) for r in got) == sorted(want)


def test_recovered_light_readings(spark, folder):
    import json

    known = {(r.room_id, r.timestamp) for job in (jobs.fresh_light_readings, jobs.decode_light_feed) for r in job(spark, folder).collect()}
    want = {}
    for p in sorted(read_table(spark, folder, "light_polls").collect(), key=lambda p: (p.polled_at, p.poll_id), reverse=True):
        try:
            items = json.loads(p.body)["measurements"] if p.status_code == 200 else []
        except (ValueError, TypeError, KeyError):
            continue
        for item in items if isinstance(items, list) else []:
            level, text = (item.get("light_level"), item.get("timestamp")) if isinstance(item, dict) else (None, None)
            if isinstance(level, (int, float)) and not isinstance(level, bool) and level == level and isinstance(text, str):
                at = dt.datetime.fromisoformat(text.rstrip("Z"))
                if at <= p.polled_at and (p.room_id, at) not in known:
                    want[p.room_id, at] = (float(level), p.poll_id)
    assert {(r.room_id, r.timestamp): (r.light_level, r.poll_id) for r in jobs.recover_light_minutes(spark, folder).collect()} == want


def test_relayed_messages_decode_to_what_they_carry(spark, folder):
    from pyspark.sql import functions as F

    from roomwise.operators.decode import decode_messages

    sent = streams.relay_landing_to_topics(spark, folder)
    assert sent.where("topic = 'light'").count() == jobs.fresh_light_readings(spark, folder).count()
    lines = {(r.path, r.line_number) for r in jobs.ingest_thermo_drop(spark, folder).collect()}
    rows = sent.where("topic = 'temperature'").collect()
    assert {(r.source, r.line) for r in rows} == lines and len(rows) == len(lines)
    records = sent.select("topic", F.lit(0).alias("partition"), F.xxhash64("source", "line").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
                          F.encode("value", "utf-8").alias("value"))
    fields = ["topic", "timestamp", "room_id", "light_level", "temperature_in_fahrenheit"]
    same = lambda df: sorted((tuple("NaN" if v != v else v for v in r) for r in df.select(*fields).collect()), key=repr)
    assert same(decode_messages(records).where("not corrupt")) == same(sent)
