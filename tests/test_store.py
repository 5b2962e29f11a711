import datetime as dt

from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators import store
from roomwise.session import scratch_dir
from roomwise.sources import store as minute_store

M = dt.datetime(2024, 1, 1, 10, 0)


def _store(spark, minutes):
    """minutes: list of (site, minute offset, [rooms])."""
    rows = []
    for site, off, rooms in minutes:
        for r in rooms:
            ts = M + dt.timedelta(minutes=off)
            rows.append((site, ts, r, 500.0, 25.0, 0.004, 10.0 if r.endswith("a") else 0.0, 68.0, 20.0, r.endswith("a")))
    schema = ("site_id string, timestamp timestamp, room_id string, co2 double, humidity double, humidity_ratio double, "
              "light_level double, temperature_in_fahrenheit double, temperature_in_celsius double, is_occupied boolean")
    return spark.createDataFrame(rows, schema)


def _registry(spark, sites):
    return spark.createDataFrame([(f"{s}-r", s) for s in sites], "room_id string, site_id string")


def test_latest_state_statuses(spark):
    st = _store(spark, [("a", 0, ["1a", "2", "3", "4"]), ("a", 1, ["1a", "2", "3"]),
                        ("b", 0, ["1", "2", "3", "4"]), ("c", 5, ["1", "2", "3", "4", "5"])])
    out = {r.site_id: r for r in store.latest_state(st, _registry(spark, ["a", "b", "c", "d"])).collect()}
    assert out["a"].status == "not_ready" and out["a"].rooms is None
    assert out["b"].status == "ready" and len(out["b"].rooms) == 4
    assert out["c"].status == "not_ready"
    assert out["d"].status == "no_data" and out["d"].timestamp is None
    lc = {r.site_id: r for r in store.latest_complete_state(st).collect()}
    assert lc["a"].timestamp == M and "c" not in lc
    board = store.room_status_board(store.latest_complete_state(st)).where("site_id = 'a'").collect()
    assert {(r.room_id, r.occupancy, r.lit) for r in board} == {
        ("1a", "occupied", True), ("2", "vacant", False), ("3", "vacant", False), ("4", "vacant", False)}


def test_pages_cover_each_minute_once(spark):
    st = _store(spark, [("a", i, ["1", "2"]) for i in range(61)])
    seen = []
    for page, size in [(1, 30), (2, 30), (3, 1), (4, 0)]:
        rows = store.history_page(st, page=page).collect()
        assert len(rows) == size
        seen += [r.timestamp for r in rows]
        assert all(r.room_count == 2 for r in rows)
    assert len(seen) == len(set(seen)) == 61
    first = sorted(store.history_page(st, page=1).collect(), key=lambda r: r.position)
    assert first[0].timestamp == M + dt.timedelta(minutes=60)
    s = store.history_page_summary(st, _registry(spark, ["a", "z"]), page=2).collect()
    s = {r.site_id: r for r in s}
    assert (s["a"].total_records, s["a"].showing, s["a"].has_more) == (61, 30, True)
    assert (s["z"].total_records, s["z"].newest, s["z"].has_more) == (0, None, False)
    flat = store.flatten_snapshots(store.history_page(st, page=1))
    assert flat.count() == 60


def test_append_unseen_keeps_first_copy(spark):
    seen = store.snapshot_completeness(_store(spark, [("a", 0, ["1"])]))
    incoming = store.snapshot_completeness(_store(spark, [("a", 0, ["1", "2"]), ("a", 1, ["1"])]))
    out = sorted(store.append_unseen_minutes(seen, incoming).collect(), key=lambda r: r.timestamp)
    assert [(r.room_count, r.from_seen) for r in out] == [(1, True), (1, False)]


def test_store_replay_and_compaction(spark):
    root = scratch_dir(spark, "store-test")
    b0 = _store(spark, [("a", 0, ["1", "2"])])
    b1 = _store(spark, [("a", 0, ["2"]), ("a", 1, ["1"])]).withColumn("co2", F.lit(900.0))
    minute_store.write_batch(spark, root, b0, 0)
    minute_store.write_batch(spark, root, b1, 1)
    before = sorted(map(tuple, minute_store.read_store(spark, root).collect()))
    minute_store.write_batch(spark, root, b1, 1)  # replay
    assert sorted(map(tuple, minute_store.read_store(spark, root).collect())) == before
    co2 = {(r.timestamp, r.room_id): r.co2 for r in minute_store.read_store(spark, root).collect()}
    assert co2[(M, "1")] == 500.0 and co2[(M, "2")] == 900.0
    minute_store.compact(spark, root)
    assert sorted(map(tuple, minute_store.read_store(spark, root).collect())) == before
    minute_store.write_batch(spark, root, b0.where("room_id = '2'").withColumn("co2", F.lit(1.0)), 2)
    assert {(r.timestamp, r.room_id): r.co2 for r in minute_store.read_store(spark, root).collect()}[(M, "2")] == 1.0
    assert S.STORE_COLUMNS == minute_store.read_store(spark, root).columns


def test_replays_and_batches_beside_a_compaction_lose_nothing(spark):
    root = scratch_dir(spark, "store-replay")
    old, new = _store(spark, [("a", i, ["1", "2"]) for i in range(5)]), _store(spark, [("a", 7, ["1"])])
    minute_store.write_batch(spark, root, old, 0)
    minute_store.write_batch(spark, root, new, 1)
    before = sorted(map(tuple, minute_store.read_store(spark, root).collect()))
    for upto in (None, 1):
        minute_store.compact(spark, root, upto)
        minute_store.write_batch(spark, root, new, 1)  # the last batch runs again
        assert sorted(map(tuple, minute_store.read_store(spark, root).collect())) == before
    minute_store.write_batch(spark, root, _store(spark, [("a", 8, ["1"])]), 2)
    minute_store.write_batch(spark, root, _store(spark, []), 3)
    assert minute_store.read_store(spark, root).count() == len(before) + 1
    assert minute_store.read_store(spark, root, "2024-01-02").count() == 0


def test_daily_and_hourly_summaries(spark):
    st = _store(spark, [("a", 0, ["1a", "2", "3", "4"]), ("a", 1, ["1a", "2"])])
    d = store.site_daily_summary(st).first()
    assert (d.minutes, d.complete_minutes, d.rooms, d.room_minutes, d.occupied_room_minutes) == (2, 1, 4, 6, 2)
    h = {r.room_id: r for r in store.occupancy_share_by_hour(st).collect()}
    assert h["1a"].share == 1.0 and h["2"].share == 0.0 and h["2"].minutes == 2


def test_occupancy_sessions_end_at_gaps_and_vacant_minutes(spark):
    st = _store(spark, [("a", m, ["1a", "2"]) for m in (0, 1, 2, 4, 60, 61)]).union(_store(spark, [("a", 1, ["1a"])]))
    out = store.occupancy_sessions(st.withColumn("is_occupied", F.col("is_occupied") & (F.minute("timestamp") != 4))).collect()
    assert sorted((r.start_minute, r.end_minute, r.minutes, r.readings) for r in out) == [
        (M, M + dt.timedelta(minutes=2), 3, 4), (M + dt.timedelta(minutes=60), M + dt.timedelta(minutes=61), 2, 2)]


def test_writer_removes_only_what_it_wrote_and_replaced(spark):
    from roomwise.sources import batch_log

    root = scratch_dir(spark, "store-clean")
    minute_store.write_batch(spark, root, _store(spark, [("a", 0, ["1", "2"])]), 0)  # an earlier job's batch
    writer = minute_store.writer(spark, root)
    for n in (1, 2, 3):
        writer.write_batch(minute_store.stored(_store(spark, [("a", n, ["1"]), ("a", 0, ["1"])])), n)
    before = sorted(map(tuple, minute_store.read_store(spark, root).collect()))
    assert writer.compact() == 2
    writer.remove_replaced(grace_seconds=60)
    assert batch_log.numbers(spark, f"{root}/batches", "batch_id") == [0, 1, 2, 3]
    unused = batch_log.generations(spark, root).where("not in_use").collect()
    assert {(r.kind, r.upto, r.n_rows) for r in unused} == {("batch", 0, 2), ("batch", 1, 2), ("batch", 2, 2)}
    writer.remove_replaced(grace_seconds=0)
    assert batch_log.numbers(spark, f"{root}/batches", "batch_id") == [0, 3]
    writer.write_batch(minute_store.stored(_store(spark, [("a", 9, ["1"])])), 4)
    assert writer.compact(upto=4) == 4 and len(writer.removable(0)) == 3
    writer.remove_replaced(grace_seconds=0)
    writer.remove_replaced(grace_seconds=0)
    assert batch_log.numbers(spark, f"{root}/compacted", "upto") == [4]
    assert len(minute_store.read_store(spark, root).collect()) == len(before) + 1


def test_dashboard_shows_one_state_while_a_stream_writes(spark):
    from roomwise.operators import usage
    from roomwise.sources.versioned import current_version, read_version, write_version

    root, out = scratch_dir(spark, "store-dash"), scratch_dir(spark, "dash")
    minute_store.write_batch(spark, root, _store(spark, [("a", m, "1234") for m in range(40)]), 0)
    views = usage.dashboard(minute_store.versions(spark, root), _registry(spark, ["a", "b"]))
    minute_store.write_batch(spark, root, _store(spark, [("a", 41, "123")]), 1)
    first = write_version(spark, out, views)
    summary = {r.site_id: r for r in read_version(spark, out, "summary").collect()}
    assert (summary["a"].status, summary["a"].newest, summary["a"].total_records, summary["b"].status) == ("ready", M + dt.timedelta(minutes=39), 40, "no_data")
    assert {r.timestamp for r in read_version(spark, out, "latest_state").collect()} == {M + dt.timedelta(minutes=39)}
    page = read_version(spark, out, "history")
    assert page.count() == 120 and page.agg(F.min("timestamp")).first()[0] == M + dt.timedelta(minutes=10)
    second = write_version(spark, out, usage.dashboard(minute_store.versions(spark, root), _registry(spark, ["a", "b"])))
    assert second > first and current_version(spark, out) == second
    assert read_version(spark, out, "summary").where("site_id = 'a'").first().status == "not_ready"
    assert read_version(spark, out, "latest_state").count() == 0 and read_version(spark, out, "summary", first).where("status = 'ready'").count() == 1


def test_dashboard_counts_the_stored_minutes_once(spark):
    """The tables share what is saved: none of them goes back to the store's rows. Repeated and empty sites included."""
    from roomwise.operators import usage
    from roomwise.plans import upkeep

    root = scratch_dir(spark, "store-dash-once")
    for batch in (0, 1):
        minute_store.write_batch(spark, root, _store(spark, [("a", m, "1234") for m in range(40)]), batch)
    versions, reg = minute_store.versions(spark, root), _registry(spark, ["a", "a", "b"])
    views = usage.dashboard(versions, reg, saved=lambda df, purpose: upkeep.saved(spark, df, purpose))
    assert all(root not in file for view in views.values() for file in view.inputFiles())
    plain = usage.dashboard(versions, reg)
    for name, view in views.items():
        assert view.count() > 0 and sorted(view.collect()) == sorted(plain[name].select(view.columns).collect())


def test_usage_days_follow_the_clock_change(spark):
    """Clocks in Berlin went forward at 01:00 UTC on 2024-03-31, a day of 23 hours that began at 23:00 UTC."""
    from roomwise.operators import usage

    start = int((dt.datetime(2024, 3, 30, 22, 58) - M).total_seconds() // 60)
    st = _store(spark, [("a", start + m, ["1a"]) for m in range(5)] + [("a", start + 2 + 23 * 60 + m, ["1a"]) for m in (-1, 0)])
    sites = spark.createDataFrame([("a", "Europe/Berlin"), ("b", "europe/berlin")], "site_id string, time_zone string")
    out = {r.day.isoformat(): (r.minutes, r.sessions, r.longest_session) for r in usage.room_usage(st, sites).collect()}
    assert out == {"2024-03-30": (2, 1, 2), "2024-03-31": (4, 2, 3), "2024-04-01": (1, 1, 1)}
    utc = usage.room_usage(st.withColumn("site_id", F.lit("b")), sites).collect()
    assert {r.day.isoformat() for r in utc} == {"2024-03-30", "2024-03-31"}
