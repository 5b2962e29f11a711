"""Approximate statistics against exact values computed by DuckDB, within the stated error."""

import math
import os

import duckdb
import pytest

from roomwise.operators import fusion
from roomwise.operators.decode import DECODED_MESSAGES_SQL
from roomwise.plans import jobs


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ["sensor_messages", "login_attempts"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return c


def _rank_ok(value, values, q):
    """The reported quantile is a data value whose rank is within 0.01*n + 1 of ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_lateness_quantiles(spark, sf001, con):
    rows = con.execute(DECODED_MESSAGES_SQL + """
        SELECT topic, (epoch_us(broker_ts) - epoch_us("timestamp")) / 1000000.0 FROM decoded
        WHERE "timestamp" IS NOT NULL""").fetchall()
    by = {}
    for t, s in rows:
        by.setdefault(t, []).append(s)
    out = {r.topic: r for r in jobs.message_lateness_quantiles(spark, sf001).collect()}
    assert set(out) == set(by)
    for t, vals in by.items():
        vals.sort()
        r = out[t]
        assert r.n == len(vals) and abs(r.max_s - vals[-1]) < 1e-6
        for q, v in [(0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)]:
            assert _rank_ok(round(v, 6), [round(x, 6) for x in vals], q)


def test_co2_daily_quantiles(spark, sf001, con):
    rows = con.execute(f"WITH r AS ({fusion.DEDUPE_LAST_WRITE_SQL}) "
                       "SELECT room_id, CAST(\"timestamp\" AS DATE), co2 FROM r WHERE co2 IS NOT NULL AND NOT isnan(co2)"
                       ).fetchall()
    by = {}
    for room, day, v in rows:
        by.setdefault((room, day), []).append(v)
    out = {(r.room_id, r.day): r for r in jobs.co2_daily_quantiles(spark, sf001).collect()}
    assert set(out) == set(by)
    for k, vals in by.items():
        vals.sort()
        assert out[k].n == len(vals)
        assert _rank_ok(out[k].p50, vals, 0.5) and _rank_ok(out[k].p95, vals, 0.95)


def test_active_rooms(spark, sf001, con):
    exact = con.execute(DECODED_MESSAGES_SQL + """
        SELECT topic, date_trunc('hour', "timestamp"), count(*), count(DISTINCT room_id) FROM decoded
        WHERE "timestamp" IS NOT NULL AND room_id IS NOT NULL AND room_id <> '' GROUP BY 1, 2""").fetchall()
    out = {(r.topic, r.hour): r for r in jobs.active_rooms_approx(spark, sf001).collect()}
    assert len(out) == len(exact)
    for topic, hour, n, rooms in exact:
        r = out[(topic, hour)]
        assert r.messages == n and abs(r.rooms - rooms) <= 0.05 * rooms + 1


def test_distinct_login_emails(spark, sf001, con):
    exact = con.execute("""
        SELECT CAST(attempted_at AS DATE), count(*),
               count(DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')))
        FROM login_attempts WHERE email IS NOT NULL GROUP BY 1""").fetchall()
    out = {r.day: r for r in jobs.distinct_login_emails_approx(spark, sf001).collect()}
    assert len(out) == len(exact)
    for day, n, emails in exact:
        assert out[day].attempts == n and abs(out[day].emails - emails) <= 0.05 * emails + 1
