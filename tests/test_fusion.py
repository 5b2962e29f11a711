import collections
import itertools

from roomwise import schemas as S
from roomwise.operators import fusion
from roomwise.operators.decode import decode_messages
from tests.helpers import messages, reading, record


def _rows(spark):
    rows, off = [], 0
    # kitchen: complete once; two copies on co2 and humidity (2 x 2 = 4 combinations)
    for feed, body in reading("kitchen").items():
        rows.append(record(feed, body, off)); off += 1
    for feed in ["co2", "humidity"]:
        rows.append(record(feed, reading("kitchen", co2=800.0, humidity=30.0)[feed], off)); off += 1
    # bedroom: no temperature -> partial
    for feed, body in reading("bedroom").items():
        if feed != "temperature":
            rows.append(record(feed, body, off)); off += 1
    # bathroom: spelled differently per feed, same instant
    spell = {"co2": "2024-01-01T10:00:00", "humidity": "2024-01-01 10:00:00",
             "light": "2024-01-01T10:00:00Z", "temperature": "2024-01-01T10:00:00.000"}
    for feed in S.FEEDS:
        rows.append(record(feed, reading("bathroom", ts=spell[feed])[feed], off)); off += 1
    # null room on every feed never matches
    for feed in S.FEEDS:
        body = reading("x")[feed]
        if feed == "temperature":
            body = {"column1": "0,2024-01-01T10:00:00"}
        elif "room_id" in body:
            body = {k: v for k, v in body.items() if k != "room_id"}
        rows.append(record(feed, body, off)); off += 1
    return messages(spark, rows)


def test_fuse_multiplies_and_matches_instants(spark):
    out = fusion.fuse_room_minutes(_rows(spark)).collect()
    by_room = collections.Counter(r.room_id for r in out)
    assert by_room == {"kitchen": 4, "bathroom": 1}
    assert sorted({(r.co2, r.humidity) for r in out if r.room_id == "kitchen"}) == [
        (720.5, 27.25), (720.5, 30.0), (800.0, 27.25), (800.0, 30.0)]
    k = [r for r in out if r.room_id == "bathroom"][0]
    assert k.temperature_in_celsius == 20.0


def test_fuse_equals_brute_force(spark, sf0001):
    from roomwise.sources.tables import sensor_messages

    m = sensor_messages(spark, sf0001)
    dec = decode_messages(m).where("timestamp is not null and room_id is not null").collect()
    by = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in dec:
        by[(r.timestamp, r.room_id)][r.topic].append(r)
    expected = collections.Counter()
    for key, feeds in by.items():
        if all(f in feeds for f in S.FEEDS):
            for combo in itertools.product(*[feeds[f] for f in S.FEEDS]):
                expected[(key[0], key[1], combo[0].co2 is None)] += 1
    got = collections.Counter((r.timestamp, r.room_id, r.co2 is None) for r in fusion.fuse_room_minutes(m).collect())
    assert got == expected


def test_dedupe_last_write_and_partial(spark):
    m = _rows(spark)
    d = {r.room_id: r for r in fusion.dedupe_last_write(m).collect()}
    assert set(d) == {"kitchen", "bathroom"}
    assert d["kitchen"].co2 == 800.0 and d["kitchen"].humidity == 30.0
    p = fusion.partial_room_minutes(m).collect()
    assert [(r.room_id, r.has_co2, r.has_temperature) for r in p] == [("bedroom", True, False)]


def test_fused_plan_has_no_python_or_cartesian(spark, sf0001):
    from roomwise.sources.tables import sensor_messages

    plan = fusion.fuse_room_minutes(sensor_messages(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "ArrowEvalPython" not in plan
