import math
import re

import pytest

from roomwise.operators.decode import decode_feed, decode_messages, keyed_readings
from roomwise.operators.quality import quarantine_bad_messages
from roomwise.sources.tables import sensor_messages
from tests.helpers import messages, record

BASE = {"timestamp": "2024-01-01T10:00:00", "room_id": "kitchen"}


def _decode(spark, feed, bodies):
    rows = [record(feed, b, i) for i, b in enumerate(bodies)]
    out = decode_feed(messages(spark, rows), feed).orderBy("offset").collect()
    assert len(out) == len(bodies)
    return out


def test_co2_types_and_corruption(spark):
    # made-up message bodies, including deliberately broken and mistyped ones
    out = _decode(spark, "co2", [
        {**BASE, "co2": 712.4},
        {**BASE, "co2": 475},
        '{"timestamp": "2024-01-01T10:00:00", "room_id": "kitchen", "co2": NaN}',
        {**BASE, "co2": "931.9"},
        {**BASE, "co2": None},
        {**BASE},
        {**BASE, "co2": True},
        '{"timestamp": "2024-01-01T10:00:00", "room',
        "",
        {**BASE, "co2": 1.0, "diag": "x" * 3000},
        {"timestamp": "2024-01-01 10:00:00", "room_id": "", "co2": 1.0},
        {"timestamp": "2024-01-01T10:00:00Z", "room_id": "KITCHEN", "co2": 1.0},
        {"timestamp": "2024-01-01", "room_id": "kitchen", "co2": 1.0},
        {**BASE, "co2": "NaN"},
    ])
    assert out[0].co2 == 712.4 and not out[0].corrupt
    assert out[1].co2 == 475.0 and not out[1].corrupt
    assert math.isnan(out[2].co2) and not out[2].corrupt
    assert out[3].co2 is None and out[3].corrupt and out[3].room_id == "kitchen"
    assert out[4].co2 is None and not out[4].corrupt
    assert out[5].co2 is None and not out[5].corrupt
    assert out[6].co2 is None and out[6].corrupt
    assert out[7].timestamp is None and out[7].room_id is None and out[7].corrupt
    assert out[8].corrupt and out[8].room_id is None
    assert out[9].co2 == 1.0 and not out[9].corrupt
    assert out[10].room_id == "" and out[10].timestamp == out[0].timestamp
    assert out[11].room_id == "KITCHEN" and out[11].timestamp == out[0].timestamp
    assert out[12].timestamp is None
    assert out[13].co2 is None and out[13].corrupt


def test_temperature_lines(spark):
    # made-up CSV lines, including malformed ones
    out = _decode(spark, "temperature", [
        {"column1": "0,2024-01-01T10:00:00,kitchen,32"},
        {"column1": "1,2024-01-01T10:00:00,kitchen,68.0"},
        {"column1": "2,2024-01-01T10:00:00,kitchen, 212 "},
        {"column1": ",timestamp,room_id,temperature"},
        {"column1": "0,2024-01-01T10:00:00,kitchen"},
        {"column1": "0,2024-01-01T10:00:00,kitchen,err"},
        {"column1": "0,2024-01-01T10:00:00,kitchen,NaN"},
        {"column1": None},
    ])
    assert [r.temperature_in_celsius for r in out[:3]] == [0.0, 20.0, 100.0]
    assert out[3].room_id == "room_id" and out[3].temperature_in_fahrenheit is None and out[3].timestamp is None
    assert out[4].temperature_in_fahrenheit is None and out[4].room_id == "kitchen"
    assert out[5].temperature_in_fahrenheit is None
    assert math.isnan(out[6].temperature_in_fahrenheit) and math.isnan(out[6].temperature_in_celsius)
    assert out[7].room_id is None and out[7].timestamp is None


def test_light_measurement_shapes(spark):
    out = _decode(spark, "light", [
        {"room_id": "r", "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": 430.0}},
        {"room_id": "r", "measurements": [{"timestamp": "2024-01-01T10:00:00", "light_level": 1.0}]},
        {"room_id": "r", "measurements": None},
        {"room_id": "r"},
        {"room_id": "r", "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": "5"}},
    ])
    assert out[0].light_level == 430.0 and out[0].timestamp is not None and not out[0].corrupt
    assert out[1].light_level is None and out[1].timestamp is None and out[1].corrupt
    assert out[2].light_level is None and not out[2].corrupt
    assert out[3].timestamp is None and not out[3].corrupt
    assert out[4].light_level is None and out[4].corrupt


def test_quarantine_reasons(spark):
    # made-up messages, one per failing rule
    reg = spark.createDataFrame([("kitchen", "home")], "room_id string, site_id string")
    rows = [
        record("co2", "{broken", 0),
        record("co2", {**BASE, "co2": "1"}, 1),
        record("co2", {"timestamp": "bad", "room_id": "kitchen", "co2": 1.0}, 2),
        record("co2", {**BASE, "co2": None}, 3),
        record("co2", {"timestamp": "2024-01-01T10:00:00", "room_id": "garage", "co2": 1.0}, 4),
        record("co2", {**BASE, "co2": 1.0}, 5),
        record("humidity", {**BASE, "humidity": 1.0, "humidity_ratio": float("nan")}, 6),
    ]
    out = {r.offset: r for r in quarantine_bad_messages(messages(spark, rows), reg).collect()}
    assert {k: v.reason for k, v in out.items()} == {
        0: "unparsable", 1: "wrong_type", 2: "missing_key", 3: "missing_measure", 4: "unknown_room",
        6: "missing_measure"}
    assert out[0].raw == "{broken"


def test_invalid_utf8_is_replaced(spark):
    # made-up body with an invalid UTF-8 byte
    rows = [("co2", 0, 0, None, None, b'{"room_id": "k\xff"}')]
    d = decode_messages(messages(spark, rows)).collect()[0]
    assert "�" in d.raw


@pytest.mark.parametrize("feed", ["co2", "humidity", "light", "temperature"])
def test_decoded_columns(spark, sf0001, feed):
    from roomwise.sources.tables import sensor_messages

    df = decode_feed(sensor_messages(spark, sf0001), feed)
    assert df.columns[:4] == ["partition", "offset", "timestamp", "room_id"]
    assert df.columns[-1] == "corrupt"
    total = sensor_messages(spark, sf0001).where(f"topic = '{feed}'").count()
    assert df.count() == total


def test_truncated_nested_body_yields_no_fields(spark):
    # made-up truncated light message: the cut falls inside the nested measurement
    out = _decode(spark, "light", ['{"room_id": "site-1-kitchen", "measurements": {"timestamp": "2024-01-01T10:00:00", "li'])
    assert out[0].room_id is None and out[0].timestamp is None and out[0].corrupt


def test_strict_json_rules_match_duckdb(spark, tmp_path):
    """Made-up bodies with text after the object and non-text values where text is expected,
    decoded by Spark and by the DuckDB statement of the same rules."""
    import duckdb

    from roomwise.operators.decode import DECODED_MESSAGES_SQL

    bodies = [
        ("co2", '{"timestamp": "2024-01-01T10:00:00", "room_id": "k", "co2": 1.0} trailing'),
        ("co2", '{"timestamp": "2024-01-01T10:00:00", "room_id": 5, "co2": 1.0}'),
        ("co2", '{"timestamp": "2024-01-01T10:00:00", "room_id": "5", "co2": 1.0}'),
        ("co2", '{"timestamp": 1704103200, "room_id": "k", "co2": 1.0}'),
        ("co2", '{"timestamp": null, "room_id": null, "co2": 1.0}'),
        ("humidity", '{"timestamp": "2024-01-01T10:00:00", "room_id": true, "humidity": 1, "humidity_ratio": 0.1}'),
        ("light", '{"room_id": ["k"], "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": 1}}'),
        ("light", '{"room_id": "k", "measurements": {"timestamp": 7, "light_level": 1}}'),
        ("temperature", '{"column1": 5}'),
        ("temperature", '{"column1": {"a": "0,2024-01-01T10:00:00,k,68"}}'),
        ("temperature", '{"column1": "0,2024-01-01T10:00:00,k,68"}  '),
        ("co2", '{"timestamp": "2024-01-01T10:00:00", "room_id": "k", "co2": 1.0, "diag": "\\"room_id\\": 5"}'),
        ("temperature", '{"column1": [1, 2, 3, 4, 5]}'),
        ("temperature", '{"column1": "0,2024-01-01T10:00:00,k,68", "diag": [1]}'),
        ("temperature", '{"column1": "[0,2024-01-01T10:00:00,k,68"}'),
        ("co2", '{"timestamp": "2024-01-01T10:00:00", "room_id": "7", "co2": NaN, "meta": {"room_id": 5}}'),
        ("co2", '{"timestamp": "2024-01-01T10:00:00", "room_id": 7, "co2": NaN}'),
        ("humidity", '{"timestamp": "2024-01-01T10:00:00", "room_id": "k", "humidity": NaN, "humidity_ratio": 0.1, "meta": {"humidity": "x"}}'),
        ("light", '{"room_id": "k", "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": 1}, "meta": {"timestamp": 5}}'),
        ("light", '{"room_id": "k", "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": 1}} }'),
        ("light", '{"room_id": "k"}}'),
    ]
    rows = [record(t, b, i) for i, (t, b) in enumerate(bodies)]
    df = messages(spark, rows)
    got = {r.offset: r for r in decode_messages(df).collect()}
    path = str(tmp_path / "m.parquet")
    df.write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = {r[2]: r for r in con.execute(DECODED_MESSAGES_SQL + """
        SELECT topic, "partition", "offset", "timestamp", room_id, co2, humidity, light_level,
               temperature_in_fahrenheit, corrupt, unparsable FROM decoded""").fetchall()}
    same = lambda x: "NaN" if x != x else x
    assert set(got) == set(want)
    for off, w in want.items():
        g = got[off]
        values = (g.timestamp, g.room_id, g.co2, g.humidity, g.light_level, g.temperature_in_fahrenheit, g.corrupt, g.unparsable)
        assert [*map(same, values)] == [*map(same, w[3:])], (bodies[off], w)


def test_bodies_are_one_complete_object(spark):
    # made-up message bodies, deliberately broken
    good = '{"timestamp": "2024-01-01T10:00:00", "room_id": "7", "co2": 1.5}'
    nested = good[:-1] + ', "meta": {"room_id": 5, "deep": {"x": "}"}}}'
    out = _decode(spark, "co2", [good, nested, good + ' {"x": 1}', good + " junk}", good + "}", "[" + good + "]", good.replace('"', "'"), good + "\n"])
    assert [r.corrupt for r in out] == [False, False, True, True, True, True, True, False]
    assert [r.room_id for r in out] == ["7", "7", None, None, None, None, None, "7"]


def test_fields_are_typed_before_the_generator(spark, sf0001):
    """A generator interprets its expressions row by row, so it should only hand on fields that are ready."""
    plan = decode_messages(sensor_messages(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline(array(fields#" in plan


def test_generated_methods_can_be_compiled(spark, sf0001):
    """The JVM leaves methods of 8,000 bytes and more to its interpreter, which then runs for every message."""
    keyed = keyed_readings(decode_messages(sensor_messages(spark, sf0001)))
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(keyed._jdf.queryExecution().executedPlan())
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
