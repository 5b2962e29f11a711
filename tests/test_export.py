import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.decode import decode_messages
from roomwise.operators.export import encode_fused_messages, export_device_feeds


def _fused(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [
        (t, "kitchen", 720.5, 27.25, 0.0045, 430.0, 68.0, 20.0),
        (t, "kitchen", 720.5, 27.25, 0.0045, 430.0, 68.0, 20.0),
        (t + dt.timedelta(microseconds=1500), 'we"ird,room', float("nan"), None, 1e-7, 0.0, 32.0, 0.0),
        (t, "bedroom", 1.0 / 3.0, 2.5, 0.1, None, None, None),
    ]
    return spark.createDataFrame(rows, S.FUSED)


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


def test_encode_round_trip(spark):
    fused = _fused(spark)
    enc = encode_fused_messages(fused)
    back = enc.select(F.from_json("value", S.FUSED).alias("j")).select("j.*")
    assert collections.Counter(map(_key, back.collect())) == collections.Counter(map(_key, fused.collect()))
    assert all('"NaN"' not in r.value for r in enc.collect())


def test_device_feeds_decode_back(spark):
    fused = _fused(spark).where("room_id <> 'we\"ird,room'")
    out = export_device_feeds(fused)
    assert out.count() == 4 * fused.count()
    landed = out.select(F.col("feed").alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                        F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"))
    dec = {(r.topic, r.room_id): r for r in decode_messages(landed).collect()}
    k = dec[("co2", "kitchen")]
    assert k.co2 == 720.5 and k.timestamp == dt.datetime(2024, 1, 1, 10, 0)
    assert dec[("temperature", "kitchen")].temperature_in_celsius == 20.0
    assert dec[("light", "bedroom")].light_level is None and not dec[("light", "bedroom")].corrupt
    assert dec[("temperature", "bedroom")].temperature_in_fahrenheit is None
    assert abs(dec[("co2", "bedroom")].co2 - 1.0 / 3.0) == 0.0


def test_write_device_feeds(spark, tmp_path):
    import glob

    from roomwise.operators.export import write_device_feeds

    fused = _fused(spark).where("room_id <> 'we\"ird,room'")
    write_device_feeds(export_device_feeds(fused), str(tmp_path))
    files = glob.glob(str(tmp_path / "temperature" / "minute=*" / "*.csv"))
    assert len(files) == 1
    with open(files[0]) as f:
        lines = f.read().splitlines()
    assert lines[0] == ",timestamp,room_id,temperature" and len(lines) == 4
    assert spark.read.text(str(tmp_path / "json")).count() == 3 * fused.count()
