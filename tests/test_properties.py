"""Property tests: encoding then decoding gives the readings back."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.decode import decode_messages
from roomwise.operators.export import encode_fused_messages, export_device_feeds

measure = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
instant = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1))
# made-up room names, including characters JSON must escape
room = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=","), min_size=0, max_size=12)
reading = st.tuples(instant, room, measure, measure, measure, measure, measure)


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=20))
def test_encode_then_parse_is_identity(spark, rows):
    data = [(t, r, a, b, c, d, f, None if f is None else (f - 32.0) * 5.0 / 9.0) for t, r, a, b, c, d, f in rows]
    fused = spark.createDataFrame(data, S.FUSED)
    back = encode_fused_messages(fused).select(F.from_json("value", S.FUSED).alias("j")).select("j.*")
    assert sorted(map(_key, back.collect()), key=repr) == sorted(map(_key, fused.collect()), key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=20))
def test_device_feeds_decode_back(spark, rows):
    data = [(t, r, a, b, c, d, f, None if f is None else (f - 32.0) * 5.0 / 9.0) for t, r, a, b, c, d, f in rows]
    fused = spark.createDataFrame(data, S.FUSED)
    out = export_device_feeds(fused)
    landed = out.select(F.col("feed").alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                        F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"))
    dec = decode_messages(landed).where(~F.col("corrupt"))
    assert dec.count() == 4 * len(rows)
    got = sorted((_key(r) for r in dec.where("topic = 'co2'").select("timestamp", "room_id", "co2").collect()), key=repr)
    want = sorted((_key((t, r, a)) for t, r, a, *_ in rows), key=repr)
    assert got == want
