"""Small builders shared by the tests."""

import datetime as dt
import json

from roomwise import schemas as S

T0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def record(topic, body, offset, partition=0, broker=None):
    """One landed broker record; bodies given as dicts are serialised, strings kept as they are."""
    value = body if isinstance(body, (str, bytes)) else json.dumps(body)
    if isinstance(value, str):
        value = value.encode("utf-8")
    return (topic, partition, offset, broker or T0 + dt.timedelta(seconds=offset), None, value)


def messages(spark, rows):
    return spark.createDataFrame(rows, S.LANDED_RECORD)


# Readings built here are made up for the tests.
def reading(room, ts="2024-01-01T10:00:00", co2=720.5, humidity=27.25, ratio=0.0045, light=430.0, fahrenheit=68.0, idx=0):
    """The four feed bodies of one room-minute."""
    return {
        "co2": {"timestamp": ts, "room_id": room, "co2": co2},
        "humidity": {"timestamp": ts, "room_id": room, "humidity": humidity, "humidity_ratio": ratio},
        "light": {"room_id": room, "measurements": {"timestamp": ts, "light_level": light}},
        "temperature": {"column1": f"{idx},{ts},{room},{fahrenheit}"},
    }


def naive(ts):
    """Spark returns UTC session timestamps as naive datetimes."""
    return ts.replace(tzinfo=None) if ts is not None else None
