import datetime as dt
import json
import os

MINUTE = int(dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp() // 60)


def test_poll_ids_differ_between_rooms(spark):
    from roomwise.sources.light_devices import LightDeviceReader

    rooms = [f"site-{i}-kitchen" for i in range(10_000)]
    reader = LightDeviceReader(rooms, lambda room: (503, ""), 1, 0, 500, lambda: MINUTE * 60.0, MINUTE)
    parts = reader.partitions({"minute": MINUTE - 1}, {"minute": MINUTE})
    assert len({row[0] for p in parts for row in reader.read(p)}) == len(rooms)
