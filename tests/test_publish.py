import datetime as dt
import json
import os

from roomwise.operators.decode import decode_messages
from roomwise.session import scratch_dir
from roomwise.sources.light_devices import LightDeviceSource
from roomwise.sources.topics import landing_sink, read_landed_stream
from roomwise.streaming import publish
from roomwise.streaming.pipeline import poll_devices

POLLS = "poll_id long, room_id string, polled_at timestamp, status_code int, body string"
START = dt.datetime(2024, 1, 1, 10)


def _answer(room, minutes):
    """A made-up device answer with the readings of these minutes; the level is the minute."""
    items = [{"timestamp": (START + dt.timedelta(minutes=m)).isoformat(), "light_level": float(m)} for m in minutes]
    return json.dumps({"room_id": room, "measurements": items})


def _minutes(rows):
    return sorted((r.room_id, int((r.timestamp - START).total_seconds() // 60)) for r in rows)


def test_relay_resumes_and_sends_each_reading_once(spark):
    """Polls stop for ten minutes; the next answer makes up for them. A failing sink loses nothing."""
    work = scratch_dir(spark, "t-relay")
    polls = lambda *rows: spark.createDataFrame([(i, "k", START + dt.timedelta(minutes=m, seconds=5), 200, _answer("k", range(m - 14, m + 1))) for i, m in rows], POLLS)
    polls((0, 0), (1, 1)).coalesce(1).write.parquet(f"{work}/polls/a")
    topic = landing_sink(f"{work}/topic")

    def run(send):
        stream = spark.readStream.schema(POLLS).option("recursiveFileLookup", "true").parquet(f"{work}/polls")
        publish.relay_polls(stream, f"{work}/sent", send, f"{work}/ck", available_now=True).awaitTermination()

    run(topic)
    polls((2, 12), (3, 13)).coalesce(1).write.parquet(f"{work}/polls/b")

    def broken(messages, batch_id):
        raise OSError("the broker is down")

    try:
        run(broken)
        raise AssertionError("the failure was swallowed")
    except Exception as e:
        assert "the broker is down" in str(e)
    run(topic)
    run(topic)
    sent = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/topic")
    read = decode_messages(sent, ["light"]).collect()
    # The first batch starts with what is fresh; the answers after the stop reach back to two minutes before the hour.
    assert _minutes(read) == [("k", m) for m in range(-2, 14)]
    assert all(r.light_level == (r.timestamp - START).total_seconds() / 60 for r in read)
    assert sent.select("topic", "partition", "offset").distinct().count() == len(read)
    live = read_landed_stream(spark, f"{work}/topic").writeStream.format("parquet").option("path", f"{work}/live").option("checkpointLocation", f"{work}/ck-live")
    live.trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{work}/live").count() == len(read)


def test_poller_makes_up_for_a_stop_with_one_poll_a_room(spark):
    now = scratch_dir(spark, "t-clock")
    with_minute = lambda m: open(now, "w").write(str(m)) and None
    os.makedirs(os.path.dirname(now), exist_ok=True)

    class Devices(LightDeviceSource):
        """Made-up devices that hold their last 15 readings; the clock is read from a file."""

        @classmethod
        def name(cls):
            return "devices_with_history"

        def fetcher(self):
            import json

            last = START + dt.timedelta(minutes=int(open(now).read()))
            items = [{"timestamp": (last - dt.timedelta(minutes=m)).isoformat(), "light_level": 1.0} for m in range(14, -1, -1)]
            return lambda room: (200, json.dumps({"room_id": room, "measurements": items}))

        def clock(self):
            return lambda: START.replace(tzinfo=dt.timezone.utc).timestamp() + 60 * int(open(now).read()) + 2

    spark.dataSource.register(Devices)
    work = scratch_dir(spark, "t-poll-stop")
    for minute in (0, 1, 11):
        with_minute(minute)
        stream = (spark.readStream.format("devices_with_history").option("rooms", "a,b")
                  .option("start_minute", str(int(START.replace(tzinfo=dt.timezone.utc).timestamp() // 60))).load())
        poll_devices(stream, f"{work}/polls", f"{work}/topic", f"{work}/ck", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{work}/polls").count() == 6
    sent = _minutes(spark.read.parquet(f"{work}/topic").collect())
    assert len(sent) == len(set(sent)) and {(r, m) for r in "ab" for m in range(12)} <= set(sent)


def test_fused_readings_are_published_with_their_result(spark):
    work = scratch_dir(spark, "t-fused")
    schema = ("timestamp timestamp, room_id string, co2 double, humidity double, humidity_ratio double, light_level double, "
              "temperature_in_fahrenheit double, temperature_in_celsius double, is_occupied boolean")
    spark.createDataFrame([(START, 'a "b"', 1.0, 2.0, float("nan"), 4.0, None, 20.0, True)], schema).write.parquet(f"{work}/fused")
    stream = spark.readStream.schema(schema).parquet(f"{work}/fused")
    publish.publish_fused(stream, "predictions", f"{work}/sent", landing_sink(f"{work}/topic"), f"{work}/ck", available_now=True).awaitTermination()
    row = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/topic").first()
    body = json.loads(row.value)
    assert row.topic == "predictions" and body["room_id"] == 'a "b"' and body["is_occupied"] is True and "temperature_in_fahrenheit" not in body


def test_broker_sink_names_the_servers(monkeypatch):
    """No broker can run here, so only the options are checked."""
    from unittest.mock import MagicMock

    from roomwise.sources import topics

    monkeypatch.setattr(topics.F, "col", MagicMock())
    messages = MagicMock()
    topics.broker_sink("broker-1:9092", **{"kafka.acks": "all"})(messages, 0)
    writer = messages.select.return_value.write.format
    writer.assert_called_once_with("kafka")
    writer.return_value.option.assert_called_once_with("kafka.bootstrap.servers", "broker-1:9092")
    writer.return_value.option.return_value.options.assert_called_once_with(**{"kafka.acks": "all"})
