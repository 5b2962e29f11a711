"""Streaming jobs over tables that are folders of several files."""

import pytest

from roomwise.plans import streams
from roomwise.session import scratch_dir
from roomwise.sources.tables import read_table

TABLES = ("light_polls", "occupancy_training", "room_registry", "sensor_messages", "thermo_files")


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    base = scratch_dir(spark, "t-folders")
    for name in TABLES:
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns or df.columns).collect()))


def test_relay_takes_in_folders(spark, sf0001, folders):
    got = _rows(streams.relay_landing_to_topics(spark, folders))
    assert got and got == _rows(streams.relay_landing_to_topics(spark, sf0001))


def test_ingest_takes_in_folders(spark, sf0001, folders):
    got = _rows(streams.stream_ingest_topics(spark, folders))
    assert len(got) == read_table(spark, sf0001, "sensor_messages").count()
    assert got == _rows(streams.stream_ingest_topics(spark, sf0001))


def test_complete_minutes_take_in_folders(spark, sf0001, folders):
    got = _rows(streams.stream_complete_minutes(spark, folders))
    assert got and got == _rows(streams.stream_complete_minutes(spark, sf0001))


def test_scores_take_in_folders(spark, sf0001, folders):
    columns = ("timestamp", "room_id", "co2", "humidity", "humidity_ratio", "light_level", "temperature_in_fahrenheit")
    got = _rows(streams.stream_score(spark, folders), *columns)
    assert got and got == _rows(streams.stream_score(spark, sf0001), *columns)


@pytest.mark.parametrize("job", [streams.stream_ingest_topics, streams.stream_complete_minutes, streams.stream_score])
def test_no_messages_give_no_rows(spark, sf0001, job):
    base = scratch_dir(spark, "t-empty")
    for name in TABLES:
        rows = read_table(spark, sf0001, name)
        (rows.limit(0) if name == "sensor_messages" else rows).write.parquet(f"{base}/{name}.parquet")
    assert job(spark, base).count() == 0
