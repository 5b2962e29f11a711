"""Streaming jobs over landed broker records under a base location.

Each function starts the standing query with an ``availableNow`` trigger (process what
has landed, then stop), waits for it, and returns the rows it wrote. Checkpoints and
outputs live under the shared checkpoint location, so a restarted job resumes where the
previous run stopped. Live deployments start the same queries from ``roomwise.plans.cli``
with a continuous trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomwise import schemas as S
from roomwise.operators import devices
from roomwise.operators.export import MESSAGE, light_bodies
from roomwise.plans.jobs import trained_model
from roomwise.session import DISK_STATE, scratch_dir, use_utc
from roomwise.sources import store as minute_store
from roomwise.sources.tables import read_table, room_registry, stream_table, table_path
from roomwise.sources.topics import landing_sink, read_landed_stream
from roomwise.streaming import pipeline, publish, silence_alerts

# State stores of a new query over one landing folder; pass more for a large fleet.
STATE_PARTITIONS = 8


def _stream(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_landed_stream(spark, table_path(base, "sensor_messages"), "*")


def _run(spark: SparkSession, start: Callable[[SparkSession], StreamingQuery], state_partitions: int) -> None:
    """Start a query in a session of its own, so that its settings touch no other job, and wait for it.

    A stateful query splits its state into as many stores as the session has shuffle partitions.
    The checkpoint fixes that number at the first start, so it has to fit the state expected later.
    One batch may hold all that has landed, so the state is kept on local disk and not in the heap.
    """
    own = use_utc(spark.newSession())
    own.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    for name, value in DISK_STATE.items():
        own.conf.set(name, value)
    query = start(own)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_topics(spark: SparkSession, base: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """All messages decoded once each; quarantined messages written beside them."""
    work = scratch_dir(spark, "ingest")
    _run(spark, lambda own: pipeline.ingest(_stream(own, base), room_registry(own, base), f"{work}/decoded",
                                        f"{work}/quarantine", f"{work}/checkpoint"), state_partitions)
    return pipeline.read_decoded(spark, f"{work}/decoded")


def stream_fuse_room_minutes(spark: SparkSession, base: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Fused rows emitted by the watermarked stream join."""
    work = scratch_dir(spark, "fuse")
    _run(spark, lambda own: pipeline.fuse(_stream(own, base), f"{work}/fused", f"{work}/checkpoint"), state_partitions)
    return spark.read.schema(S.FUSED).parquet(f"{work}/fused")


def stream_score(spark: SparkSession, base: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """The fused stream scored by the saved model."""
    _, fitted, _ = trained_model(spark, base)
    work = scratch_dir(spark, "score")
    _run(spark, lambda own: pipeline.score(pipeline.fused_stream(_stream(own, base)), fitted, f"{work}/scored",
                                       f"{work}/rejects", f"{work}/checkpoint"), state_partitions)
    return pipeline.read_output(spark, f"{work}/scored", pipeline.SCORED)


def stream_score_and_store(spark: SparkSession, base: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """The live job from messages to the minute store; returns the store's content."""
    _, fitted, _ = trained_model(spark, base)
    work = scratch_dir(spark, "live")
    _run(spark, lambda own: pipeline.score_and_store(_stream(own, base), room_registry(own, base), fitted,
                                                 f"{work}/feed_log", f"{work}/store", f"{work}/rejects",
                                                 f"{work}/checkpoint"), state_partitions)
    return minute_store.read_store(spark, f"{work}/store")


def stream_complete_minutes(spark: SparkSession, base: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Closed site-minutes with exactly four rooms, emitted once each."""
    work = scratch_dir(spark, "complete")
    _run(spark, lambda own: pipeline.complete_minutes(pipeline.fused_stream(_stream(own, base)), room_registry(own, base),
                                                  f"{work}/minutes", f"{work}/checkpoint"), state_partitions)
    return spark.read.schema(pipeline.COMPLETE_MINUTES).parquet(f"{work}/minutes")


def stream_silent_sensors(spark: SparkSession, base: str, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Silences of registered rooms' feeds, as the alerts stand after all landed messages."""
    work = scratch_dir(spark, "silences")
    _run(spark, lambda own: silence_alerts.watch(_stream(own, base), room_registry(own, base), f"{work}/runs", f"{work}/alerts",
                                             f"{work}/checkpoint"), state_partitions)
    return silence_alerts.read_alerts(spark, f"{work}/alerts")


def poll_light_devices(spark: SparkSession, base: str) -> DataFrame:
    """Fresh readings of the recorded device polls as light-topic messages (topic, room_id, value).

    Each room-minute's first qualifying poll is forwarded once, in the light feed's body
    format, ready to be appended to the light topic. The live poller is the
    ``light_devices`` streaming source (``roomwise.sources.light_devices``) feeding
    ``roomwise.streaming.pipeline.poll_devices``, which lands answers in this table's shape.
    """
    use_utc(spark)
    return light_bodies(devices.fresh_light_readings(read_table(spark, base, "light_polls")))


def relay_landing_to_topics(spark: SparkSession, base: str) -> DataFrame:
    """Landed device polls and thermostat files forwarded to the light and temperature topics; returns the messages sent."""
    use_utc(spark)
    work = scratch_dir(spark, "relay")
    send = landing_sink(f"{work}/topics/light"), landing_sink(f"{work}/topics/temperature")
    for table, relay, sink in (("light_polls", publish.relay_polls, send[0]), ("thermo_files", publish.relay_files, send[1])):
        _run(spark, lambda own, relay=relay, sink=sink, table=table: relay(
            stream_table(own, base, table), f"{work}/sent/{table}", sink, f"{work}/checkpoint/{table}", available_now=True), STATE_PARTITIONS)
    return spark.read.schema(MESSAGE).option("recursiveFileLookup", "true").parquet(f"{work}/sent")
