"""Publishing: forward what lands outside the topics, and results, as messages.

Every job writes a batch's messages to a log first and sends from there, so that a batch that runs
again after a failure sends the same ones. The stream's checkpoint tells which input is done; input
files can be removed once it has passed them, which Spark's own ``cleanSource`` option does if asked to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomwise.operators.devices import fresh_light_readings, missed_light_readings
from roomwise.operators.export import MESSAGE, fused_messages, light_messages, temperature_messages
from roomwise.sources.batch_log import exists
from roomwise.sources.topics import Sink


def publish(rows: DataFrame, messages: Callable[[DataFrame, DataFrame], DataFrame], log: str, send: Sink, checkpoint: str,
            available_now: bool = False) -> StreamingQuery:
    """Send ``messages(batch, sent before)`` of every batch of the stream ``rows``; ``log`` keeps what was sent."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], f"{MESSAGE}, batch_id long")
        if exists(spark, log):
            before = spark.read.schema(before.schema).parquet(log).where(F.col("batch_id") != batch_id)
        own = f"{log}/batch_id={int(batch_id)}"
        messages(batch, before).write.mode("overwrite").parquet(own)
        send(spark.read.schema(MESSAGE).parquet(own), batch_id)

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def light_of_polls(polls: DataFrame, sent: DataFrame) -> DataFrame:
    """Fresh readings of device polls, and those missed earlier that the answers still hold, unless they were sent before.

    The first batch starts with what is fresh then.
    """
    fresh = fresh_light_readings(polls)
    started = sent.limit(1).count() > 0
    found = fresh.unionByName(missed_light_readings(polls, fresh)) if started else fresh
    if started:
        # Answers reach back minutes, so only messages of late are looked at.
        oldest = found.agg(F.min("timestamp")).first()[0]
        recent = sent.where(F.col("timestamp") >= F.lit(oldest)).select("room_id", "timestamp")
        found = found.join(recent, ["room_id", "timestamp"], "left_anti")
    return light_messages(found)


def relay_polls(polls: DataFrame, log: str, send: Sink, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Forward light readings from landed or live device polls to the light topic, each once."""
    return publish(polls, light_of_polls, log, send, checkpoint, available_now)


def relay_files(files: DataFrame, log: str, send: Sink, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Forward the lines of dropped thermostat files (path, modification_time, length, content) to the temperature topic."""
    return publish(files, lambda batch, _: temperature_messages(batch), log, send, checkpoint, available_now)


def publish_fused(fused: DataFrame, topic: str, log: str, send: Sink, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish a stream of fused readings, scored or not, to a topic."""
    return publish(fused, lambda batch, _: fused_messages(batch, topic), log, send, checkpoint, available_now)
