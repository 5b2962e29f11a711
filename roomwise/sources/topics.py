"""Feed topics as streams: a Kafka subscription, or landed broker records in files.

Both give the broker record columns (topic, partition, offset, timestamp, key, value), so
the decoders are shared between live and replayed input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators.export import as_records

FEED_TOPICS = ",".join(S.FEEDS)


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str = FEED_TOPICS,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to broker topics (needs the Kafka connector on the cluster)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load()
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def read_landed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed broker records (Parquet files in ``folder`` matching ``file_glob``) as a stream; a single file may stand for the folder.

    Files are taken oldest first; the checkpoint remembers which files were processed, so
    a restart neither loses nor repeats records.
    """
    r = (spark.readStream.schema(S.LANDED_RECORD)
         .option("pathGlobFilter", file_glob)
         .option("recursiveFileLookup", "true")
         .option("latestFirst", "false"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


Sink = Callable[[DataFrame, int], None]


def broker_sink(bootstrap_servers: str, **options: str) -> Sink:
    """Appends messages (topic, value) to broker topics, unkeyed (needs the Kafka connector on the cluster).

    A batch that runs again after a failure is sent again: every message arrives at least once.
    """
    def send(messages: DataFrame, batch_id: int) -> None:
        (messages.select("topic", F.col("value").cast("binary").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).options(**options).save())

    return send


def landing_sink(folder: str) -> Sink:
    """Appends messages as landed broker records, which ``read_landed_stream`` takes in; a repeated batch replaces itself."""
    def send(messages: DataFrame, batch_id: int) -> None:
        as_records(messages, batch_id).write.mode("overwrite").parquet(f"{folder}/batch-{int(batch_id):012}")

    return send
