"""Standing queries of the live service.

* ``ingest``: decode every message and append typed rows and quarantined messages.
* ``fuse``: stream-stream inner joins of the four feeds with a watermark per feed, so join
  state is bounded by the lateness.
* ``score``: the fused stream scored by a saved model; rejects go to their own table.
* ``store``: the whole live job. Each micro-batch appends its usable, registered
  messages to a feed log, recomputes only the keys the batch touched (the last delivery
  per feed wins) and upserts them into the minute store as that batch. Replaying a batch
  overwrites the same batch partitions, so at-least-once input gives an exactly-once store.
* ``complete_minutes``: tumbling one-minute windows per site, emitted once in append mode
  when the watermark passes the window end.

Every writer uses foreachBatch with dynamic partition overwrite on ``batch_id``: a batch
re-run after a failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators import fusion, model, quality
from roomwise.operators.decode import decode_messages
from roomwise.operators.export import MESSAGE
from roomwise.operators.store import resolve_readings
from roomwise.sources import batch_log
from roomwise.sources import store as minute_store

LATENESS = "15 minutes"
FEED_LOG = ("topic string, timestamp timestamp, room_id string, partition int, offset long, broker_ts timestamp, "
            + ", ".join(f"{m} double" for m in S.ALL_MEASURES) + ", unparsable boolean, corrupt boolean")
DECODED_COLUMNS = ["topic", "partition", "offset", "timestamp", "room_id", *S.ALL_MEASURES, "corrupt"]
DECODED = ("topic string, partition int, offset long, timestamp timestamp, room_id string, "
           + ", ".join(f"{m} double" for m in S.ALL_MEASURES) + ", corrupt boolean")
SCORED = "timestamp timestamp, room_id string, " + ", ".join(f"{c} double" for c in S.FUSED_COLUMNS[2:]) + ", is_occupied boolean"
COMPLETE_MINUTES = "site_id string, window_start timestamp, room_count int"


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows written by a foreachBatch writer, without the batch column; outputs without any row need the ``schema``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path).drop("batch_id")


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """The decoded table written by ``ingest`` (columns of DECODED_COLUMNS)."""
    return read_output(spark, path, DECODED).select(*DECODED_COLUMNS)


def ingest(messages: DataFrame, registry: DataFrame, decoded_path: str, quarantine_path: str,
           checkpoint: str, available_now: bool = True):
    """Decode the landed stream; append decoded rows and quarantined messages."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one decode of the batch (kept for the two writes only).
        checked = quality.checked_messages(batch, registry).persist()
        try:
            # Partitioned by topic: jobs reading one feed prune the other three.
            _write_batch(checked.select(*DECODED_COLUMNS), decoded_path, batch_id, ("topic",))
            _write_batch(checked.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "reason", "raw", "value"), quarantine_path, batch_id)
        finally:
            checked.unpersist()

    w = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def _timed_feed(messages: DataFrame, feed: str, lateness: str) -> DataFrame:
    """One feed's keyed readings, watermarked on their own time.

    Records of the other topics tick along with their broker time until the watermark is taken, so
    state is given up even while this feed is silent.
    """
    own = F.when(F.col("topic") == feed, F.col("value"))
    decoded = decode_messages(messages.withColumns({"value": own, "topic": F.lit(feed)}), [feed])
    keyed = F.col("timestamp").isNotNull() & F.col("room_id").isNotNull()
    timed = decoded.select(F.when(keyed, F.col("timestamp")).otherwise(F.col("broker_ts")).alias("timestamp"),
                           F.coalesce("room_id", F.lit("")).alias("room_id"), *S.FEED_MEASURES[feed], keyed.alias("keyed"))
    # Spark moves a filter before the watermark, and the ticks out of it, unless the filter reads the time.
    return timed.withWatermark("timestamp", lateness).where(F.when(F.col("keyed"), F.col("timestamp")).isNotNull()).drop("keyed")


def _clock(messages: DataFrame, like: DataFrame, lateness: str) -> DataFrame:
    """No rows, but a watermark on the broker's clock: the least of a query's watermarks counts for all of it."""
    clock = messages.select((F.col("timestamp") - F.expr("interval 1 millisecond")).alias("timestamp")).withWatermark("timestamp", lateness)
    rest = [F.lit(None).cast(f.dataType).alias(f.name) if f.name != "room_id" else F.lit("").alias("room_id") for f in like.schema if f.name != "timestamp"]
    return clock.where(F.year("timestamp") < 0).select("timestamp", *rest)


def fused_stream(messages: DataFrame, lateness: str | None = LATENESS, dedupe: bool = False) -> DataFrame:
    """Four feed streams joined on (timestamp, room_id); state is kept until ``lateness`` after the reading's time.

    What counts is the broker's clock: a device whose clock runs ahead sends readings of the future, which
    wait for their time and do not make other rooms' readings late.

    With ``lateness=None`` no watermark is set and join state is unbounded (every late row
    still joins). With ``dedupe`` each feed keeps only its first row per key within the
    watermark, so repeated deliveries no longer multiply.
    """
    feeds = []
    for feed in S.FEEDS:
        f = _timed_feed(messages, feed, lateness) if lateness else fusion.feed_readings(messages, feed)
        if lateness and not feeds:
            f = f.unionByName(_clock(messages, f, lateness))
        if dedupe:
            f = f.dropDuplicatesWithinWatermark(S.KEY) if lateness else f.dropDuplicates(S.KEY)
        feeds.append(f)
    return fusion.fuse_feeds(*feeds)


def fuse(messages: DataFrame, fused_path: str, checkpoint: str, lateness: str | None = LATENESS,
         available_now: bool = True, dedupe: bool = False):
    """Append fused rows as all four feeds of a room-minute arrive."""
    w = (fused_stream(messages, lateness, dedupe).writeStream.format("parquet").outputMode("append")
         .option("path", fused_path).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def score(fused: DataFrame, fitted: RandomForestClassificationModel, scored_path: str, rejects_path: str,
          checkpoint: str, available_now: bool = True):
    """Score the fused stream; unscorable rows go to the rejects table with their reason."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        split = model.scorable_split(batch).persist()
        try:
            _write_batch(split.where(F.col("reason").isNotNull()), rejects_path, batch_id)
            accepted = split.where(F.col("reason").isNull()).drop("reason")
            _write_batch(model.score_readings(fitted, accepted), scored_path, batch_id)
        finally:
            split.unpersist()

    w = fused.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def score_and_store(messages: DataFrame, registry: DataFrame, fitted: RandomForestClassificationModel,
                    feed_log: str, store_root: str, rejects_path: str, checkpoint: str,
                    available_now: bool = True):
    """The live job from landed messages to the minute store, resumable from ``checkpoint``."""
    spark = messages.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = quality.checked_messages(batch, registry).persist()
        try:
            _store_batch(checked, batch_id)
        finally:
            checked.unpersist()

    def _store_batch(checked: DataFrame, batch_id: int) -> None:
        _write_batch(checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "raw"),
                     rejects_path, batch_id)
        # Only the last usable delivery per topic and key can matter later, so the batch
        # logs one row per (topic, key) instead of every repeat.
        order = F.struct("broker_ts", "partition", "offset")
        usable = (checked.where(F.col("reason").isNull())
                  .groupBy("topic", *S.KEY)
                  .agg(F.max_by(F.struct("partition", "offset", "broker_ts", *S.ALL_MEASURES), order).alias("v"))
                  .select("topic", *S.KEY, "v.*")
                  .withColumn("unparsable", F.lit(False)).withColumn("corrupt", F.lit(False))
                  .withColumn("date", F.to_date("timestamp")))
        # The look-up of touched keys below prunes the log to the dates this batch touched.
        batch_log.write_batch(spark, feed_log, usable, batch_id)
        touched = usable.select(*S.KEY, "date").distinct()
        log = batch_log.read_versions(spark, feed_log, FEED_LOG, upto=batch_id)
        history = log.join(touched, [*S.KEY, "date"], "left_semi")
        rows = resolve_readings(history, registry)
        minute_store.write_batch(spark, store_root, model.score_readings(fitted, rows), batch_id)

    w = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def last_deliveries(versions: DataFrame) -> DataFrame:
    """Each (topic, key)'s last usable delivery, with the batch that brought it."""
    cols = [c for c in versions.columns if c not in ("topic", *S.KEY)]
    order = F.struct("broker_ts", "partition", "offset")
    return versions.groupBy("topic", *S.KEY).agg(F.max_by(F.struct(*cols), order).alias("v")).select("topic", *S.KEY, "v.*")


def compact_feed_log(spark: SparkSession, feed_log: str, upto: int | None = None) -> int:
    """Keep only last usable deliveries of the live store's feed log; may run beside the live job."""
    return batch_log.compact(spark, feed_log, FEED_LOG, last_deliveries, ["room_id"], upto)


def complete_minutes_stream(fused: DataFrame, registry: DataFrame, n_rooms: int = 4) -> DataFrame:
    """Per site and minute window: emitted once when closed, if exactly ``n_rooms`` rooms reported.

    ``fused`` is the watermarked output of ``fused_stream``; its event-time watermark closes
    the windows. The group of a window holds one site's rooms, so ``collect_set`` stays small.
    """
    sites = registry.select("room_id", "site_id")
    f = fused.join(sites, "room_id", "inner")
    g = f.groupBy("site_id", F.window("timestamp", "1 minute")).agg(
        F.size(F.collect_set("room_id")).alias("room_count"))
    return g.where(F.col("room_count") == n_rooms).select(
        "site_id", F.col("window.start").alias("window_start"), F.col("room_count").cast("int").alias("room_count"))


def complete_minutes(fused: DataFrame, registry: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = True):
    w = (complete_minutes_stream(fused, registry).writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def poll_devices(polls: DataFrame, raw_path: str, light_topic_path: str, checkpoint: str,
                 available_now: bool = False):
    """Land every raw poll answer, then forward each room-minute's reading once.

    ``polls`` is the ``light_devices`` stream. Each batch appends its raw answers and the
    light-topic bodies of its fresh readings, and of those missed since the first batch that the answers
    still hold; batch partitions make replays idempotent.
    """
    from roomwise.streaming.publish import light_of_polls

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch, raw_path, batch_id)
        landed = spark.read.parquet(raw_path).where(F.col("batch_id") == batch_id)
        sent = spark.createDataFrame([], f"{MESSAGE}, batch_id long")
        if batch_log.exists(spark, light_topic_path):
            sent = spark.read.schema(sent.schema).parquet(light_topic_path).where(F.col("batch_id") != batch_id)
        _write_batch(light_of_polls(landed, sent), light_topic_path, batch_id)

    w = polls.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
