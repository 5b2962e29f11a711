"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
# Streaming state in RocksDB on local disk. A join keeps dozens of stores, so each gets a small write buffer.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """All wall-clock work (hour and day buckets, ISO text) is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(app: str = "roomwise", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so that joins against small tables become broadcasts only once their
    measured size is under the threshold, skewed partitions are split, and shuffle
    partitions are coalesced to the data actually produced. Streaming state lives in
    RocksDB (off-heap, spills to local disk, changelog checkpoints), so join and window
    state can grow past executor memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for name, value in DISK_STATE.items():
        builder = builder.config(name, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (set by the cluster). Local runs
    without that setting get one under the system temporary folder; on a cluster the
    setting is expected, because machine-local folders do not survive executor loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; executors cannot share local folders")
        import tempfile

        base = tempfile.mkdtemp(prefix="roomwise-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
