"""Tables written batch by batch, safe to replay and to compact while a stream writes.

Layout under a table's root::

    batches/batch_id=<b>/date=<yyyy-mm-dd>/part-*.parquet     written by the batches
    compacted/upto=<b>/date=<yyyy-mm-dd>/part-*.parquet       written by compaction

A batch overwrites only its own folder, so running it again after a failure changes nothing.
Compaction copies what still counts of all batches up to a fixed one, each row with the number of
the batch it came from, and becomes visible at once through a marker file. Readers take the newest
marked copy and the batches after it: nothing that a later or repeated batch writes can replace
compacted rows, and batches written during a compaction stay visible.

A job that keeps a ``Writer`` can also remove what its compactions replaced. It removes only what it wrote
itself; ``generations`` lists what else takes up space.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_COMMITTED"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def numbers(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The values of the subfolders ``<key>=<number>``, in order."""
    fs, p = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.removeprefix(f"{key}=")) for n in names if n.startswith(f"{key}="))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, marker = _fs(spark, path)
    fs.create(marker, True).close()


def write_batch(spark: SparkSession, root: str, rows: DataFrame, batch_id: int) -> None:
    """Write ``rows`` (with a column ``date``) as one batch, in place of an earlier attempt at it."""
    rows.write.mode("overwrite").partitionBy("date").parquet(f"{root}/batches/batch_id={int(batch_id)}")


def compacted_upto(spark: SparkSession, root: str) -> int:
    """The last batch that the newest finished compaction covers; -1 without one."""
    done = [n for n in numbers(spark, f"{root}/compacted", "upto") if exists(spark, f"{root}/compacted/upto={n}/{_MARKER}")]
    return done[-1] if done else -1


def read_versions(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """All rows that still count, with ``batch_id`` and ``date``; ``upto`` leaves out later batches.

    ``schema`` names the data columns, so tables without any row can be read. Only the folders
    written since the last compaction are listed.
    """
    base = compacted_upto(spark, root)
    recent = [n for n in numbers(spark, f"{root}/batches", "batch_id") if n > base and (upto is None or n <= upto)]
    full = f"{schema}, batch_id long, date date"
    out = spark.createDataFrame([], full)
    if base >= 0:
        out = out.unionByName(spark.read.schema(full).parquet(f"{root}/compacted/upto={base}"))
    if recent:
        paths = [f"{root}/batches/batch_id={n}" for n in recent]
        out = out.unionByName(spark.read.schema(full).option("basePath", f"{root}/batches").parquet(*paths))
    return out


def compact(spark: SparkSession, root: str, schema: str, resolve: Callable[[DataFrame], DataFrame], order: list[str],
            upto: int | None = None) -> int:
    """Copy what ``resolve`` keeps of the batches up to ``upto`` into few files; returns the last batch covered.

    By default the newest batch stays out, because its writer may still be at work. ``order`` are
    the columns by which rows are dealt to files, which balances them when one day holds most rows.
    """
    batches, base = numbers(spark, f"{root}/batches", "batch_id"), compacted_upto(spark, root)
    last = upto if upto is not None else max(batches[:-1], default=-1)
    if last <= base:
        return base
    target = f"{root}/compacted/upto={last}"
    resolve(read_versions(spark, root, schema, last)).repartitionByRange("date", *order).write.mode("overwrite").partitionBy("date").parquet(target)
    mark(spark, f"{target}/{_MARKER}")
    return last


def files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """(path, date, length) of all data files in folders of batches or compactions."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.parquet").load(folders)
             if folders else spark.createDataFrame([], "path string, length long"))
    return found.select("path", F.regexp_extract("path", r"/date=([0-9-]+)/", 1).cast("date").alias("date"), "length")


def generations(spark: SparkSession, root: str) -> DataFrame:
    """(kind, upto, batch_id, in_use, n_rows, n_files, n_bytes): what each batch takes up in each generation of files.

    A generation is a single batch, or a compaction of all batches up to one. ``in_use`` tells what
    readers need; the rest can go once nobody reads it. A compacted file holds rows of several
    batches, which share its bytes by their rows.
    """
    base, out = compacted_upto(spark, root), []
    for kind, folder, key, columns in (("batch", "batches", "batch_id", "batch_id long, date date"), ("compacted", "compacted", "upto", "batch_id long, upto long, date date")):
        paths = [f"{root}/{folder}/{key}={n}" for n in numbers(spark, f"{root}/{folder}", key)]
        if paths:
            rows = spark.read.schema(columns).option("basePath", f"{root}/{folder}").parquet(*paths)
            used = F.col(key) == base if kind == "compacted" else F.col(key) > base
            out.append(rows.select(F.lit(kind).alias("kind"), F.col(key).alias("upto"), "batch_id", used.alias("in_use"),
                                   F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")))
    if not out:
        return spark.createDataFrame([], "kind string, upto long, batch_id long, in_use boolean, n_rows long, n_files long, n_bytes long")
    keys = ["kind", "upto", "batch_id", "in_use"]
    per_file = reduce(DataFrame.unionByName, out).groupBy(*keys, "file", "size").agg(F.count("*").alias("n"))
    in_file = per_file.groupBy("file").agg(F.sum("n").alias("all"))
    return per_file.join(in_file, "file").groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_files"), F.sum(F.col("size") * F.col("n") / F.col("all")).cast("long").alias("n_bytes"))


class Writer:
    """One job's hold on a table: writes batches, compacts them, and removes what it wrote and then replaced."""

    def __init__(self, spark: SparkSession, root: str, schema: str, resolve: Callable[[DataFrame], DataFrame], order: list[str]):
        self.spark, self.root, self.schema, self.resolve, self.order = spark, root, schema, resolve, order
        self._made: dict[tuple[str, int], str] = {}
        self._replaced: dict[tuple[str, int], float] = {}

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(self.spark, self.root, rows, batch_id)
        self._made["batch", int(batch_id)] = f"{self.root}/batches/batch_id={int(batch_id)}"

    def compact(self, upto: int | None = None) -> int:
        """As the function of this name; what it replaces of this job's own files can be removed later."""
        before = compacted_upto(self.spark, self.root)
        last = compact(self.spark, self.root, self.schema, self.resolve, self.order, upto)
        if last > before:
            for kind, n in self._made:
                if n <= last:
                    self._replaced.setdefault((kind, n), time.monotonic())
            self._made["compacted", last] = f"{self.root}/compacted/upto={last}"
        return last

    def removable(self, grace_seconds: float = 3600.0) -> list[str]:
        """This job's folders that were replaced at least ``grace_seconds`` ago; running readers may need them until then."""
        return [self._made[key] for key, since in self._replaced.items() if time.monotonic() - since >= grace_seconds]

    def remove_replaced(self, grace_seconds: float = 3600.0) -> None:
        """Delete the folders that are ``removable``."""
        for folder in self.removable(grace_seconds):
            fs, path = _fs(self.spark, folder)
            fs.delete(path, True)
            key = next(k for k, f in self._made.items() if f == folder)
            del self._made[key], self._replaced[key]
