"""Line de-duplication that ships positions, never text.

Each line is reduced to a 128-bit hash of its key (the line without surrounding ASCII white
space, A-Z lower-cased). The hashes are range-partitioned and sorted by key, document and
position, so that a task streams over them and knows the first document of every key. All
occurrences in later documents are dropped. Because the ranges also run over documents, a line
that a third of the corpus shares is spread over many tasks; only the keys at the edges of the
ranges are compared once more. The outcome is one compressed bitmap of kept lines a document.

Keys under ``min_chars`` code points are never dropped, nor is a line that repeats only within
one document. Null texts are one empty line. Documents without an id come last. Rows that repeat
an id count as one document; each row gets the bitmap of its own text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.session import scratch_dir

WHITE = b" \t\n\x0b\x0c\r"
NO_ID = (1 << 63) - 1
ORDER = ["key1", "key2", "doc", "version", "line"]
LINES = "key1 long, key2 long, doc long, version long, line int"
FOUND = LINES + ", edge boolean"


def _id(name: str = "doc_id") -> Column:
    return F.coalesce(F.col(name), F.lit(NO_ID))


def _key(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip(WHITE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key.lower()


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line that is long enough to be compared."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                hashes, docs, versions, lines = [], [], [], []
                rows = batch.slice(part, 256)
                for doc, version, text in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                    for n, line in enumerate((text or b"").split(b"\n")):
                        if key := _key(line, min_chars):
                            hashes.append(xxhash.xxh3_128_digest(key))
                            docs.append(doc)
                            versions.append(version)
                            lines.append(n)
                key1, key2 = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T.copy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key1), pa.array(key2), pa.array(docs, pa.int64()), pa.array(versions, pa.int64()), pa.array(lines, pa.int32())], ORDER)

    rows = documents.select(_id().alias("doc"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(keys, LINES)


def later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From one sorted range: the lines that an earlier document holds, and the lines to compare with other ranges.

    The latter, marked ``edge``, are those of the first document of the range's first and last key.
    """
    def out(columns: np.ndarray, edge: bool) -> pa.RecordBatch:
        arrays = [pa.array(c) for c in columns[:4]] + [pa.array(columns[4].astype(np.int32)), pa.array(np.full(columns.shape[1], edge))]
        return pa.RecordBatch.from_arrays(arrays, [*ORDER, "edge"])

    last_key, first_doc, runs, held = None, 0, 0, []
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        new = np.ones(len(batch), bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        new[0] = last_key is None or (rows[:2, 0] != last_key).any()
        run = np.cumsum(new)
        holder = np.append(first_doc, rows[2, new])[run]
        first = rows[2] == holder
        yield out(rows[:, ~first], False)
        run += runs
        if (opening := first & (run == 1)).any():
            yield out(rows[:, opening], True)
        if run[-1] > runs:
            held = []
        if run[-1] > 1:
            held.append(rows[:, first & (run == run[-1])])
        last_key, first_doc, runs = rows[:2, -1], holder[-1], run[-1]
    if held:
        yield out(np.concatenate(held, axis=1), True)


def bitmap(dropped: list[int]) -> bytes:
    """A compressed bitmap with a zero bit for each dropped line; lines beyond its end are kept."""
    bits = np.ones(max(dropped, default=-1) // 8 * 8 + 8, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def kept_lines(text: bytes | None, keep: bytes | None) -> tuple[list[bytes], int]:
    """The lines a bitmap keeps, and the number of lines before dropping; no bitmap keeps all."""
    lines = (text or b"").split(b"\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
    bits += [1] * (len(lines) - len(bits))
    return [line for line, bit in zip(lines, bits, strict=True) if bit], len(lines)


def keep_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc, version, keep) for every document that loses lines; ``version`` is the hash of its text.

    The streamed ranges and the bitmaps are written to the shared scratch folder, so that a lost
    executor costs only its own part.
    """
    spark = documents.sparkSession
    found = line_keys(documents, min_chars).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(later_occurrences, FOUND)
    path = scratch_dir(spark, "lines")
    found.write.parquet(path)
    found = spark.read.schema(FOUND).parquet(path)
    first = found.where("edge").groupBy("key1", "key2").agg(F.min("doc").alias("first"))
    edges = found.where("edge").join(first, ["key1", "key2"]).where("doc > first")
    dropped = found.where("not edge").select("doc", "version", "line").unionByName(edges.select("doc", "version", "line"))

    def pack(lines: pa.Array) -> pa.Array:
        return pa.array([bitmap(x) for x in lines.to_pylist()], pa.binary())

    path = scratch_dir(spark, "bitmaps")
    (dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))
     .select("doc", "version", F.arrow_udf(pack, "binary")("lines").alias("keep"))).write.parquet(path)
    return spark.read.schema("doc long, version long, keep binary").parquet(path)


def with_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """All documents with a column ``keep``: the bitmap of kept lines, or null where all stay. A column of that name is replaced."""
    maps = keep_bitmaps(documents, min_chars).toDF("_doc", "_version", "keep")
    rows = documents.drop("keep")
    same = (_id() == F.col("_doc")) & (F.xxhash64("text") == F.col("_version"))
    return rows.join(maps, same, "left").drop("_doc", "_version")


def kept_text(text: Column, keep: Column) -> Column:
    """The text without its dropped lines."""

    def rebuild(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), keeps.to_pylist(), strict=True)
        return pa.array([b"\n".join(kept_lines(t, k)[0]) for t, k in pairs], pa.binary()).cast(pa.string())

    # Python gets all rows, but the text only of those that lose lines.
    return F.when(keep.isNull(), text).otherwise(F.arrow_udf(rebuild, "string")(F.when(keep.isNotNull(), text.cast("binary")), keep))


def without_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """All documents with the lines that an earlier one holds taken out of ``text``, and ``n_chars`` to match if there is one."""
    maps = keep_bitmaps(documents.select("doc_id", "text"), min_chars).alias("maps")
    rows = documents.alias("rows").join(maps, (_id("rows.doc_id") == F.col("maps.doc")) & (F.xxhash64("rows.text") == F.col("maps.version")), "left")
    text = kept_text(F.col("rows.text"), F.col("maps.keep")).alias("text")
    rows = rows.select(*[text if c == "text" else F.col(f"rows.`{c}`") for c in documents.columns])
    return rows.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else rows
