"""Token ids of a corpus in compressed files, in ascending document order.

Documents are range-partitioned by id; each task encodes its range and writes segments of about
``SEGMENT`` ids. A segment is one row of a Parquet file: its place (``part``, ``segment``), the
documents in it with their lengths, and their ids, range-coded. Each segment can be read alone.
Parquet keeps the files readable on any storage that Spark can reach. A segment holds whole
documents, so a single very long one makes a longer segment.

Null and empty texts hold the end id alone. Documents without an id come first, rows that repeat
an id stand next to each other in the order of their texts. An empty table gives an empty file set.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomwise.llm import range_coder
from roomwise.llm.bpe import byte_alphabet
from roomwise.llm.pieces import Encoder, special_tokens

SEGMENT = 1 << 22
SCHEMA = "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_ids long, blocks binary"


@cache
def encoder(path: str) -> Encoder:
    """The tokenizers library behind the piece splitter, one for each Python process and file.

    Pieces go straight to the library's BPE model, in the characters that stand for their bytes in
    the vocabulary. That saves the library's own splitting and its record of each piece's offsets.
    """
    model, specials = Tokenizer.from_file(path).model, special_tokens(path)
    letters = {b: c for c, b in byte_alphabet().items()}

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        # The byte FF stands in no UTF-8 text, so it can separate the pieces.
        spelled = b"\xff".join(p.encode() for p in pieces).decode("latin-1").translate(letters).split(letters[0xFF])
        return [[specials[p]] if p in specials else [t.id for t in model.tokenize(s)] for p, s in zip(pieces, spelled, strict=True)]

    return Encoder(encode_pieces, specials)


def _segments(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def row(number: int, docs: list, lengths: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "segment": number, "doc_ids": docs, "lengths": lengths,
            "n_ids": sum(lengths), "blocks": range_coder.encode(np.concatenate(ids)),
        }], pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                       ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("blocks", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, docs, lengths, ids = 0, [], [], []
        for batch in batches:
            doc_ids, done = batch.column(0).to_pylist(), 0
            for found, counts in encoder(tokenizer).encode(batch.column(1).to_pylist()):
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                lengths += (counts + 1).tolist()
                docs += doc_ids[done : done + len(counts)]
                done += len(counts)
                if sum(map(len, ids)) >= SEGMENT:
                    yield row(number, docs, lengths, ids)
                    number, docs, lengths, ids = number + 1, [], [], []
        if docs:
            yield row(number, docs, lengths, ids)

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all texts, end each with ``end_id``, and write the ids under a new folder ``path``."""
    rows = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_segments(tokenizer, end_id), SCHEMA).write.option("compression", "none").parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """Segments, still compressed, with the number of ids before each in the whole corpus.

    Only the sizes of segments are added up over the corpus: within each part, and over the parts.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (files.select("part", "segment", within.alias("within")).join(parts.select("part", before.alias("before")), "part")
              .select("part", "segment", (F.col("within") + F.col("before")).alias("start")))
    return files.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "blocks")


def _documents(batches: Iterator[pa.RecordBatch], most: int = 1000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Of up to ``most`` documents at a time: doc_ids, how many ids stand before each, all ids, and where each document ends in them."""
    for batch in batches:
        for k in range(len(batch)):
            start, docs, lengths, blocks = (c[k] for c in batch.columns)
            ids = range_coder.decode(blocks.as_py()).view(np.int32)
            ends = np.append(0, np.cumsum(lengths.values.to_numpy()))
            for a in range(0, len(docs), most):
                b = min(a + most, len(docs))
                yield docs.values.slice(a, b - a), start.as_py() + ends[a:b], ids[ends[a] : ends[b]], ends[a : b + 1] - ends[a]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: its ids, and how many ids stand before it in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, ids, ends in _documents(batches):
            yield pa.RecordBatch.from_arrays([docs, pa.array(starts), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))], ["doc_id", "start", "ids"])

    return _placed(spark, path).mapInArrow(run, "doc_id long, start long, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its ids as read back; the ids stay where they are decoded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, ids, ends in _documents(batches):
            sums = [zlib.crc32(ids[a:b].astype("<i4")) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([docs, pa.array(starts), pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
