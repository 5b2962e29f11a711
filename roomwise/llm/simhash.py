"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits; each is the majority vote of the hashes of all runs of ``SHINGLE`` words.
Documents whose fingerprints differ in at most ``bits`` bits are linked.

The fingerprints are cut into ``PARTS`` parts. Two that differ in few bits differ in at most
``bits // PARTS`` (the slack) within one of them, so one vantage-point tree over each part finds all
links. A node of a tree holds a vantage point and a radius: fingerprints within the radius live in
the inner branch, others in the outer. By the triangle inequality only those of the outer branch
that are at most the slack beyond the radius can have a partner in the inner one, and they visit it.
So every pair meets in the leaf where the inner of the two lives.

The trees are grown from a random sample of at most about ``SAMPLE`` fingerprints, which decides how
evenly the leaves are filled and never what is found; all fingerprints are routed through them.
Leaves are compared exactly, in blocks of ``BLOCK``, and a block hands on no more links than it has
members: enough to connect what is connected. So a large group of copies that are almost equal is
spread over many tasks, and its pairs are never rows.

Texts without words, and null texts, have fingerprint zero and are linked like any others. Texts with
fewer words than ``SHINGLE`` are one shingle. Rows that repeat an id keep a row each. Documents without
an id have a fingerprint and take the smallest id of their component, if any. Other columns are ignored,
and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from roomwise.llm.components import stars
from roomwise.llm.words import segments
from roomwise.session import scratch_dir

SHINGLE, SEED = 4, 42
PARTS = 3
SAMPLE = 1 << 16
LEAF, BLOCK = 512, 4096
TRIES = 8

Tree = int | tuple[np.uint64, int, "Tree", "Tree"]


def _votes(words: list[bytes], size: int) -> tuple[np.ndarray, int]:
    """How many shingles of ``size`` words set each bit, and the number of shingles."""
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1].tolist()
    hashes = b"".join([xxh64_digest(text[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return bits.sum(axis=0, dtype=np.int64), len(starts)


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    votes, n, last = np.zeros(64, np.int64), 0, []
    for part in segments((text or b"").lower()):
        words = last + part.split()
        if len(words) >= SHINGLE:
            more, shingles = _votes(words, SHINGLE)
            votes, n, words = votes + more, n + shingles, words[1 - SHINGLE :]
        last = words
    if not n and last:
        votes, n = _votes(last, len(last))
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), signed=True)


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())

    return documents.select("doc_id", F.arrow_udf(run, "long")(F.col("text").cast("binary")).alias("fingerprint"))


def grow(sample: np.ndarray, most: int, slack: int, leaves: Iterator[int]) -> Tree:
    """A tree whose leaves hold about ``most`` of the sample, split where fewest comparisons remain."""
    best, n = (0.9 * len(sample) ** 2,), len(sample)
    for vantage in sample[:TRIES] if n > most else ():
        within = np.cumsum(np.bincount(np.bitwise_count(sample ^ vantage), minlength=65 + slack))
        work = within[:65] * within[slack : 65 + slack] + (n - within[:65]) ** 2
        radius = int(work.argmin())
        best = min(best, (float(work[radius]), int(vantage), radius))
    if len(best) == 1:
        return next(leaves)
    _, vantage, radius = best
    inner = np.bitwise_count(sample ^ np.uint64(vantage)) <= radius
    return np.uint64(vantage), radius, grow(sample[inner], most, slack, leaves), grow(sample[~inner], most, slack, leaves)


def route(tree: Tree, keys: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf that is reached: the rows in it, and which of them live there rather than visit."""
    ahead = [(tree, np.arange(len(keys)), np.ones(len(keys), bool))]
    while ahead:
        node, rows, home = ahead.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, home
            continue
        vantage, radius, inner, outer = node
        distance = np.bitwise_count(keys[rows] ^ vantage).astype(np.int64)
        within, near = distance <= radius, distance <= radius + slack
        far = np.where(home, ~within, distance > radius - slack)
        ahead += [(inner, rows[near], (home & within)[near]), (outer, rows[far], home[far])]


def connect(homes: np.ndarray, members: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links between two blocks of fingerprints that connect all that are at most ``bits`` apart, without redundant ones."""
    label, out = np.arange(len(members)), []
    for home in homes:
        near = np.flatnonzero(np.bitwise_count(members ^ home) <= bits)
        if not len(near):
            continue
        groups, first = np.unique(label[near], return_index=True)
        out += [(int(home.view(np.int64)), int(members[near[k]].view(np.int64))) for k in first if members[near[k]] != home]
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return out


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared scratch folder and read again, which cuts the lineage for good."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def links(distinct: DataFrame, bits: int = 4, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """(node, hub): links that connect all fingerprints of the first column that are at most ``bits`` bits apart."""
    distinct = distinct.toDF("fingerprint")
    n = max(1, distinct.count())
    sample = distinct.sample(min(1.0, SAMPLE / n), seed=SEED).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    sample = np.random.default_rng(SEED).permutation(np.sort(sample))
    # Leaves of the root of n keep the number of comparisons and that of visits in balance as n grows.
    most = max(8, int(max(leaf, n**0.5) * len(sample) / n))
    slack, leaves = bits // PARTS, iter(range(1 << 62))
    masks = [np.uint64(sum(1 << b for b in range(p, 64, PARTS))) for p in range(PARTS)]
    forest = [grow(sample & mask, most, slack, leaves) for mask in masks]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for mask, tree in zip(masks, forest, strict=True):
                for number, rows, home in route(tree, keys & mask, slack):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), number)), pa.array(home), pa.array(keys[rows].view(np.int64))], ["leaf", "home", "fingerprint"])

    placed = _saved(distinct.mapInArrow(place, "leaf long, home boolean, fingerprint long"), "leaves")
    sizes = placed.groupBy("leaf", "home").agg(F.count("*").alias("size"))
    number = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / block)).alias("number")
    blocks = placed.join(sizes, ["leaf", "home"]).groupBy("leaf", "home", number).agg(F.collect_list("fingerprint").alias("members"))

    def run(homes: pa.Array, members: pa.Array) -> pa.Array:
        found = [connect(*(x.values.to_numpy().view(np.uint64) for x in pair), bits) for pair in zip(homes, members, strict=True)]
        return pa.array([[{"node": a, "hub": b} for a, b in pairs] for pairs in found], pa.list_(pa.struct([("node", pa.int64()), ("hub", pa.int64())])))

    homes = blocks.where("home").select("leaf", F.col("number").alias("own"), F.col("members").alias("homes"))
    pairs = homes.join(blocks, "leaf").where("not home or own <= number").repartition("leaf", "own", "home", "number")
    return pairs.select(F.inline(F.arrow_udf(run, "array<struct<node: bigint, hub: bigint>>")("homes", "members")))


def components(documents: DataFrame, bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document, ``component_id`` being the smallest doc_id that links reach."""
    rows = _saved(fingerprints(documents), "fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = stars(links(classes.select("fingerprint"), bits)).toDF("fingerprint", "hub")
    classes = classes.join(reached, "fingerprint", "left").withColumn("hub", F.coalesce("hub", "fingerprint"))
    names = classes.groupBy("hub").agg(F.min("first").alias("component_id"))
    return rows.join(classes.join(names, "hub").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
