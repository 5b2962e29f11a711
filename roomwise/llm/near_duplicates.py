"""Near-duplicate documents by SetSketch registers and exact confirmation.

A document's set holds its distinct runs of ``SHINGLE`` words, A-Z lower-cased. A sketch of the set
keeps ``REGISTERS`` minima of hashes on a scale that is exponentially spaced and cut off at both ends,
so that a register fits 16 bits, sketches of parts can be merged, and similar sets agree in many
registers. Documents that agree in all registers of a band are candidates.

Documents with equal sets form one class, and only classes are compared:

1. In every bucket of a band, all members are compared with the class that shares most buckets with
   others. In a group of edited copies that is the original, or close to it, so one comparison each
   joins most of the group.
2. Buckets that still hold several components are swept block by block: all remaining pairs are
   estimated from their registers by maximum likelihood, and likely ones are compared, likeliest
   first, by the ``LEAST`` smallest shingle hashes of both. Two components that one pair joins are
   not compared again, so the pairs that leave a block grow with its components, not with the
   square of its size, even where thousands of copies are almost similar enough.

Every link is confirmed on the full sets. Large groups never meet in one task, and pairs within a
component that is known already are not formed.

Two sets of similarity 0.75 share no band with a probability of 3e-7. A text with fewer words than
``SHINGLE`` is one shingle; texts without words have an empty set and no links. Rows that repeat an
id keep a row each, and the smallest id of a component names it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm import words as W
from roomwise.llm.bloom import Filter
from roomwise.llm.components import stars
from roomwise.session import scratch_dir

SHINGLE = 5
BANDS, ROWS = 40, 4
BANDED = BANDS * ROWS
REGISTERS = 480
BASE, LEVELS = 1.001, 65_534
BLOCK = 256
MARGIN = 0.1
LEAST, LEAST_MARGIN = 1024, 7

_RNG = np.random.default_rng(75)
_FLIP = _RNG.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_TIMES = _RNG.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)

SKETCH = "struct<n_shingles: bigint, class: bigint, registers: binary>"
SETS = "struct<set: array<bigint>, least: binary>"


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and how many stand before each text."""
    hashes, first = W.word_hashes(data, offsets, W.FOLDED)
    n_words = np.diff(first)
    inside = np.flatnonzero(W.windows_within(first, SHINGLE))
    found, text = [W.windows(hashes, SHINGLE)[inside]], [np.searchsorted(first, inside, "right") - 1]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(n_words == size)
        found.append(W.windows(hashes[first[short][:, None] + np.arange(size)].ravel(), size)[::size] + np.uint64(size))
        text.append(short)
    found, text = np.concatenate(found), np.concatenate(text)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(offsets)))


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The register values [set, register] of non-empty sets that follow each other."""
    out = np.empty((len(first) - 1, REGISTERS), np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(REGISTERS):
        out[:, k] = np.minimum.reduceat((values ^ _FLIP[k]) * _TIMES[k], first[:-1])
    rate = -np.log1p(-(out + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(rate) / np.log(BASE)), 0, LEVELS + 1).astype("<u2")


def sketch(texts: pa.Array) -> pa.Array:
    """Size, class (equal for equal sets) and registers of every text; class and registers are null for empty sets."""
    data, offsets = W.text_bytes(texts)
    sizes, classes, sketches = [], [], []
    for a, b in W.groups(offsets):
        hashes, first = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        size = np.diff(first)
        sizes += size.tolist()
        full = size > 0
        if full.any():
            starts = np.append(first[:-1][full], len(hashes))
            total = np.add.reduceat(W.mix(hashes), starts[:-1])
            rows = iter(registers(hashes, starts))
            kinds = iter(W.mix(total + size[full].astype(np.uint64)).view(np.int64).tolist())
        sketches += [next(rows).tobytes() if f else None for f in full]
        classes += [next(kinds) if f else None for f in full]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(sketches, pa.binary())],
                                      names=["n_shingles", "class", "registers"])


def _count(members: np.ndarray) -> np.ndarray:
    """True entries of each row."""
    return np.bitwise_count(np.packbits(members, axis=1).view(np.uint32)).sum(axis=1, dtype=np.uint32)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of all pairs [a, b], given registers and set sizes."""
    more, less = np.empty((2, len(a), len(b)))
    for i, row in enumerate(a):
        more[i], less[i] = _count(row > b), _count(row < b)
    u = size_a[:, None] / (size_a[:, None] + size_b[None])
    v = 1 - u
    same = REGISTERS - more - less
    linear = u * u * (same + less) + v * v * (same + more)
    return (linear - np.sqrt(np.maximum(0, linear**2 - 4 * REGISTERS * same * (u * v) ** 2))) / (2 * REGISTERS * u * v)


def _band_key(rows: np.ndarray, band: np.ndarray) -> np.ndarray:
    """The key of ``ROWS`` registers (last axis) that stand in a band."""
    packed = (rows.astype(np.uint64) << (np.arange(ROWS, dtype=np.uint64) * np.uint64(16))).sum(axis=-1, dtype=np.uint64)
    return W.mix(packed ^ W.mix(band.astype(np.uint64) + np.uint64(1)))


def band_keys(sketches: pa.Array) -> pa.Array:
    """For each sketch one key a band."""
    rows = np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, REGISTERS)[:, :BANDED].reshape(-1, BANDS, ROWS)
    keys = _band_key(rows, np.arange(BANDS))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))


def may_link(a: np.ndarray, b: np.ndarray, percent: int) -> tuple[bool, bool]:
    """Whether two sets, given by their smallest hashes, may be linked, and whether that is certain.

    It is certain if neither set has more than ``LEAST`` hashes. If one has, the part of the union
    below both ends is a fair sample of it, and ``LEAST_MARGIN`` percent are five standard errors.
    """
    ends = [x[-1] for x in (a, b) if len(x) == LEAST]
    if ends:
        a, b = (x[: np.searchsorted(x, min(ends), "right")] for x in (a, b))
        percent -= LEAST_MARGIN
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common), not ends


def likely_pairs(percent: int) -> Callable[..., Column]:
    """For two blocks of a bucket: pairs of different components that may be similar enough.

    A pair that shares several buckets is compared in the first of its bands only, and components
    that a certain link joins are one from then on.
    """

    def parts(block: pa.Array) -> tuple[np.ndarray, ...]:
        columns = [block.field(c) for c in ("class", "hub", "n_shingles")]
        rows = np.frombuffer(b"".join(block.field("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
        return (*[c.to_numpy(zero_copy_only=False) for c in columns], rows)

    def candidates(key: int, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of likely pairs whose first shared band has this key, likeliest first."""
        (node_a, hub_a, size_a, rows_a), (node_b, hub_b, size_b, rows_b) = a, b
        likeness = similarity(rows_a, rows_b, size_a, size_b)
        near = likeness >= percent / 100 - MARGIN
        near &= hub_a[:, None] != hub_b[None]
        near &= 100 * np.minimum(size_a[:, None], size_b[None]) >= percent * np.maximum(size_a[:, None], size_b[None])
        if np.array_equal(node_a, node_b):
            near &= node_a[:, None] < node_b[None]
        i, j = np.nonzero(near)
        if not len(i):
            return i, j
        rows_a = rows_a[:, :BANDED].reshape(-1, BANDS, ROWS)
        band = (rows_a[i] == rows_b[:, :BANDED].reshape(-1, BANDS, ROWS)[j]).all(axis=2).argmax(axis=1)
        first = _band_key(rows_a[i, band], band).view(np.int64) == key
        i, j = i[first], j[first]
        order = np.argsort(-likeness[i, j], kind="stable")
        return i[order], j[order]

    def pairs(key: int, a: pa.Array, b: pa.Array) -> list[dict]:
        left, right = parts(a), parts(b)
        least_a, least_b = a.field("least"), b.field("least")
        joined: dict[int, int] = {}

        def component(hub: int) -> int:
            while hub in joined:
                hub = joined[hub]
            return hub

        out = []
        for i, j in zip(*candidates(key, left, right), strict=True):
            one, other = component(left[1][i]), component(right[1][j])
            if one == other:
                continue
            linked, certain = may_link(np.frombuffer(least_a[i].as_buffer(), "<u4"), np.frombuffer(least_b[j].as_buffer(), "<u4"), percent)
            if linked:
                out.append({"node": int(left[0][i]), "hub": int(right[0][j])})
            if linked and certain:
                joined[one] = other
        return out

    def run(keys: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [pairs(k.as_py(), a.values, b.values) for k, a, b in zip(keys, left, right, strict=True)]
        return pa.array(rows, pa.list_(pa.struct([("node", pa.int64()), ("hub", pa.int64())])))

    return F.arrow_udf(run, "array<struct<node: bigint, hub: bigint>>")


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of every text, sorted, and the upper halves of the ``LEAST`` smallest."""
    data, offsets = W.text_bytes(texts)
    parts = [shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in W.groups(offsets)]
    sizes = np.concatenate([np.diff(first) for _, first in parts]) if parts else []
    hashes = np.concatenate([h for h, _ in parts]) if parts else np.zeros(0, np.uint64)
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    upper = (hashes >> np.uint64(32)).astype("<u4")
    least = [upper[a : min(a + LEAST, b)].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64))), pa.array(least, pa.binary())],
                                      names=["set", "least"])


def _confirmed(percent: int) -> Column:
    """Whether two sets have at least ``percent`` of their union in common."""

    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(linked, "boolean")("set_a", "set_b")


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared scratch folder and read again, which cuts the lineage for good."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def grouped(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, version, n_shingles, hub) of every document; ``version`` is the hash of its text.

    Documents that links of at least ``percent`` connect share a ``hub``; it is null for empty sets.
    """
    rows = _saved(documents.select("doc_id", F.xxhash64("text").alias("version"), F.arrow_udf(sketch, SKETCH)("text").alias("s"))
                  .select("doc_id", "version", "s.*"), "sketches")
    full = rows.where("class is not null")
    classes = full.groupBy("class").agg(F.min(F.struct("doc_id", "version")).alias("of"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))

    buckets = classes.select("class", F.explode(F.arrow_udf(band_keys, "array<bigint>")("registers")).alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = _saved(buckets.join(sizes, "key"), "buckets")
    shared = _saved(buckets.groupBy("class").agg(F.sum("size").alias("shares")), "shares")
    members = buckets.join(shared, "class")
    pivots = members.groupBy("key").agg(F.max(F.struct("shares", "class")).alias("pivot"))
    pairs = (buckets.join(pivots, "key").select(F.col("class").alias("node"), F.col("pivot.class").alias("hub")).where("node <> hub")
             .select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct())

    chosen = classes.join(shared, "class", "left_semi").select("class", "of.*").toDF("class", "_doc", "_version")
    known = Filter.build(chosen.select(F.xxhash64("_doc", "_version")))
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text").where(known.passes(F.xxhash64("doc_id", "version")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    # The hint puts a shuffle between the filter and the sets, so that no task runs two Python workers side by side.
    sets = _saved(texts.join(chosen.hint("merge"), same).select("class", F.arrow_udf(shingle_sets, SETS)("text").alias("s")).select("class", "s.*").dropDuplicates(["class"]), "sets")

    def links(candidates: DataFrame) -> DataFrame:
        with_sets = (candidates.join(sets.select(F.col("class").alias("node"), F.col("set").alias("set_a")), "node")
                     .join(sets.select(F.col("class").alias("hub"), F.col("set").alias("set_b")), "hub"))
        return with_sets.where(_confirmed(percent)).select("node", "hub")

    def swept(reached: DataFrame) -> DataFrame:
        hubs = shared.select("class").join(reached.toDF("class", "hub"), "class", "left").select("class", F.coalesce("hub", "class").alias("hub"))
        placed = buckets.join(hubs, "class")
        mixed = placed.groupBy("key").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where("low <> high").select("key")
        # A pair was compared already if one of the two was the bucket's pivot, so buckets of two are done.
        compared = classes.select("class", "n_shingles", "registers").join(sets.select("class", "least"), "class")
        left = placed.where("size > 2").join(mixed, "key").join(compared, "class")
        blocks = (left.withColumn("block", F.pmod(F.xxhash64("class"), F.ceil(F.col("size") / BLOCK))).groupBy("key", "block")
                  .agg(F.collect_list(F.struct("class", "hub", "n_shingles", "registers", "least")).alias("members"), F.min("hub").alias("low"), F.max("hub").alias("high")))
        blocks = _saved(blocks, "blocks")
        others = blocks.toDF("key", "other", "others", "other_low", "other_high")
        # Two blocks within one and the same component have nothing left to link.
        return (blocks.join(others, "key").where("block <= other and least(low, other_low) <> greatest(high, other_high)")
                .select(F.inline(likely_pairs(percent)("key", "members", "others"))).distinct())

    reached = stars(links(pairs))
    reached = stars(reached.unionByName(links(swept(reached))))

    return (rows.join(reached.toDF("class", "hub"), "class", "left")
            .select("doc_id", "version", "n_shingles", F.coalesce("hub", "class").alias("hub")))


def components(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document, ``component_id`` being the smallest doc_id that links reach."""
    found = grouped(documents, percent)
    names = found.where("hub is not null").groupBy("hub").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "hub", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, and all documents without words.

    Rows with equal id and text are one document and stay together.
    """
    found = grouped(documents, percent)
    kept = found.where("hub is not null").groupBy("hub").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("first"))
    kept = kept.select("first.doc_id", "first.version").union(found.where("hub is null").select("doc_id", "version")).distinct().toDF("_doc", "_version")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_version"))
    return documents.join(kept, same, "left_semi")
