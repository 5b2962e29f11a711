"""A blocked Bloom filter that Spark builds and every task probes.

Each key sets one bit in each of the eight 64-bit words of a single block, so a probe touches one
cache line. The filter is sized by its number of keys up to ``most_bytes``; with more keys it lets
more strangers pass but never loses a member, so an exact join has to follow. That bound is what
makes it safe to send to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
_SALTS = np.array([0x47B6137B44974D91, 0x8824AD5BA2B7289D, 0x705495C72DF1424B, 0x9EFC49475C6BFB31, 0x5C6BFB31705495C7,
                   0xA2B7289D47B6137B, 0x2DF1424B8824AD5B, 0x449740E59EFC4947], np.uint64) | np.uint64(1)


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The eight word positions and masks of every hash."""
    keys = hashes.view(np.uint64)
    first = (keys % np.uint64(blocks)).astype(np.int64) * WORDS
    masks = np.uint64(1) << ((keys[:, None] * _SALTS) >> np.uint64(58))
    return first[:, None] + np.arange(WORDS), masks


class Filter:
    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def build(cls, hashes: DataFrame, most_bytes: int = 16 << 20) -> Filter:
        """A filter of the 64-bit hashes in the first column; Spark combines the bits of equal words."""
        hashes = hashes.toDF("hash")
        blocks = int(min(max(1, hashes.count() // 12), most_bytes // (8 * WORDS)))

        def bits(keys: pa.Array) -> pa.Array:
            at, masks = _bits(keys.to_numpy(zero_copy_only=False), blocks)
            rows = pa.StructArray.from_arrays([pa.array(at.ravel()), pa.array(masks.view(np.int64).ravel())], names=["word", "mask"])
            return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * WORDS), rows)

        spread = hashes.select(F.inline(F.arrow_udf(bits, "array<struct<word: bigint, mask: bigint>>")("hash")))
        found = spread.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
        words = np.zeros(blocks * WORDS, np.uint64)
        words[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that were never added."""
        at, masks = _bits(np.ascontiguousarray(hashes), len(self.words) // WORDS)
        return ((self.words[at] & masks) != 0).all(axis=1)

    def passes(self, key_hash: Column) -> Column:
        """The same for a column of 64-bit hashes."""

        def probe(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy(zero_copy_only=False)))

        return F.arrow_udf(probe, "boolean")(key_hash)
