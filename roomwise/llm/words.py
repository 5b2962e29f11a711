"""Words of whole text batches as 64-bit hashes, computed with numpy on Arrow's own bytes.

A word is a run of bytes other than ASCII white space. Its hash is a polynomial in its bytes
taken from prefix sums, so a batch costs a few vector operations however many words it has.
All functions accept nulls (no words) and texts of any length; memory is bounded by working
through ``BLOCK`` bytes at a time, cut at white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
SPACE = re.compile(rb"[ \t-\r]")

_RNG = np.random.default_rng(20240131)
EXACT = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
LETTERS = FOLDED.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), BLOCK + 1)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offsets at which each starts and ends (nulls are empty)."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def groups(offsets: np.ndarray, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts [first, end) of at most ``most`` bytes together; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end
        first = end


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end) of a block, equal for equal contents wherever they stand.

    Bytes whose code is 0 are left out, as if they were not there.
    """
    if len(data) < len(_UP):
        up, down = _UP, _DOWN
    else:  # one word longer than a block
        up, down = _powers(int(_BASE), len(data) + 1), _powers(pow(int(_BASE), -1, 1 << 64), len(data) + 1)
    values, sums = codes[data], np.zeros(len(data) + 1, np.uint64)
    if codes.all():
        np.cumsum(values * up[: len(data)], out=sums[1:])
    else:
        place = np.append(0, np.cumsum(values != 0))
        np.cumsum(values * up[place[:-1]], out=sums[1:])
        sums, starts, ends = (sums[ends] - sums[starts]) * down[place[starts]], place[starts], place[ends]
        return mix(sums + (ends - starts).astype(np.uint64))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start and end; no word crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = inside[:-1], inside[1:]
    return np.flatnonzero(after & (cut | ~before)), np.flatnonzero(before & (cut | ~after))


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words stand before each text (one entry more than texts).

    ``codes`` says which bytes are equal: ``EXACT``, ``FOLDED`` (A-Z as a-z) or ``LETTERS`` (that, without ASCII punctuation).
    """
    starts, ends = word_spans(data, offsets)
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        at = starts[k]
        end = max(k + 1, int(np.searchsorted(ends, at + BLOCK, "right")))
        out[k:end] = spans_hash(data[at : ends[end - 1]], starts[k:end] - at, ends[k:end] - at, codes)
        k = end
    return out, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; entry i covers words i to i + size - 1."""
    n = max(0, len(hashes) - size + 1)
    return in_a_row([hashes[k : k + n] for k in range(size)])


def in_a_row(words: Sequence[np.ndarray]) -> np.ndarray:
    """The same hashes from all first words, all second words and so on."""
    out = np.zeros(len(words[0]), np.uint64)
    for word in words:
        out *= _BASE
        out += word
    return mix(out)


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``windows`` lie inside one text, given the word counts before each text."""
    n = max(0, int(first[-1]) - size + 1)
    last = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + size <= last


def segments(text: bytes, most: int = BLOCK) -> Iterator[bytes]:
    """A text in parts of about ``most`` bytes that are cut before white space, so that no word is split."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + most)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
