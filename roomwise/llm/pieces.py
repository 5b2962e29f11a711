"""Cut text batches into the pieces that a byte-level BPE vocabulary encodes one by one.

The vocabulary's split rule separates words, numbers, punctuation and white space, with one
leading space attached to what follows and English contractions cut off. It looks at character
classes only, so numpy can apply it to a whole batch. Equal pieces are encoded once and their ids
spread over all places where the piece stands. Strings of special tokens, such as an end-of-text
mark, stand for their own id wherever they occur in a text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import regex

from roomwise.llm import words as W

CHARS = 1 << 18
CACHED = 2_000_000
LETTER, NUMBER, OTHER, WHITE, SPACE = 1, 2, 3, 4, 5
_HASH = np.random.default_rng(50257).integers(1, 1 << 63, 1 << 16, dtype=np.uint64)


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    for low in range(0, 0x110000, 0x10000):
        block = "".join(map(chr, range(low, low + 0x10000)))
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
            out[[low + m.start() for m in regex.finditer(pattern, block)]] = kind
    out[0x20] = SPACE
    return out


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which pieces start; the texts between ``offsets`` do not affect each other."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    white = kind >= WHITE
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    first = edge[:-1]
    start = first.copy()
    start[1:] |= ~white[1:] & (kind[:-1] != SPACE) & (kind[1:] != kind[:-1])
    start[1:] |= white[1:] & ~white[:-1]
    # The last of several white characters belongs to what follows, or stands alone.
    follows = np.zeros(n, bool)
    follows[:-1] = ~white[1:] & ~edge[1:-1]
    start |= white & follows
    # Contractions: ' opens a piece of its own unless punctuation or a space leads up to it.
    for at in np.flatnonzero((codes == 0x27) & start & ~(kind == SPACE)):
        end = int(offsets[np.searchsorted(offsets, at, "right")])
        tail = codes[at + 1 : min(at + 3, end)].tobytes().decode("utf-32-le")
        size = 1 if tail[:1] in {"s", "t", "m", "d"} else 2 if tail in ("re", "ve", "ll") else 0
        if size:
            start[at + 1 : at + 1 + size] = False
            if at + 1 + size < end:
                start[at + 1 + size] = True
    return np.flatnonzero(start)


def piece_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the pieces between consecutive starts."""
    n = len(codes)
    up, down = (W._UP, W._DOWN) if n < len(W._UP) else (W._powers(int(W._BASE), n + 1), W._powers(pow(int(W._BASE), -1, 1 << 64), n + 1))
    values = _HASH[codes & np.uint32(0xFFFF)] + (codes >> np.uint32(16)).astype(np.uint64) * _HASH[1]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    ends = np.append(starts[1:], n)
    return W.mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Encoder:
    """Encodes texts with ``encode_pieces``, a function from distinct pieces to their id lists.

    Known pieces are kept up to ``CACHED``; beyond that the memory is emptied and filled anew. They
    stand in a hash table of arrays, so that all pieces of a group of texts are looked up at once.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], specials: dict[str, int]):
        self.encode_pieces, self.specials = encode_pieces, specials
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        self._forget()

    def _forget(self) -> None:
        self.known = self.used = 0
        self.keys, self.spans = np.zeros(1 << 16, np.uint64), np.zeros((1 << 16, 2), np.int64)
        self.ids = np.zeros(1 << 18, np.int32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands in the table, or the free place where it would; no hash is 0."""
        most = len(self.keys) - 1
        at = (hashes & np.uint64(most)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            there = self.keys[at[left]]
            left = left[(there != hashes[left]) & (there != 0)]
            at[left] = (at[left] + 1) & most
        return at

    def _enter(self, hashes: np.ndarray, spans: np.ndarray) -> None:
        """Put distinct new hashes into the table; of those that want the same free place, one gets it and the others look on."""
        while len(hashes):
            at = self._find(hashes)
            self.keys[at] = hashes
            placed = self.keys[at] == hashes
            self.spans[at[placed]] = spans[placed]
            hashes, spans = hashes[~placed], spans[~placed]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        new = self.encode_pieces(pieces)
        counts = np.fromiter(map(len, new), np.int64, len(new))
        ends = self.used + np.cumsum(counts)
        if ends[-1] > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(ends[-1], np.int32))
        self.ids[self.used : ends[-1]] = np.fromiter(chain.from_iterable(new), np.int32, ends[-1] - self.used)
        self.known, self.used = self.known + len(new), int(ends[-1])
        if 2 * self.known > len(self.keys):
            size, full = 1 << (2 * self.known).bit_length(), self.keys != 0
            keys, spans = self.keys[full], self.spans[full]
            self.keys, self.spans = np.zeros(size, np.uint64), np.zeros((size, 2), np.int64)
            self._enter(keys, spans)
        self._enter(hashes, np.stack([ends - counts, counts], axis=1))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of consecutive texts: all their ids, and the number of ids of each text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= CHARS:
                yield self._encode(group)
                group, size = [], 0
        if group:
            yield self._encode(group)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole, offsets = "".join(texts), np.cumsum([0, *map(len, texts)])
        codes = code_points(whole)
        bounds, marks = offsets, []
        if self.special and any(s in t for s in self.specials for t in texts):
            marks = [(a + m.start(), a + m.end()) for t, a in zip(texts, offsets.tolist(), strict=False) for m in self.special.finditer(t)]
            bounds = np.union1d(offsets, np.array(marks).ravel())
        starts = piece_starts(codes, bounds)
        for a, b in marks:
            starts = starts[(starts <= a) | (starts >= b)]
        hashes = np.maximum(piece_hashes(codes, starts), np.uint64(1))
        if self.known > CACHED:
            self._forget()
        places = self._find(hashes)
        new = np.flatnonzero(self.keys[places] != hashes)
        if len(new):
            distinct, where = np.unique(hashes[new], return_index=True)
            where = new[where]
            begin, end = starts[where].tolist(), np.append(starts, len(codes))[where + 1].tolist()
            self._learn(distinct, [whole[a:b] for a, b in zip(begin, end, strict=True)])
            places = self._find(hashes)
        begins, counts = self.spans[places].T
        before = np.append(0, np.cumsum(counts))
        ids = self.ids[np.repeat(begins - before[:-1], counts) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, offsets)])


@cache
def special_tokens(path: str) -> dict[str, int]:
    """Special tokens of a tokenizer file and their ids."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def gather(table: np.ndarray, at: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the table entries of all ids: the bytes, and the offset of each id's bytes."""
    counts = at[ids + 1] - at[ids]
    before = np.append(0, np.cumsum(counts))
    return table[np.repeat(at[ids] - before[:-1], counts) + np.arange(before[-1])], before
