"""Byte-level BPE by walking the trie of distinct words once.

The last token of a prefix decides everything about its encoding: whatever stands before that
token is encoded as if it stood alone. So the distinct words of a batch are visited in the depth-first
order of their trie, each trie node gets the last token of its prefix from the nodes above it,
and words that share a prefix share the work done for it. Reading last tokens backwards from a
word's end gives its ids. Every task does this for the words it has not seen before; ids are then
spread over all places where a word stands.

Null texts encode to no ids; whole texts are encoded however long they are. Decoding joins the
bytes of all ids, special tokens included, and replaces byte sequences that are not UTF-8.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roomwise.llm.pieces import Encoder, gather

REMEMBERED = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself, or one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        alphabet = byte_alphabet()
        ids = file["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.token = {i: bytes(alphabet[c] for c in t) for t, i in ids.items() if t not in self.specials}
        self.token |= {i: t.encode() for t, i in self.specials.items()}
        self.id = {self.token[i]: i for t, i in ids.items() if t not in self.specials}
        self.longest = max(map(len, self.id))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.stays: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids by the defining procedure: join the neighbours of the best rank until none can be joined."""
        ids = [self.id[data[i : i + 1]] for i in range(len(data))]
        while len(ids) > 1:
            ranked = [(*self.merges[p], i) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.merges]
            if not ranked:
                break
            _, joined, at = min(ranked, key=lambda r: (r[0], r[2]))
            ids[at : at + 2] = [joined]
        return ids

    def last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of word[:end], given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.id.get(word[start:end])
            if token is None:
                continue
            if self._whole(token, word[:end]) if start == 0 else self._neighbours(last[start - 1], token):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def _whole(self, token: int, data: bytes) -> bool:
        """Whether merging reaches a token that spells the whole prefix; a few tokens are never reached."""
        return self._lasting((token, -1), data, [token])

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged from scratch."""
        return self._lasting((left, right), self.token[left] + self.token[right], [left, right])

    def _lasting(self, key: tuple[int, int], data: bytes, ids: list[int]) -> bool:
        if (known := self.stays.get(key)) is None:
            if len(self.stays) >= REMEMBERED:
                self.stays.clear()
            known = self.stays[key] = self.merge(data) == ids
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words, in their order; words that are special tokens get their own id."""
        out: dict[str, list[int]] = {w: [self.specials[w]] for w in words if w in self.specials}
        before, last = b"", []
        for data, word in sorted((w.encode(), w) for w in words if w not in out):
            shared = 0
            while shared < len(before) and shared < len(data) and before[shared] == data[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(data) + 1):
                last.append(self.last_token(data, end, last))
            ids, end = [], len(data)
            while end:
                ids.append(last[end - 1])
                end -= len(self.token[ids[-1]])
            out[word], before = ids[::-1], data
        return [out[w] for w in words]


def table(entries: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings by id as one array, with the offset of each."""
    strings = [entries.get(i, b"") for i in range(max(entries) + 1)]
    return np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])


class Codec:
    """Encodes and decodes Arrow arrays of texts; one for each Python process and tokenizer file."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.encoder = Encoder(self.vocabulary.encode_words, self.vocabulary.specials)
        self.bytes = table(self.vocabulary.token)

    def encode(self, texts: pa.Array):
        """For groups of consecutive texts: all ids, and the number of ids of each text."""
        return self.encoder.encode(texts.to_pylist())

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts whose ids follow each other in ``ids``."""
        joined, before = gather(*self.bytes, ids)
        joined, ends = joined.tobytes(), before[np.append(0, np.cumsum(counts))].tolist()
        return [joined[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


@cache
def codec(path: str) -> Codec:
    return Codec(path)


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids of a text column as array<int>; ``tokenizer`` is a file that every executor can read."""

    def ids(texts: pa.Array) -> pa.Array:
        groups = list(codec(tokenizer).encode(texts))
        counts = np.concatenate([n for _, n in groups]) if groups else []
        values = np.concatenate([i for i, _ in groups]) if groups else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of an array<int> column; null for null."""

    def texts(lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().fill_null(0).to_numpy()
        decoded = codec(tokenizer).decode(lists.flatten().to_numpy(), counts)
        return pa.array([None if x is None else t for x, t in zip(lists.value_lengths().to_pylist(), decoded, strict=True)], pa.string())

    return F.arrow_udf(texts, "string")(ids)


@cache
def decimals(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Every id of a tokenizer file in decimal, with a comma after it."""
    return table({i: b"%d," % i for i in codec(path).vocabulary.token})
