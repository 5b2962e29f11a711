"""Quality rules: an isolation forest over rule statistics finds anomalous documents.

Every document gets counts that simple quality rules use (words, symbols, repeated lines,
repeated eight-word windows). Hard limits reject the clear cases. For the rest, trees of
random splits are grown over documents labelled good; a document that random splits isolate
after few steps is unlike them. The path length below which a document is rejected is
calibrated on labelled rows of both kinds.

The forest is fitted on at most ``sample_rows`` labelled documents, chosen by a hash of their
id; everything else covers all rows. Null and empty texts have no words and fail the base
rules. Repeated ids and extra columns do not matter: a verdict depends on the text alone.
Without labelled rows of both kinds only the base rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm import words as W

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPE = ["n_upper", "n_letters", "n_marks", "n_distinct", "n_lines"]
SCHEMA = "struct<" + ", ".join(f"{c}: bigint" for c in BASE + SHAPE) + ">"
WINDOW = 8

_ONE = np.ones(256, np.int64)


def _class(members: bytes) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(members)] = 1
    return out


_SYMBOLS = _class(b"#*$%&|<>")
_MARKS = _class(b"!?;:=~^_@\\/+{}[]()\"")
_UPPER = _class(bytes(range(65, 91)))
_LETTERS = _class(bytes(range(65, 91)) + bytes(range(97, 123)))
_CHARS = _ONE - _class(bytes(range(0x80, 0xC0))) - W.WHITE


def _per_text(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(weights[data], out=sums[1:])
    return np.diff(sums[offsets])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal one anywhere."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Different keys of each text; ``keys`` already differ between texts."""
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text[first], minlength=n)


def statistics(texts: pa.Array) -> pa.Array:
    """Rule statistics of every text, as one struct per row."""
    data, offsets = W.text_bytes(texts)
    parts = [_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in W.groups(offsets)]
    names = BASE + SHAPE
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(names), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=names)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    hashes, first = W.word_hashes(data, offsets)
    n_words = np.diff(first)
    text = np.repeat(np.arange(n), n_words)
    salt = W.mix(np.arange(1, n + 1, dtype=np.uint64))

    covered = np.zeros(len(hashes) + 1, np.int64)
    inside = np.flatnonzero(W.windows_within(first, WINDOW))
    again = inside[_repeats(W.windows(hashes, WINDOW)[inside] ^ salt[text[inside]])]
    covered[again] += 1
    covered[again + WINDOW] -= 1
    repeated = np.bincount(text, weights=np.cumsum(covered)[:-1] > 0, minlength=n).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
    worded = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~W.WHITE[data], out=worded[1:])
    filled = worded[ends] > worded[starts]
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(offsets, starts, "right") - 1
    lines = np.bincount(owner, minlength=n)
    distinct_lines = _distinct(W.spans_hash(data, starts, ends, W.EXACT) ^ salt[owner], owner, n)

    totals = [_per_text(data, offsets, x) for x in (_CHARS, _SYMBOLS, _UPPER, _LETTERS, _MARKS)]
    return np.stack([n_words, totals[0], totals[1], lines - distinct_lines, repeated, totals[2], totals[3], totals[4],
                     _distinct(hashes ^ salt[text], text, n), lines]).astype(np.int64)


def rule_statistics(text: Column | str) -> Column:
    """The statistics of a text column, computed in Arrow batches.

    Filters on them stay behind their computation; Spark would otherwise repeat it for the filter.
    """
    return F.arrow_udf(statistics, SCHEMA).asNondeterministic()(text)


def base_failed(rules: str) -> Column:
    """The hard limits: under 20 words, or over 30 % of the words in repeated windows."""
    return (F.col(f"{rules}.n_words") < 20) | (100 * F.col(f"{rules}.n_repeat_words") > 30 * F.col(f"{rules}.n_words"))


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """Shares that do not depend on a text's length, one row per document."""
    s = {k: np.asarray(v, float) for k, v in s.items()}
    words, lines, letters = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1), np.maximum(s["n_letters"], 1)
    return np.stack([
        np.minimum(s["word_chars"] / words, 40), s["n_symbols"] / words, s["n_dup_lines"] / lines,
        s["n_repeat_words"] / words, s["n_upper"] / letters, s["n_marks"] / words,
    ], axis=1)


@dataclass
class IsolationForest:
    """Trees as arrays [tree, node]: the children of node i are 2 i + 1 and 2 i + 2.

    Splits fall anywhere within a margin around a node's range, so that a value beyond
    everything seen in training is cut off early instead of following the nearest edge.
    """

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, trees: int = 200, rows: int = 256, margin: float = 0.5, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        height = int(np.ceil(np.log2(max(2, min(rows, len(x))))))
        size = 2 ** (height + 1) - 1
        feature, cut, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        spread = np.ptp(x, axis=0) if len(x) else np.zeros(x.shape[1])
        for t in range(trees):
            todo = [(0, 0, x[rng.permutation(len(x))[:rows]])]
            while todo:
                node, level, part = todo.pop()
                if level == height or len(part) < 2:
                    depth[t, node] = level + _expected(len(part))
                    continue
                f = int(rng.integers(x.shape[1]))
                low, high = part[:, f].min(), part[:, f].max()
                room = margin * max(high - low, 0.05 * spread[f], 1e-3)
                c = rng.uniform(low - room, high + room)
                feature[t, node], cut[t, node] = f, c
                left = part[:, f] < c
                todo += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(feature, cut, depth)

    def path_length(self, x: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row; small for anomalies."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth, strict=True):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                right = x[rows, feature[node]] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return total / len(self.feature)


def _expected(n: int) -> float:
    """Mean depth of an unsuccessful search among n rows: what a leaf would still add."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class Model:
    forest: IsolationForest
    threshold: float

    def keeps(self, s: dict[str, np.ndarray]) -> np.ndarray:
        return self.forest.path_length(features(s)) >= self.threshold


def calibrate(length: np.ndarray, good: np.ndarray) -> float:
    """The path length that separates the labels best, weighing both kinds alike; ties keep more rows."""
    cuts = np.unique(length)
    kept_good = 1 - np.searchsorted(np.sort(length[good]), cuts) / max(1, good.sum())
    dropped_bad = np.searchsorted(np.sort(length[~good]), cuts) / max(1, (~good).sum())
    best = int(np.argmax(kept_good + dropped_bad))
    below = cuts[best - 1] if best else cuts[best]
    return float((below + cuts[best]) / 2)


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Model | None:
    """Fit on at most ``sample_rows`` labelled documents (quality 1: good, 0: bad); None without both kinds.

    The sample is a bounded number of ids, small enough to be sent to every task.
    """
    sample = (labels.select(F.col("doc_id").alias("id"), "quality").dropna().groupBy("id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    rows = (documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
            .select("quality", rule_statistics("text").alias("rules")).where(~base_failed("rules"))
            .select("quality", "rules.*").orderBy(*BASE, *SHAPE, "quality").limit(2 * sample_rows).toArrow())
    s = {c: rows[c].to_numpy() for c in BASE + SHAPE}
    good = rows["quality"].to_numpy().astype(int) == 1
    if good.all() or not good.any():
        return None
    x = features(s)
    forest = IsolationForest.fit(x[good])
    return Model(forest, calibrate(forest.path_length(x), good))


def verdicts(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add ``rules`` (struct of statistics), ``base_failed`` and ``kept`` to all rows, in place of columns of these names."""

    def keeps(rules: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.ones(len(rules), bool))
        return pa.array(model.keeps({c: rules.field(c).to_numpy(zero_copy_only=False) for c in BASE + SHAPE}))

    judged = documents.withColumn("rules", rule_statistics("text")).withColumn("base_failed", base_failed("rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.arrow_udf(keeps, "boolean")("rules"))


def good(documents: DataFrame, model: Model | None) -> DataFrame:
    """The documents that the verdicts keep, with their own columns.

    Only the verdict comes back from Python, so each text is held once.
    """

    def keeps(texts: pa.Array) -> pa.Array:
        rules = statistics(texts)
        s = {c: rules.field(c).to_numpy() for c in BASE + SHAPE}
        failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
        return pa.array(~failed if model is None else ~failed & model.keeps(s))

    return documents.where(F.arrow_udf(keeps, "boolean")("text"))
