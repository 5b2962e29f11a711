"""Phrases whose words belong together, mined by sorting suffixes of the text.

A text is cut into pieces at punctuation and line ends, and each word of a piece starts a suffix of up
to ``DEPTH`` words. The suffixes are routed to buckets by their leading words: by the first word, or, as
long as the words are so frequent that they would overfill a bucket, by further ones. In its bucket a
multikey three-way quicksort splits the suffixes around a pivot word, position after position. The part
that equals the pivot is a phrase, its size the phrase's count, and only parts of at least ``min_count``
suffixes are sorted further. Counts of phrases whose leading words spread over buckets are added up.

Suffixes travel as 64-bit word hashes that include the language, with equal ones of a task added up
first; the words themselves are joined back at the end. So a very common phrase costs each task one row,
and a bucket holds about ``BUCKET`` suffixes whatever the size of the corpus.

A phrase is scored at its weakest cut: ``n`` of the whole over the counts of its two parts. Phrases
that nearly always stand inside a longer one are left out.

Null texts are empty, and documents without a language are one language, ``und``. Repeated rows count
again. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise.llm import words as W
from roomwise.llm.term_counts import LOWER, count_terms
from roomwise.session import scratch_dir

DEPTH = 4
BUCKET = 1 << 20
#: A-Z as lower case, and every character that ends a piece as a line end.
PIECES = LOWER.translate(bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9))
_PIECES = np.frombuffer(PIECES, np.uint8)
PHRASES = "words array<long>, n long"


def codes(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word, never 0, and the number of the piece that it stands in."""
    hashes, first = W.word_hashes(data, offsets)
    text = np.repeat(np.arange(len(languages)), np.diff(first))
    starts, _ = W.word_spans(data, offsets)
    piece = np.cumsum(data == 10)[starts] + text
    return np.maximum(W.mix(hashes ^ languages[text]), np.uint64(1)), piece


def add_up(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes [position, suffix] in order, and the sum of their counts."""
    order = np.lexsort(suffixes[::-1])
    suffixes = suffixes[:, order]
    new = np.ones(len(order), bool)
    new[1:] = (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return suffixes[:, first], np.add.reduceat(counts[order], first) if len(first) else counts


def is_hot(words: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Which words are among the sorted codes ``hot``."""
    return hot[np.minimum(np.searchsorted(hot, words), len(hot) - 1)] == words if len(hot) else np.zeros(len(words), bool)


def routes(suffixes: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """A hash of each suffix's leading words, up to the first that is not hot."""
    route, on = W.mix(suffixes[0]), is_hot(suffixes[0], hot)
    for words in suffixes[1:]:
        on = np.flatnonzero(on) if on.dtype == bool else on
        route[on] = W.mix(route[on] ^ words[on])
        on = on[is_hot(words[on], hot)]
    return route


def mine(suffixes: np.ndarray, counts: np.ndarray, min_count: int) -> Iterator[tuple[list[int], int]]:
    """Every phrase of 2 words or more that starts at least ``min_count`` suffixes, by multikey three-way quicksort."""
    ahead = [(np.arange(len(counts)), 0)]
    while ahead:
        rows, position = ahead.pop()
        words = suffixes[position, rows]
        pivot = words[len(words) // 2]
        less, equal = words < pivot, words == pivot
        for part, at in ((rows[less], position), (rows[~(less | equal)], position), (rows[equal], position + 1)):
            if len(part) == 0 or (n := int(counts[part].sum())) < min_count:
                continue
            if at > position:
                if not pivot:  # the suffixes end here
                    continue
                if at > 1:
                    yield suffixes[:at, part[0]].view(np.int64).tolist(), n
            if at < len(suffixes):
                ahead.append((part, at))


def _routed(documents: DataFrame, hot: np.ndarray, buckets: int) -> DataFrame:
    """(bucket, block): suffixes of two words or more and their counts, packed by bucket."""

    def pack(parts: list[np.ndarray]) -> pa.RecordBatch:
        suffixes = np.concatenate(parts, axis=1)
        suffixes, counts = add_up(suffixes, np.ones(suffixes.shape[1], np.uint64))
        bucket = (routes(suffixes, hot) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        packed, numbers = np.vstack([suffixes, counts])[:, order], bucket[order]
        cuts = np.flatnonzero(np.diff(numbers, prepend=-1))
        blocks = [packed[:, a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(numbers)], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(numbers[cuts]), pa.array(blocks, pa.binary())], ["bucket", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            languages = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            data, offsets = W.text_bytes(batch.column(1))
            for a, b in W.groups(offsets):
                words, piece = codes(_PIECES[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a], languages[a:b])
                for at in range(0, len(words), BUCKET):
                    n = min(BUCKET, len(words) - at)
                    suffixes = np.zeros((DEPTH, n), np.uint64)
                    for k in range(DEPTH):
                        following = words[at + k : at + k + n]
                        same = piece[at + k : at + k + n] == piece[at : at + len(following)]
                        suffixes[k, : len(following)] = following * same
                    parts.append(suffixes[:, suffixes[1] != 0])
                    held += parts[-1].shape[1]
                    if held >= BUCKET:
                        yield pack(parts)
                        parts, held = [], 0
        if held:
            yield pack(parts)

    return documents.select(F.xxhash64("lang"), "text").mapInArrow(run, "bucket long, block binary")


def phrases(documents: DataFrame, hot: np.ndarray, n_words: int, min_count: int) -> DataFrame:
    """(words, n) of every phrase of 2 to ``DEPTH`` words with at least ``min_count`` occurrences, as codes."""

    def table(found: list[tuple[list[int], int]]) -> pa.Table:
        return pa.table([pa.array([w for w, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())], ["words", "n"])

    def run(blocks: pa.Table) -> pa.Table:
        packed = np.concatenate([np.frombuffer(b.as_buffer(), np.uint64).reshape(DEPTH + 1, -1) for b in blocks["block"]], axis=1)
        suffixes, counts = packed[:DEPTH], packed[DEPTH].astype(np.int64)
        hottest = is_hot(suffixes[0], hot)
        # Phrases of hot words only are spread over buckets unless they have full length: count them all.
        out, spread = [], set()
        for size in range(2, DEPTH):
            hottest = hottest & is_hot(suffixes[size - 1], hot)
            some, n = add_up(suffixes[:size, hottest], counts[hottest])
            out += list(zip(some.view(np.int64).T.tolist(), n.tolist(), strict=True))
        spread = {tuple(w) for w, _ in out}
        return table(out + [(w, n) for w, n in mine(suffixes, counts, min_count) if tuple(w) not in spread])

    found = _routed(documents, hot, max(1, n_words // BUCKET)).groupBy("bucket").applyInArrow(run, PHRASES)
    return found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def collocations(documents: DataFrame, min_count: int = 30, within: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words of the language, and
    ``score`` is 2,000,000 * a / (l + r), rounded down. Phrases are dropped if a longer one has ``within`` percent
    of their occurrences.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def saved(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def code(languages: pa.Array, terms: pa.Array) -> pa.Array:
        data, offsets = W.text_bytes(terms)
        return pa.array(codes(data, offsets, languages.to_numpy(zero_copy_only=False).view(np.uint64))[0].view(np.int64))

    vocabulary = saved(count_terms(texts, ["lang"], PIECES).select("lang", "term", "n", F.arrow_udf(code, "long")(F.xxhash64("lang"), "term").alias("code")), "vocabulary")
    languages = vocabulary.groupBy("lang").agg(F.sum("n").alias("n_words"))
    n_words = languages.agg(F.sum("n_words")).first()[0] or 0
    # At most four words for each bucket's worth of text.
    hot = np.sort(vocabulary.where(F.col("n") > BUCKET // 4).select("code").toArrow()["code"].to_numpy().view(np.uint64))
    found = saved(phrases(texts, hot, n_words, min_count), "phrases")

    parts = found.unionByName(vocabulary.where(F.col("n") >= min_count).select(F.array("code").alias("words"), "n"))
    longer = found.select("n", F.explode(F.expr(f"""flatten(transform(sequence(2, {DEPTH} - 1), size -> filter(
        transform(sequence(1, {DEPTH}), start -> slice(words, start, size)), part -> size(part) = size and size < size(words))))""")).alias("words"))
    held = longer.groupBy("words").agg(F.max("n").alias("most"))
    kept = found.join(held, "words", "left").where(F.col("most").isNull() | (100 * F.col("most") < within * F.col("n"))).select("words", F.col("n").alias("a"))

    cuts = kept.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr(f"slice(words, k + 1, {DEPTH})").alias("right"))
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))").alias("score")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("words", "a", "cut.score", "cut.l", "cut.r")

    spelled = scored.select("*", F.posexplode("words").alias("at", "code")).join(vocabulary.select("code", "lang", "term"), "code")
    spelled = spelled.groupBy("words", "lang", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "term"))).alias("terms"))
    spelled = spelled.select("lang", F.array_join("terms.term", " ").alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
