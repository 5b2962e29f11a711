"""Find benchmark questions in training documents, also with other numbers, names and units.

Every run of ``WINDOW`` words is hashed, without punctuation and case, and joined with those of the
benchmark; this finds copies. For questions with new values, texts are also reduced to templates,
with typed placeholders for numbers, for names (capitalised words inside a sentence) and for units
after a number. A word that opens a sentence, and has a capital inside a sentence of the same text
too, may be a name or not, so its windows are hashed both ways. A Bloom filter of the benchmark's
windows keeps all others out of the shuffle. Matching windows are then grouped by how
far document and question are shifted against each other. Within a group, windows with the
question's own values count in any case. In all others a value of the question has to stand for one
and the same value of the document, the one that most windows have for it; windows that conflict
with that are left out. This tells a question asked again with new values from mere likeness.

Null and empty texts hold nothing. A question with fewer than ``WINDOW`` words is one window as a
whole, and only copies of it are found; if it is a single word, every text with that word holds it.
Rows that repeat an id are judged one by one; a document is reported if any of them holds a question.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm import words as W
from roomwise.llm.bloom import Filter
from roomwise.session import scratch_dir

WINDOW = 8
LITERALS = 4
NUMBER, NAME, UNIT = np.array([0xA11CE5, 0xB0B0B0, 0xC0FFEE], np.uint64)
# Units of length, weight, volume, time, money, temperature, data and share.
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms kilograms ton tons tonne tonnes oz ounce "
         "ounces lb lbs pound pounds ml l liter liters litre litres cup cups gallon gallons ms s sec second seconds min minute minutes h hr hour hours "
         "day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp rupees yen c f k celsius fahrenheit degree degrees "
         "kb mb gb tb percent pct mph kmh kph hz w kw kwh v").split()
FOUND = "window long, length int, place int, steady boolean, slots array<bigint>"


def _unit_hashes() -> np.ndarray:
    data, offsets = W.text_bytes(pa.array([" ".join(UNITS)]))
    return np.unique(W.word_hashes(data, offsets, W.LETTERS)[0])


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words, their template words, which of them have a placeholder, which may be names as well, and the words before each text."""
    starts, ends = W.word_spans(data, offsets)
    values, first = W.word_hashes(data, offsets, W.LETTERS)

    def holds(members: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(members[data], dtype=np.int32))
        return sums[ends] > sums[starts]

    table = np.zeros((4, 256), bool)
    table[0, 48:58] = table[1, 65:91] = table[2, 97:123] = True
    table[3] = W.LETTERS != 0
    number, worded = holds(table[0]), holds(table[3])
    capital = table[1][data[starts]] & (ends - starts > 1)
    capital[capital] = ~table[1][data[starts[capital] + 1]]
    opens = np.ones(len(starts), bool)
    opens[1:] = np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?:;\"", np.uint8))
    opens[first[:-1][first[:-1] < len(starts)]] = True
    breaks = np.append(0, np.cumsum(data == 10))
    opens[1:] |= breaks[starts[1:]] > breaks[ends[:-1]]
    name = capital & ~opens & ~number

    number, name, opener, values = number[worded], name[worded], (capital & opens & ~number)[worded], values[worded]
    first = np.append(0, np.cumsum(worded))[first]
    unit = np.zeros(len(values), bool)
    unit[1:] = number[:-1] & np.isin(values[1:], _UNITS)
    in_text = W.mix(values + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)))
    either = np.flatnonzero(opener & ~unit)
    either = either[np.isin(in_text[either], in_text[name])]
    return values, np.select([number, unit, name], [NUMBER, UNIT, NAME], values), number | unit | name, np.isin(np.arange(len(values)), either), first


_UNITS = _unit_hashes()


def find_windows(known: Filter | None, lengths: Sequence[int] = ()) -> Callable[[pa.Array], pa.Array]:
    """For each text its windows as structs of ``FOUND``.

    Without ``known``, texts of fewer than ``WINDOW`` words are one window. With it, only windows that
    it may hold are given, those of each of the shorter ``lengths`` among them, once a text.
    """

    def kept(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if known is None:
            return hashes, at
        held = known.may_hold(hashes)
        return hashes[held], at[held]

    def of_group(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        values, words, slot, either, first = templates(data, offsets)
        inside = np.flatnonzero(W.windows_within(first, WINDOW))
        sums = np.append(0, np.cumsum(~slot))
        literals = sums[inside + WINDOW] - sums[inside]
        steady = np.zeros(len(values), bool)
        steady[inside] = literals >= LITERALS
        span = np.arange(WINDOW)

        hashes, at = kept(W.windows(values, WINDOW)[inside], inside)
        found = [(hashes, at, np.zeros((len(at), WINDOW), np.uint64))]
        typed = inside[(literals >= LITERALS) & (literals < WINDOW)]
        hashes, at = kept(W.windows(words, WINDOW)[typed], typed)
        found.append((hashes, at, np.where(slot, values, np.uint64(0))[at[:, None] + span]))
        sums = np.append(0, np.cumsum(either))
        open_ = (literals > LITERALS) & (sums[inside + WINDOW] > sums[inside])
        unsure, literals = inside[open_], literals[open_]
        choice = either[unsure[:, None] + span]
        bits = choice @ (1 << span)
        for names in range(1, 1 << WINDOW):
            taken = (names >> span & 1).astype(bool)
            at = unsure[(bits & names == names) & (literals - taken.sum() >= LITERALS)]
            if len(at):
                hashes, at = kept(W.in_a_row([np.full(len(at), NAME) if taken[k] else words[at + k] for k in span]), at)
                place = at[:, None] + span
                found.append((hashes, at, np.where(slot[place] | taken, values[place], np.uint64(0))))

        sizes = [np.full(sum(len(at) for _, at, _ in found), WINDOW)]
        for size in range(1, WINDOW) if known is None else lengths:
            starts = first[:-1][np.diff(first) == size] if known is None else np.flatnonzero(W.windows_within(first, size))
            hashes, at = kept(W.windows(values, size)[starts] + np.uint64(size), starts)
            once = np.unique(W.mix(hashes + np.searchsorted(first, at, "right").astype(np.uint64)), return_index=True)[1]
            found.append((hashes[once], at[once], np.zeros((len(once), WINDOW), np.uint64)))
            sizes.append(np.full(len(once), size))

        hashes, at, slots = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(at, kind="stable")
        hashes, at, slots, size = hashes[order], at[order], slots[order], np.concatenate(sizes)[order]
        text, full = np.searchsorted(first, at, "right") - 1, size == WINDOW
        return hashes, size, np.where(full, at - first[text], 0), steady[at] & full, slots, np.bincount(text, minlength=len(offsets) - 1)

    def windows(texts: pa.Array) -> pa.Array:
        data, offsets = W.text_bytes(texts)
        parts = [of_group(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in W.groups(offsets)]
        hashes, sizes, places, steady, slots, counts = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (
            np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool), np.zeros((0, WINDOW), np.uint64), np.zeros(0, int))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * WINDOW), pa.array(slots.ravel().view(np.int64)))
        rows = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(sizes.astype(np.int32)), pa.array(places.astype(np.int32)), pa.array(steady), lists],
                                          names=["window", "length", "place", "steady", "slots"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), rows)

    return windows


def _windows(known: Filter | None = None, lengths: Sequence[int] = ()):
    return F.inline(F.arrow_udf(find_windows(known, lengths), f"array<struct<{FOUND}>>")("text"))


def agreeing_places(windows: list[dict]) -> list[int]:
    """Places of the windows of one shift that have the question's own values, or new ones that correspond."""
    votes = Counter((p["asked"], p["given"]) for w in windows for p in w["values"])
    stands_for: dict[int, int] = {}
    for (asked, given), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
        stands_for.setdefault(asked, given)
    return sorted({w["place"] for w in windows
                   if all(p["asked"] == p["given"] for p in w["values"]) or all(stands_for[p["asked"]] == p["given"] for p in w["values"])})


def _agreeing(groups: pa.Array) -> pa.Array:
    return pa.array([agreeing_places(g) for g in groups.to_pylist()], pa.list_(pa.int32()))


def matches(documents: DataFrame, benchmark: DataFrame, share: float = 0.5, run: int = 6) -> DataFrame:
    """(doc_id, item_id, n_windows, share) for every document that holds a question of (item_id, text).

    A question counts as held if ``share`` of its windows match, or at least ``run`` windows (13 words
    in a row), with corresponding values. The share is taken of all windows and of those with
    ``LITERALS`` literal words, which alone can match with new values; the larger one counts.
    """
    questions = benchmark.where("item_id is not null").select("item_id", _windows())
    sizes = questions.groupBy("item_id").agg(F.countDistinct("place").alias("size"), F.collect_set(F.when(F.col("steady"), F.col("place"))).alias("steady_places"))
    known = Filter.build(questions.select("window").distinct())
    lengths = [r.length for r in questions.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    seen = documents.select("doc_id", F.xxhash64("text").alias("version"), _windows(known, lengths)).drop("steady", "length")
    asked = questions.select("window", "item_id", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    pairs = seen.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place"))

    at = ["doc_id", "version", "item_id", "shift"]
    filled = F.filter(F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("given")), lambda p: p["asked"] != 0)
    groups = pairs.groupBy(at).agg(F.collect_set(F.struct(F.col("item_place").alias("place"), filled.alias("values"))).alias("windows"))
    held = (groups.select("doc_id", "version", "item_id", F.arrow_udf(_agreeing, "array<int>")("windows").alias("places")).groupBy("doc_id", "version", "item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")).join(sizes, "item_id")
            .select("doc_id", "item_id", F.size("places").alias("n_windows"), F.greatest(
                F.size("places") / F.col("size"), F.try_divide(F.size(F.array_intersect("places", "steady_places")), F.size("steady_places"))).alias("share"))
            .where((F.col("share") >= share) | (F.col("n_windows") >= run)))
    return held.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("share").alias("share"))


def without_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no question of the benchmark; those without an id cannot be told apart and stay or go together."""
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "held")
    # Once written, their size is known: as few as there should be, they go to all documents instead of the reverse.
    matches(documents, benchmark).select(F.col("doc_id").alias("held")).distinct().write.parquet(path)
    held = spark.read.parquet(path).alias("found")
    return documents.alias("rows").join(held, F.col("rows.doc_id").eqNullSafe(F.col("found.held")), "left_anti")
