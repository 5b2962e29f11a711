"""Personal data by pattern, and identifiers that only their context gives away.

Addresses, card and phone numbers have forms of their own. These seeds show in which contexts
personal data stands: the one or two words to the left of a match are a lexical pattern. All other
longer numbers, codes of letters and digits (as passports and accounts have), and addresses spelt out
("ann at mail dot example") with such words before them are candidates. Patterns and numbers form a graph that
Spark scores in turns: numbers known for one kind speak for a pattern, numbers of other kinds or
with another use speak against it, and unknown ones say little. Numbers behind trusted patterns are
known from then on and speak for further patterns, until no more are found. They are reported as
``<kind>_like``.

Only spans leave the text scan, so that later steps never move texts. Null and empty texts have no
spans. Offsets are code points, ends exclusive. Rows that repeat an id keep their own results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.session import scratch_dir

KINDS = ["email", "ip", "card", "phone"]
SPAN = "struct<start: bigint, rank: int, kind: string, end: bigint>"
CANDIDATE = "struct<start: bigint, end: bigint, kind: string, value: string, patterns: array<string>>"

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behinds skip starts within a run of digits, which can only fail where the run's first digit has failed.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){4,}")
CODE = re.compile(r"(?<![\w-])(?=[\w-]{0,30}[0-9])(?=[\w-]{0,30}[^\W\d_])[\w-]{5,32}(?![\w-])")
SPELT = re.compile(r"([\w.+-]{1,64})\s?[(\[]?\bat\b[)\]]?\s?([\w-]{1,63}(?:\s?[(\[]?\bdot\b[)\]]?\s?[\w-]{1,63}){1,4})", re.I)
DOT = re.compile(r"\s?[(\[]?\bdot\b[)\]]?\s?", re.I)
DIGIT = re.compile(r"[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]+")
CONTEXT = 60
# How much a number of which nothing is known speaks against its pattern, next to one with another use.
DOUBT = 0.1


def emails(text: str) -> list[tuple[int, int]]:
    out, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append((start, end))
        at = text.find("@", max(at + 1, end))
    return out


def is_ip(match: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in match.split("."))


def is_card(match: str) -> bool:
    """14 to 19 digits with a right check digit (every second digit from the right counts double)."""
    digits = [int(d) for d in NO_DIGIT.sub("", match)[:20]]
    if not 14 <= len(digits) <= 19:
        return False
    double = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(double)) % 10 == 0


def is_phone(match: str) -> bool:
    return 10 <= len(NO_DIGIT.sub("", match)) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of all matches, in order."""
    out = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for rank, pattern, holds in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
            out += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(out)


def patterns(text: str, start: int) -> list[str]:
    """The last word and the last two words before a place."""
    left = [w.lower() for w in WORD.findall(text, max(0, start - CONTEXT), start)[-2:]]
    return list(dict.fromkeys([*left[-1:], " ".join(left)])) if left else []


def value(match: str, rank: int) -> str:
    """One value for all ways to write the same address or number."""
    return match.lower() if KINDS[rank] == "email" else NO_DIGIT.sub("", match)


def unknown(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, value) of what may identify someone without having a form of its own."""
    if " dot " in text or "dot)" in text or "dot]" in text:
        for m in SPELT.finditer(text):
            yield m.start(), m.end(), f"{m[1]}@{DOT.sub('.', m[2])}".lower()
    if DIGIT.search(text):
        for m in NUMBER.finditer(text):
            yield m.start(), m.end(), NO_DIGIT.sub("", m[0])
        for m in CODE.finditer(text):
            yield m.start(), m.end(), m[0].lower()


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """All seeds and all other identifiers, with the patterns before them. Of two that overlap, the first counts."""
    out = [{"start": a, "end": b, "kind": KINDS[rank], "value": value(text[a:b], rank), "patterns": patterns(text, a)} for a, rank, b in known]
    taken, k, last = sorted((a, b) for a, _, b in known), 0, 0
    for start, end, what in sorted(unknown(text), key=lambda c: (c[0], -c[1])):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= last and (k == len(taken) or taken[k][0] >= end):
            out.append({"start": start, "end": end, "kind": None, "value": what, "patterns": patterns(text, start)})
            last = end
    return out


def scan(texts: pa.Array) -> pa.Array:
    rows = []
    for scalar in texts:
        text = scalar.as_py() or ""
        known = base_spans(text)
        rows.append({"spans": [{"start": a, "rank": r, "kind": KINDS[r], "end": b} for a, r, b in known],
                     "candidates": candidates(text, known)})
    span = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("candidates", pa.list_(candidate))]))


def known_values(edges: DataFrame, seeds: DataFrame, trusted: DataFrame) -> DataFrame:
    """Seeds and the values behind trusted patterns, with their kind and the outermost patterns that showed them."""
    last = F.substring_index("pattern", " ", -1)
    shown = edges.join(trusted, "pattern").groupBy("value").agg(
        F.max_by("kind", "score").alias("shown"), F.min(last).alias("last_a"), F.max(last).alias("last_b"),
        F.min(F.when(F.col("pattern") != last, F.col("pattern"))).alias("pair_a"), F.max(F.when(F.col("pattern") != last, F.col("pattern"))).alias("pair_b"))
    return seeds.join(shown, "value", "full").withColumn("kind", F.coalesce("seed", "shown"))


def score_patterns(edges: DataFrame, known: DataFrame, least_seeds: int) -> DataFrame:
    """(pattern, kind, score) of all patterns with enough known values of a kind.

    A value that only this pattern, or a shorter or longer form of it, has shown does not speak for it.
    An unknown value has another use if it stands behind a pattern whose values mostly keep away from known ones.
    """
    last = F.substring_index("pattern", " ", -1)
    elsewhere = (F.col("last_a") != last) | (F.col("last_b") != last) | (
        (F.col("pattern") != last) & F.coalesce((F.col("pair_a") != F.col("pattern")) | (F.col("pair_b") != F.col("pattern")), F.lit(False)))
    uses = edges.join(known, "value", "left").select("pattern", "value", F.when(F.col("seed").isNotNull() | elsewhere, F.col("kind")).alias("kind"))
    supported = uses.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("known")).where(F.col("known") >= least_seeds)
    near = edges.join(supported.select("pattern").distinct(), "pattern", "left_semi").select("value").distinct().withColumn("near", F.lit(1))
    strange = (edges.join(near, "value", "left").groupBy("pattern").agg(F.count("*").alias("size"), F.count("near").alias("near"))
               .where((F.col("size") >= least_seeds) & (2 * F.col("near") < F.col("size"))).join(supported, "pattern", "left_anti"))
    other = edges.join(strange, "pattern", "left_semi").select("value").distinct().withColumn("other", F.lit(1))
    weights = uses.join(other, "value", "left").groupBy("pattern").agg(
        F.sum(F.when(F.col("kind").isNotNull() | F.col("other").isNotNull(), 1.0).otherwise(DOUBT)).alias("weight"))
    return supported.join(weights, "pattern").select("pattern", "kind", (F.col("known") / F.col("weight")).alias("score"))


def trusted_patterns(found: DataFrame, least_seeds: int, least_score: float) -> DataFrame:
    """(pattern, kind) of the trusted patterns among (pattern, value, kind), kind being null for unknown numbers.

    Trusted patterns stay so, hence the turns come to an end.
    """
    spark, schema = found.sparkSession, "pattern string, kind string, score double"
    path = scratch_dir(spark, "edges")
    found.groupBy("pattern", "value").agg(F.max("kind").alias("seed")).write.parquet(path)
    rows = spark.read.schema("pattern string, value string, seed string").parquet(path)
    edges, seeds = rows.select("pattern", "value"), rows.where("seed is not null").groupBy("value").agg(F.max("seed").alias("seed"))
    trusted, size = spark.createDataFrame([], schema), 0
    while True:
        scores = score_patterns(edges, known_values(edges, seeds, trusted), least_seeds).where(F.col("score") >= least_score)
        best = scores.groupBy("pattern").agg(F.max_by("kind", "score").alias("kind"), F.max("score").alias("score"))
        path = scratch_dir(spark, "patterns")
        trusted.unionByName(best.join(trusted, "pattern", "left_anti")).write.parquet(path)
        trusted = spark.read.schema(schema).parquet(path)
        before, size = size, trusted.count()
        if size == before:
            return trusted.select("pattern", "kind")


def find(documents: DataFrame, least_seeds: int = 5, least_score: float = 0.6) -> DataFrame:
    """(doc_id, base, spans) of every document: spans by form alone, and all spans, as arrays of (start, rank, kind, end)."""
    spark = documents.sparkSession
    path = scratch_dir(spark, "spans")
    scanned = f"struct<spans: array<{SPAN}>, candidates: array<{CANDIDATE}>>"
    (documents.select("doc_id", F.xxhash64("text").alias("version"), F.arrow_udf(scan, scanned)("text").alias("found"))
     .select("doc_id", "version", "found.*").write.parquet(path))
    rows = spark.read.schema(f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, version long, spans array<{SPAN}>, candidates array<{CANDIDATE}>").parquet(path)
    seen = rows.select("doc_id", "version", F.inline("candidates")).select("*", F.explode("patterns").alias("pattern"))
    trusted = trusted_patterns(seen.select("pattern", "value", "kind"), least_seeds, least_score).toDF("pattern", "found")
    likely = (seen.where("kind is null").join(trusted, "pattern").groupBy("doc_id", "version", "start", "end").agg(F.min("found").alias("found"))
              .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
              .agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), F.concat("found", F.lit("_like")).alias("kind"), "end")).alias("more")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return rows.join(likely, same, "left").select(
        "doc_id", F.col("spans").alias("base"),
        F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", F.col("more").cast(f"array<{SPAN}>")))).alias("spans"))
