"""Each operator over its whole corpus table, with production parameters.

Every function takes the session and the folder of the tables, and returns one row per document
or page unless it says otherwise. The operators keep their own, more general interfaces; what is
returned here are counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm import (
    bpe, collocations, decontamination, line_dedup, main_text, near_duplicates, personal_data, quality_rules, secrets_ledger, simhash,
    source_divergence, token_files,
)
from roomwise.llm.pieces import gather
from roomwise.session import scratch_dir
from roomwise.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names, which every executor can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def compress_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as range-coded token files, read them back, and describe each document's ids."""

    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, base, "documents"), path, tokenizer_file())
    return token_files.token_checksums(spark, path)


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of the ids and of the decoded text."""
    tokenizer = tokenizer_file()

    def digest(texts: pa.Array) -> pa.Array:
        codec, rows = bpe.codec(tokenizer), []
        for ids, counts in codec.encode(texts):
            decimals, at = gather(*bpe.decimals(tokenizer), ids)
            decimals, ends = decimals.tobytes(), at[np.append(0, np.cumsum(counts))].tolist()
            for n, a, b, text in zip(counts.tolist(), ends, ends[1:], codec.decode(ids, counts), strict=False):
                rows.append({"n_tokens": n, "ids_sha256": hashlib.sha256(decimals[a : max(a, b - 1)]).hexdigest(),
                             "decoded_sha256": hashlib.sha256(text.encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    out = F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text")
    return read_table(spark, base, "documents").select("doc_id", out.alias("out")).select("doc_id", "out.*")


def _spans(spans: str):
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, through a new ledger."""
    kinds = [rule.kind for rule in secrets_ledger.BASE_RULES]
    found = secrets_ledger.scan_versions(read_table(spark, base, "documents").select("doc_id", "text"), scratch_dir(spark, "ledger"))
    found = found.withColumn("base", F.filter("spans", lambda s: s["rank"] < len(kinds)))
    return found.select("doc_id", *[_count("base", k) for k in kinds], F.sha2(_spans("base"), 256).alias("base_sha256"), _spans("spans").alias("spans"))


def find_benchmark_questions(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark questions: one row for each document and question."""
    return decontamination.matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the group's first."""
    found = near_duplicates.components(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find(read_table(spark, base, "documents")).select(
        "doc_id", *[_count("base", k) for k in personal_data.KINDS], F.sha2(_spans("base"), 256).alias("base_sha256"), _spans("spans").alias("spans"))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def drop_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that an earlier document holds: counts and a digest of what stays."""

    def digest(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        rows = []
        for text, keep in zip(texts, keeps, strict=True):
            kept, n = line_dedup.kept_lines(text.as_py(), keep.as_py())
            rows.append({"n_lines": n, "n_dropped": n - len(kept), "kept_sha256": hashlib.sha256(b"\n".join(kept)).hexdigest()})
        return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept_sha256", pa.string())]))

    documents = line_dedup.with_bitmaps(read_table(spark, base, "documents").select("doc_id", "text"))
    out = F.arrow_udf(digest, "n_lines long, n_dropped long, kept_sha256 string")(F.col("text").cast("binary"), "keep")
    return documents.select("doc_id", out.alias("out")).select("doc_id", "out.*")


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to train on."""
    documents = read_table(spark, base, "documents")
    model = quality_rules.fit(documents, read_table(spark, base, "labels"))
    return quality_rules.verdicts(documents.select("doc_id", "text"), model).select(
        "doc_id", *[F.col(f"rules.{c}").alias(c) for c in quality_rules.BASE], "base_failed", "kept")


def group_by_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of similar fingerprints it belongs to."""
    found = simhash.components(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def compare_sources(spark: SparkSession, base: str) -> DataFrame:
    """For every source of a language: how much its word use differs from each other source, and the words it prefers."""
    return source_divergence.audit(read_table(spark, base, "documents"))


def mine_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, base, "documents"))
