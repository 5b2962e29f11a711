"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it left, as (doc_id, text, ...), and writes its
result to the shared scratch folder before the next one reads it. A stage can so be repeated alone.

Stages keep rows with null or empty texts and ids only as far as their operators do: texts without words fail
the quality rules. Rows that repeat an id and a text stay or go together, and an empty table gives an empty
result. Documents can be long, so the stages have Spark hand them to Python in batches of ``BATCH`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm import bpe, decontamination, line_dedup, near_duplicates, quality_rules
from roomwise.llm.queries import tokenizer_file
from roomwise.session import scratch_dir
from roomwise.sources.tables import read_table


BATCH = 2000


def _in_small_batches(spark: SparkSession) -> None:
    """Bounds what a task holds of long texts, in Python and on its way there, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH))


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules or are unlike good ones."""
    _in_small_batches(spark)
    return quality_rules.good(docs, quality_rules.fit(docs, read_table(spark, base, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out lines that an earlier document holds."""
    _in_small_batches(spark)
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _in_small_batches(spark)
    return near_duplicates.first_of_each(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    _in_small_batches(spark)
    return decontamination.without_questions(docs, read_table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of each document."""
    _in_small_batches(spark)
    return docs.select("doc_id", bpe.encode("text", tokenizer_file()).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_questions),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
