"""Secret scans that look at every distinct text once for each version of the rules.

Every version of a file is named by the hash of its content, its blob. A ledger has one row for each
blob and version of the rules: where the matches lie, and never any text, so that no secret is
copied. A scan hashes all versions it is given, reads only the blobs that the ledger lacks for
the present rules, adds them to it, and joins the findings back to all paths. Copies, old versions
and unchanged files cost a hash. A run adds its rows all at once, so one that is lost half way is simply repeated.

Everything runs inside Spark's own expressions. Null texts are scanned as empty ones; offsets are
code points, ends exclusive. Repeated rows and paths keep a result each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Of each match: its rule and number there, the characters before it since the last one, its own, and those that count.
MATCHES = "array<struct<rank: int, n: int, gap: int, size: int, counted: int>>"
SCANS = f"blob string, rules string, matches {MATCHES}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Assignments to secret-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
# Credentials that their issuers mark: private key files, signed web tokens, code hosting and chat tokens.
MARKED_RULE = Rule("marked", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"
                             r"|gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}")
RULES = [*BASE_RULES, MARKED_RULE]


def rules_version(rules: list[Rule]) -> str:
    """Changes whenever a rule does, so that all blobs are scanned again."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def blob(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _lengths(strings: Column) -> Column:
    return F.transform(strings, F.length)


def _numbered(rank: int) -> Callable[[Column, Column], Column]:
    """A match with its rule and its number."""
    return lambda m, n: F.struct(F.lit(rank).alias("rank"), n.cast("int").alias("n"), *[m[c].alias(c) for c in ("gap", "size", "counted")])


def scan(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """(blob, matches) of (blob, text): all matches, leftmost first and without overlaps for each rule.

    Spark returns matched strings without their places. The gaps between them come from splitting at
    the same pattern, and adding up gaps and matches gives the places.
    """
    found = texts.select("blob", "text", *[F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias(f"rule_{k}") for k, rule in enumerate(rules)])
    lists = []
    for k, rule in enumerate(rules):
        name = f"rule_{k}"
        counted = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else F.col(name)
        gaps = F.slice(F.split("text", rule.pattern, -1), F.lit(1), F.size(name))
        zipped = F.arrays_zip(_lengths(gaps).alias("gap"), _lengths(F.col(name)).alias("size"), _lengths(counted).alias("counted"))
        lists.append(F.when(F.size(name) > 0, F.transform(zipped, _numbered(k))).otherwise(F.array().cast(MATCHES)))
    return found.select("blob", F.concat(*lists).alias("matches"))


def update_ledger(versions: DataFrame, path: str, rules: list[Rule]) -> None:
    """Scan what the ledger at ``path`` does not know yet of the texts in ``versions``; a missing ledger is created."""
    spark, version = versions.sparkSession, rules_version(rules)
    spark.createDataFrame([], SCANS).write.mode("ignore").parquet(f"{path}/scans")
    known = spark.read.schema(SCANS).parquet(f"{path}/scans").where(F.col("rules") == version).select("blob")
    texts = versions.select(blob("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = texts.join(known, "blob", "left_anti").dropDuplicates(["blob"])
    scan(unseen, rules).select("blob", F.lit(version).alias("rules"), "matches").write.mode("append").parquet(f"{path}/scans")


def findings(spark: SparkSession, path: str, rules: list[Rule]) -> DataFrame:
    """(blob, spans) of all blobs with findings: an array of (start, rank, kind, end), in order."""
    of_rule = lambda values: F.array(*map(F.lit, values))[F.col("rank")]
    scanned = spark.read.schema(SCANS).parquet(f"{path}/scans").where((F.col("rules") == rules_version(rules)) & (F.size("matches") > 0))
    so_far = Window.partitionBy("blob", "rank").orderBy("n")
    places = scanned.dropDuplicates(["blob"]).select("blob", F.inline("matches")).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", of_rule([r.kind for r in rules]).alias("kind"), "end")
    return places.where(F.col("counted") >= of_rule([r.least for r in rules])).groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def scan_versions(versions: DataFrame, path: str, rules: list[Rule] = RULES) -> DataFrame:
    """All rows of ``versions`` with the ``spans`` of secrets in their text (an empty array without any).

    ``path`` is the ledger's folder on storage that all executors share. A column ``spans`` is replaced.
    """
    spark = versions.sparkSession
    update_ledger(versions, path, rules)
    found = findings(spark, path, rules).toDF("_blob", "spans")
    rows = versions.drop("spans").withColumn("_id", blob("text")).drop("text")
    none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint>>")
    return rows.join(found, F.col("_id") == F.col("_blob"), "left").drop("_blob", "_id").withColumn("spans", F.coalesce("spans", none))
