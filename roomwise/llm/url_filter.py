"""Allow or block URLs by rules and by a list of known pages.

Rules name a host and the beginning of a path; they fit the host, its subdomains and every path
that starts so. Of several fitting rules the longest decides. Where no rule fits, a URL is blocked
if its canonical form (host and path, without scheme, query, fragment and closing slash) is listed.

A URL's candidate keys are its canonical form and those parts of it that are as long as some rule.
A Bloom filter of all listed keys lets possible hits pass; a hash join with the list itself removes
the false ones. URLs without hits, by far the most, take no part in a shuffle of hits.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule and are allowed.
Repeated URLs get equal verdicts. Of two equal rules that disagree, the one that blocks counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwise.llm.bloom import Filter

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column | str) -> Column:
    """The path without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column | str) -> Column:
    """The canonical form of a page's address."""
    return F.concat(F.lit("page "), host(url), F.regexp_replace(path(url), "/+$", ""))


def _labels(name: Column) -> Column:
    return F.size(F.split(name, r"\."))


def judge(urls: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the deciding one, or null) and ``verdict`` to rows with a column ``url``.

    Columns of these names are replaced.
    ``rules`` has (host, path, verdict) with verdict ``allow`` or ``block``; ``listed`` has (url).
    Only the different lengths of the rules' paths and names are gathered to form the candidates.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    pages = listed.where("url is not null").select(page_key("url").alias("key")).distinct()
    keys = rules.groupBy(F.concat(F.lit("rule "), "host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    keys = keys.unionByName(pages.withColumn("verdict", F.lit("block")))
    sizes = rules.agg(F.collect_set(F.length("path")), F.collect_set(_labels(F.col("host")))).first()

    name, place = host("url"), path("url")
    suffixes = [F.when(_labels(name) >= n, F.substring_index(name, ".", -n)) for n in sorted(sizes[1])]
    prefixes = [F.when(F.length(place) >= n, F.substring(place, 1, n)) for n in sorted(sizes[0])]
    candidates = [page_key("url"), *(F.concat(F.lit("rule "), s, p) for s in suffixes for p in prefixes)]
    known = Filter.build(keys.select(F.xxhash64("key")))
    possible = (urls.where(F.col("url").contains("://")).select("url").distinct()
                .select("url", F.explode(F.array_compact(F.array(*candidates))).alias("key"))
                .where(known.passes(F.xxhash64("key"))))
    is_rule = F.col("key").startswith("rule ")
    hits = (possible.join(keys, "key").groupBy("url")
            .agg(F.max(F.when(is_rule, F.struct(F.length("key").alias("length"), F.substring("key", 6, 1 << 30).alias("rule"), "verdict"))).alias("best"),
                 F.max(~is_rule).alias("is_listed")).withColumnRenamed("url", "_url"))
    plain = urls.drop("host", "path", "rule", "verdict")
    return plain.join(hits, plain["url"] == hits["_url"], "left").select(
        *[plain[c] for c in plain.columns], name.alias("host"), place.alias("path"), F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("is_listed"), "block"), F.lit("allow")).alias("verdict"))
