"""How differently the sources of each language use words, compared pair by pair.

A language keeps the terms (runs of letters, A-Z lower-cased) that at least ``MIN_DOCS`` of its documents
hold. Each source gives every kept term a smoothed share in billionths, and the divergence of two
sources is the sum of (p - q)^2 / (p + q) over all kept terms, rounded down term by term.

The comparison is a cube of sources x sources x terms. It is cut into blocks along all three axes, and
each task owns cells: it gets the slices of two blocks of sources for one block of terms, and returns
the partial divergence of every pair of sources between them. The partial sums are then added up along
the term axis. The size of a cell is fixed, so neither a language with many sources nor one with many
terms meets in one task, and each slice is sent only to the row and column of cells that use it.

Null texts, languages and sources are read as empty; a source without any kept term is compared like the
others. Repeated rows count as documents of their own. Other columns are ignored, and an empty table
gives an empty result. All arithmetic is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwise.llm.term_counts import count_terms
from roomwise.session import scratch_dir

MIN_DOCS = 10
SOURCES, TERMS = 16, 4096
#: Letters of ASCII as lower case, all other ASCII characters as spaces, the rest as it is.
LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def _share(count: str, total: str = "total") -> Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), beyond 64 bits where needed."""
    return F.expr(f"1 + (1000000000 * cast({count} + 2 as decimal(20, 0))) div cast({total} + 2 * terms as decimal(20, 0))")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The share of each term in the divergence, rounded down."""
    return (p - q) ** 2 // (p + q)


def _matrix(sources: pa.Scalar, codes: np.ndarray, entries: pa.StructArray | None, terms: int) -> tuple[list[str], np.ndarray]:
    """Names of a block's sources and their shares of all terms of a cell [source, term]."""
    names = sources.values.field("source").to_pylist()
    shares = np.repeat(sources.values.field("unseen").to_numpy()[:, None], terms, axis=1)
    if entries is not None:
        at = {name: k for k, name in enumerate(names)}
        shares[[at[s] for s in entries.field("source").to_pylist()], codes] = entries.field("share").to_numpy()
    return names, shares


def cells(sources_a: pa.Array, slices_a: pa.Array, sources_b: pa.Array, slices_b: pa.Array) -> pa.Array:
    """For each cell: (source, other, value, terms), its partial divergence and how many terms that covers."""
    rows = []
    for a, slice_a, b, slice_b in zip(sources_a, slices_a, sources_b, slices_b, strict=True):
        found = [s.values if s.is_valid else None for s in (slice_a, slice_b)]
        terms = pa.concat_arrays([s.field("term") for s in found if s is not None] or [pa.array([], pa.string())]).dictionary_encode()
        codes, n = terms.indices.to_numpy(), len(terms.dictionary)
        cut = 0 if found[0] is None else len(found[0])
        (names_a, p), (names_b, q) = _matrix(a, codes[:cut], found[0], n), _matrix(b, codes[cut:], found[1], n)
        rows.append([{"source": one, "other": other, "value": int(value), "terms": n}
                     for one, row in zip(names_a, p, strict=True) for other, value in zip(names_b, divergence(row, q).sum(axis=1), strict=True)])
    return pa.array(rows, pa.list_(pa.struct([("source", pa.string()), ("other", pa.string()), ("value", pa.int64()), ("terms", pa.int64())])))


class Usage:
    """The use of kept terms by source and language, held in the shared scratch folder.

    ``entries`` has (lang, source, term, n, share, overall): one row for each term that a source uses, with its
    share there and in the whole language. ``sources`` has (lang, source, terms, unseen): every source, the
    language's number of kept terms, and the share of terms that the source does not use.
    """

    def __init__(self, documents: DataFrame, min_docs: int = MIN_DOCS):
        spark = documents.sparkSession
        texts = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
        path = scratch_dir(spark, "terms")
        count_terms(texts, ["lang", "source"], LETTERS).write.parquet(path)
        counts = spark.read.parquet(path)

        kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
        languages = kept.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("*").alias("terms"))
        used = counts.drop("docs").join(kept, ["lang", "term"])
        totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sources = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                   .fillna(0, ["total", "total_lang", "terms"]))
        sources = sources.withColumn("unseen", F.when(F.col("terms") > 0, _share("0")).otherwise(0))
        path = scratch_dir(spark, "sources")
        sources.write.parquet(path)
        known = spark.read.parquet(path)
        entries = used.join(known, ["lang", "source"]).select("lang", "source", "term", "n", _share("n").alias("share"), _share("n_lang", "total_lang").alias("overall"))
        path = scratch_dir(spark, "shares")
        entries.write.parquet(path)
        self.entries, self.sources = spark.read.parquet(path), known.select("lang", "source", "terms", "unseen")

    def pairs(self, sources: int = SOURCES, terms: int = TERMS) -> DataFrame:
        """(lang, source, other, value) for every two sources of a language, in both directions."""
        sizes = self.sources.groupBy("lang").agg(F.ceil(F.count("*") / sources).alias("rows"), F.greatest(F.lit(1), F.ceil(F.max("terms") / terms)).alias("depth"))
        row, depth = F.pmod(F.xxhash64("source"), "rows").alias("row"), F.pmod(F.xxhash64("term"), "depth").alias("layer")
        blocks = self.sources.join(sizes, "lang").groupBy("lang", row).agg(F.collect_list(F.struct("source", "unseen")).alias("sources"))
        slices = self.entries.join(sizes, "lang").groupBy("lang", row, depth).agg(F.collect_list(F.struct("term", "source", "share")).alias("slice"))

        layers = F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - 1)).alias("layer")
        held = blocks.join(sizes, "lang").select("lang", "row", "rows", "sources", layers).join(slices, ["lang", "row", "layer"], "left")
        held = held.select("lang", "layer", "row", F.struct("sources", "slice").alias("held"), "rows")
        others = F.explode(F.sequence(F.col("row"), F.col("rows") - 1)).alias("column")
        cube = held.select("lang", "layer", "row", F.col("held").alias("a"), others).join(
            held.select("lang", "layer", F.col("row").alias("column"), F.col("held").alias("b")), ["lang", "layer", "column"])
        run = F.arrow_udf(cells, "array<struct<source: string, other: string, value: bigint, terms: bigint>>")
        partial = cube.select("lang", "row", "column", F.inline(run("a.sources", "a.slice", "b.sources", "b.slice")))

        summed = partial.groupBy("lang", "row", "column", "source", "other").agg(F.sum("value").alias("value"), F.sum("terms").alias("covered"))
        # Terms that neither block of sources uses have the same share everywhere in a source.
        one = self.sources.select("lang", "source", "terms", F.col("unseen").alias("p"))
        other = self.sources.select("lang", F.col("source").alias("other"), F.col("unseen").alias("q"))
        summed = summed.join(one, ["lang", "source"]).join(other, ["lang", "other"])
        rest = F.expr("case when terms > covered then (terms - covered) * ((p - q) * (p - q) div (p + q)) else 0 end")
        summed = summed.where("source <> other").select("lang", "row", "column", "source", "other", (F.col("value") + rest).alias("value"))
        back = summed.where("row <> column").select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
        return summed.select("lang", "source", "other", "value").unionByName(back)

    def preferred(self) -> DataFrame:
        """(lang, source, term, value): terms that a source uses more than its language does, by their share in that divergence."""
        value = F.expr("(share - overall) * (share - overall) div (share + overall)").alias("value")
        return self.entries.where("share > overall").select("lang", "source", "term", value)


def audit(documents: DataFrame, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): each source's other sources, most different first, and its ``top`` preferred terms."""
    usage = Usage(documents)

    def ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)
        return rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", F.row_number().over(order).alias("rank"))

    return ranked(usage.pairs(), "pair", "other").unionByName(ranked(usage.preferred(), "term", "term").where(F.col("rank") <= top))
