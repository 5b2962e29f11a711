import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roomwise.llm import line_dedup as L

WHITE = " \t\n\x0b\x0c\r"


def plain(rows):
    """Kept text of every row by the definition: a shared key stays in its smallest document only."""
    def key(line):
        k = line.strip(WHITE)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in k)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(L.NO_ID if doc is None else doc)
    return sorted((str(doc), "\n".join(
        line for line in (text or "").split("\n")
        if len(key(line)) < 10 or min(holders[key(line)]) == (L.NO_ID if doc is None else doc))) for doc, text in rows)


def rebuilt(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = L.with_bitmaps(df).select("doc_id", L.kept_text(F.col("text"), F.col("keep")).alias("text"))
    return sorted((str(r.doc_id), r.text or "") for r in out.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_definition(spark, seed):
    rng = random.Random(seed)
    pool = ["short", "a line to share", " A LINE to share\t", "größere Zeile", "größere Zeile ", "ÄÖÜäöüÄÖÜ", "ÄÖÜäöüÄÖÜß", ""] + [f"line number {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(150)]
    rows += [(3, None), (3, "a line to share\nline number 7"), (None, "a line to share\nonly here, without id"), rows[5], (400, "own line twice\nown line twice")]
    assert rebuilt(spark, rows) == plain(rows)


def test_a_line_in_every_document_spreads_over_ranges(spark):
    rows = [(i, f"the same line everywhere\nown line of {i}") for i in range(3000)]
    assert rebuilt(spark, rows) == plain(rows)


def test_no_rows(spark, odd_documents):
    assert L.with_bitmaps(odd_documents.limit(0)).count() == 0
    assert L.with_bitmaps(odd_documents).count() == odd_documents.count()
