"""Occurrences of each term by group, added up where the texts are before anything is shuffled.

Terms are what remains between white space once a 256-byte table has been applied to the UTF-8
text; the table says which characters separate terms and which letters are equal. A task holds at
most about ``HELD`` different terms at a time, then hands its sums on, so memory stays bounded
whatever the vocabulary. Null texts have no terms. Every row of the input counts as a document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.words import segments

HELD = 200_000
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def count_terms(documents: DataFrame, groups: Sequence[str], table: bytes = LOWER) -> DataFrame:
    """(groups..., term, n, docs): occurrences of a term in a group's texts, and how many of its documents hold it."""
    names = [*groups, "term", "n", "docs"]

    def rows(n: dict[tuple, Counter], docs: dict[tuple, Counter]) -> pa.RecordBatch:
        keys = [key for key, counts in n.items() for _ in range(len(counts))]
        terms = [term for counts in n.values() for term in counts]
        columns = [pa.array([key[k] for key in keys], pa.string()) for k in range(len(groups))]
        held = [count for key in n for count in map(docs[key].__getitem__, n[key])]
        sums = [count for counts in n.values() for count in counts.values()]
        return pa.RecordBatch.from_arrays([*columns, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(sums, pa.int64()), pa.array(held, pa.int64())], names)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, docs, since = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            *keys, texts = batch.columns
            for text, *key in zip(texts, *(k.to_pylist() for k in keys), strict=True):
                key, seen = tuple(key), set()
                for part in segments((text.as_py() or b"").translate(table)):
                    words = part.split()
                    n[key].update(words)
                    new = set(words) - seen
                    docs[key].update(new)
                    seen |= new
                    since += len(new)
                if since > HELD:
                    since = sum(map(len, n.values()))
                    if since > HELD:
                        yield rows(n, docs)
                        n, docs, since = defaultdict(Counter), defaultdict(Counter), 0
        yield rows(n, docs)

    text = F.col("text").cast("binary").alias("text")
    schema = ", ".join([f"{g} string" for g in groups]) + ", term string, n long, docs long"
    return documents.select(*groups, text).mapInArrow(partial, schema).groupBy(*groups, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
