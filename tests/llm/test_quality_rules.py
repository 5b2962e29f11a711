import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from roomwise.llm import quality_rules as Q
from roomwise.llm import words


def plain(text):
    """The five base statistics by their definitions, one word at a time."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    repeated = {j for i in range(len(found) - 7) if grams[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


def measured(texts):
    out = Q.statistics(pa.array(texts, pa.string()))
    return [[out.field(c)[i].as_py() for c in Q.BASE] for i in range(len(texts))]


def test_statistics_equal_their_definitions():
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(["a ", "b ", "c", "\n", " ", "é", "#", "ab "]) for _ in range(rng.randrange(120))) for _ in range(300)]
    assert measured(texts) == [plain(t) for t in texts]


def test_statistics_do_not_depend_on_the_block_size(monkeypatch):
    whole = measured(ODD_TEXTS)
    monkeypatch.setattr(words, "BLOCK", 64)
    assert measured(ODD_TEXTS) == whole


def test_forest_isolates_outliers():
    rng = np.random.default_rng(1)
    forest = Q.IsolationForest.fit(rng.normal(size=(2000, 4)))
    inner, outer = rng.normal(size=(500, 4)), rng.normal(size=(500, 4)) + 6
    assert np.mean(forest.path_length(inner) > np.quantile(forest.path_length(outer), 0.99)) > 0.95


def test_held_out_documents_are_judged_well(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64(F.lit("fold"), "doc_id") % 2 == 0
    model = Q.fit(documents, labels.where(~held_out))
    rows = Q.verdicts(documents, model).join(labels.where(held_out), "doc_id").where(~F.col("base_failed")).select("kept", "quality").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.2


def test_odd_rows_and_missing_labels(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    out = Q.verdicts(odd_documents, Q.fit(odd_documents, none))
    assert out.count() == odd_documents.count()
    assert out.where("text is null").select("base_failed").collect()[0][0]
    assert Q.verdicts(odd_documents.limit(0), None).count() == 0
