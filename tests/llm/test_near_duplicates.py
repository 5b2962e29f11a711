import random
import re

import numpy as np
import pyarrow as pa
from odd_texts import ODD_TEXTS

from roomwise.llm import near_duplicates as N
from roomwise.llm.components import stars


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    """Components by comparing all pairs."""
    sets = [plain_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group, strict=True):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group, strict=True))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_comparing_all_pairs(spark):
    rng, texts = random.Random(11), list(ODD_TEXTS)
    for size, copies, most in ((80, 60, 5), (200, 40, 14), (12, 20, 1), (60, 2, 2), (60, 2, 2), (300, 3, 8)):
        original = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [edited(rng, original, rng.randrange(most + 1)) for _ in range(copies)]
    texts += texts[20:50] + [t.upper() for t in texts[50:60]] + [" ".join(f"u{rng.randrange(9999)}" for _ in range(40)) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    out = N.components(spark.createDataFrame(rows, "doc_id int, text string").repartition(4))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect()) == plain(rows)


def test_estimates_are_close():
    rng = np.random.default_rng(3)
    for shared in (300, 600, 900):
        pool = rng.integers(0, 1 << 63, 1600, dtype=np.uint64)
        a, b = np.sort(pool[:1000]), np.sort(np.append(pool[:shared], pool[1000 : 1600]))
        rows = N.registers(np.concatenate([a, b]), np.array([0, 1000, 1600 + shared]))
        found = N.similarity(rows[:1], rows[1:], np.array([1000.0]), np.array([600.0 + shared]))[0, 0]
        assert abs(found - shared / 1600) < 0.07


def test_sketches_of_blocks_of_any_size_agree(monkeypatch):
    whole = N.sketch(pa.array(ODD_TEXTS)).to_pylist()
    monkeypatch.setattr(N.W, "BLOCK", 50)
    assert N.sketch(pa.array(ODD_TEXTS)).to_pylist() == whole


def test_stars_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as node", "id - 1 as hub").union(spark.createDataFrame([(500, 600), (600, 700)], "node long, hub long"))
    assert {r.node: r.hub for r in stars(edges).collect()} == {n: 0 for n in range(1, 200)} | {600: 500, 700: 500}


def test_odd_rows(spark, odd_documents):
    kept = N.first_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    # Id 4 stands for two different texts, one of them stored twice: rows with equal id and text are one document.
    assert kept.where("doc_id = 4").count() == 3
    assert N.components(odd_documents.limit(0)).count() == 0
