import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from roomwise.llm import collocations as C


def plain(rows, min_count, top=2000):
    """The ranking by its definition."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        rows = []
        for p, a in found.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in found.items()):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return out


def made_up(n):
    rng = random.Random(4)
    vocabulary = ["The", "of", "été", "-", "x's", *(f"{a}{b}" for a in "bcdfg" for b in "aeiou")]
    fixed = ["new york city hall", "in spite of", "Of The", "au fur et à mesure que"]
    words = lambda: rng.choice(fixed) if rng.random() < 0.2 else vocabulary[min(rng.randrange(len(vocabulary)), rng.randrange(60))]
    rows = [(rng.choice(["en", "en", "fr", None, ""]), "".join(words() + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "\n"]) for _ in range(rng.randrange(80)))) for _ in range(n)]
    return rows + [("en", text) for text in ODD_TEXTS]


@pytest.mark.parametrize("bucket", [C.BUCKET, 400])
def test_collocations_by_definition(spark, monkeypatch, bucket):
    """Small buckets make most words hot, so that phrases are spread over buckets."""
    monkeypatch.setattr(C, "BUCKET", bucket)
    rows = made_up(300)
    df = spark.createDataFrame([(*r, 3, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    found = C.collocations(df, min_count=8)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 8))
    assert C.collocations(df.limit(0)).count() == 0


def test_quicksort_counts_equal_prefixes():
    rng = np.random.default_rng(2)
    suffixes = rng.integers(0, 6, (4, 3000), dtype=np.uint64)
    for k in range(1, 4):
        suffixes[k] *= suffixes[k - 1] != 0
    suffixes = suffixes[:, suffixes[0] != 0]
    counts = rng.integers(1, 4, suffixes.shape[1])
    expected = Counter()
    for row, n in zip(suffixes.T.tolist(), counts.tolist(), strict=True):
        for k in range(2, 5):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    assert {tuple(w): n for w, n in C.mine(suffixes, counts, 20)} == {w: n for w, n in expected.items() if n >= 20}
