import random
import re
from collections import Counter, defaultdict

from roomwise.llm import source_divergence as S

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows, top=10):
    """The audit by its definition."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups.add((lang, source))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        own = {s: counts[lang, s] for x, s in groups if x == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = {o: sum(f(p[s][t], p[o][t]) for t in kept) for o in own if o != s}
            terms = {t: f(p[s][t], q[t]) for t in kept if own[s][t] and p[s][t] > q[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, n + 1) for n, (item, value) in enumerate(ranked)}
    return out


def made_up(n):
    rng = random.Random(11)
    vocabulary = ["The", "the", "café", "東京", "x1y", *(f"{a}{b}" for a in "bcdfgh" for b in "aeiou")]
    rows = []
    for k in range(n):
        source = f"s{min(rng.randrange(12), rng.randrange(12))}"
        words = [vocabulary[min(rng.randrange(len(vocabulary)), rng.randrange(40))] for _ in range(rng.randrange(30))]
        rows.append((k, rng.choice([" ", "-", "\n", "9"]).join(words), rng.choice(["en", "en", "de", None]), rng.choice([source, source, None])))
    return [*rows, (None, None, "fr", "only"), (1, "rare words here", "it", "a"), (1, "", "it", "b"), (n, "7 8 9", "en", "numbers only")]


def test_audit_by_definition(spark):
    rows = made_up(600)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id int, text string, lang string, source string, n int, term string").repartition(5)
    assert {tuple(r) for r in S.audit(df).collect()} == plain(rows)
    assert S.audit(df.limit(0)).count() == 0


def test_small_cells_give_the_same(spark):
    rows = made_up(400)
    usage = S.Usage(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    small, large = (sorted(map(tuple, usage.pairs(*sizes).collect())) for sizes in ((2, 3), (64, 4096)))
    assert small == large and len(small) > 100
