"""The stages of the corpus pipeline against the same rules in plain Python, one document at a time."""

import os
import random
from collections import Counter

import corpus_pipeline
import pytest
from odd_texts import ODD_TEXTS
from roomwise.llm.queries import TOKENIZER
from tokenizers import Tokenizer

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def split(text):
    for c in SPACE[1:]:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def keep_good(docs):
    def passes(found):
        grams = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {j for i in range(len(found) - 7) if grams[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
        return len(found) >= 20 and 100 * len(repeated) <= 30 * len(found)

    return {i: t for i, t in docs.items() if t is not None and passes(split(t))}


def drop_repeated_lines(docs):
    first, key = {}, lambda line: lower(line.strip(SPACE))
    for i in sorted(docs):
        for line in docs[i].split("\n"):
            first.setdefault(key(line), i)
    return {i: "\n".join(x for x in t.split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in docs.items()}


def drop_near_duplicates(docs):
    def shingles(text):
        found = split(lower(text))
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets, smallest = {i: shingles(t) for i, t in docs.items()}, {i: i for i in docs}
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: t for i, t in docs.items() if smallest[i] == i}


@pytest.fixture(scope="module")
def documents():
    """Made-up documents: odd ones, and clean ones of which some come back with a word changed, lines repeated or a question inside."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeiourstlnmkd") for _ in range(rng.randrange(3, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    question, shared = sentence(16), sentence(12)
    texts = list(ODD_TEXTS)
    for n in range(60):
        text = sentence(60)
        texts.append(text)
        if n % 6 == 1:
            found = text.split(" ")
            for _ in range(n % 4):  # with one change the copies are near duplicates; far apart, with three they are not
                found[rng.randrange(60)] = word()
            texts.append(" ".join(found))
        elif n % 6 == 2:
            texts.append(f"{sentence(30)}\n  {shared.upper()}\t\n{sentence(30)}")
        elif n % 6 == 3:
            texts.append(f"{sentence(30)} {question} {sentence(30)}")
        elif n % 6 == 4:
            texts.append(text)
    return dict(enumerate(texts)), question


def test_pipeline_equals_plain_rules(spark, documents, tmp_path):
    texts, question = documents
    spark.createDataFrame([(i, t, "en", "web", 0) for i, t in texts.items()], SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = keep_good(texts)
    lines = drop_repeated_lines(good)
    single = drop_near_duplicates(lines)
    clean = {i: t for i, t in single.items() if question not in t}
    assert len(texts) > len(good) == len(lines) > len(single) > len(clean) and lines != good
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    want = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in clean.items()}
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: list(r.ids) for r in got} == want and len(got) == len(want)
    assert all(r.n_tokens == len(r.ids) for r in got)
