import random

import pytest

from roomwise.llm import decontamination as D

# Questions and documents made up for the tests.
QUESTIONS = [
    (1, "On Monday Alice had 12 apples and gave Bob 5 of them, so how many apples does Alice have after Bob ate 5 apples?"),
    (2, "A train leaves the old station at noon and travels 60 miles each hour until it reaches the next town."),
    (3, "Who wrote 12 plays?"), (6, "1 m 20 cm plus 3 m 40 cm minus 2 m 15 cm is?"),
    (5, "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"),
    (None, "This question has no identifier and is therefore never reported by anyone at all."), (4, None),
]


@pytest.fixture(scope="module")
def filler():
    rng = random.Random(9)
    return lambda n=40: " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."


def found(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    return {(r.doc_id, r.item_id) for r in D.matches(documents, spark.createDataFrame(QUESTIONS, "item_id int, text string")).collect()}


def test_copies_and_new_values_are_found(spark, filler):
    one, two = QUESTIONS[0][1], QUESTIONS[1][1]
    renamed = one.replace("Alice", "Carla").replace("Bob", "Dieter").replace("12", "940").replace("5", "31")
    confused = "On Monday Alice had 12 apples and gave Bob 5 of them, so how many apples does Carla have after Dieter ate 7 apples?"
    texts = [filler(), f"{filler()} {one} {filler()}", f"{filler()}\n{renamed}", two.upper(), two.replace("60 miles", "95 km"), confused,
             f"{one} {filler()} {two}", None, "", " ".join(two.split()[:7]), f"{filler(5000)} {two}"]
    assert found(spark, texts) == {(1, 1), (2, 1), (3, 2), (4, 2), (5, 1), (6, 1), (6, 2), (10, 2)}


def test_a_conflict_costs_only_its_own_windows(spark, filler):
    one = QUESTIONS[0][1]
    coinciding = one.replace("12", "4").replace("5", "4").replace("Alice", "Carla")
    slip = one.replace("Alice", "Carla").replace("ate 5", "ate 6")
    likeness = "On Monday Carla had 12 apples and gave Dieter 7 of"
    assert found(spark, [f"{filler()} {coinciding}", slip, likeness]) == {(0, 1), (1, 1)}


def test_names_are_found_in_any_case_and_place(spark, filler):
    one, tom = QUESTIONS[0][1], "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"
    anna = tom.replace("Tom", "Anna").replace("3", "8")
    texts = [one.lower(), f"{filler()} {one.upper()}", anna, f"How To Count. {filler()} {anna}", tom.lower(), filler()]
    assert found(spark, texts) == {(0, 1), (1, 1), (2, 5), (3, 5), (4, 5)}


def test_copies_of_short_and_numeric_questions_are_found(spark, filler):
    short, numeric = QUESTIONS[2][1], QUESTIONS[3][1]
    texts = [f"{filler()} {short} {short} {filler()}", short.lower(), short.replace("12", "13"), numeric, f"{filler()} {numeric}", numeric.replace("m", "km"), "Who wrote"]
    assert found(spark, texts) == {(0, 3), (1, 3), (3, 6), (4, 6)}


def test_equals_a_search_for_whole_questions(spark, filler):
    rng, texts, expected = random.Random(2), [], set()
    for n in range(300):
        item, text = rng.choice(QUESTIONS[:2])
        if n % 3:
            texts.append(filler(rng.randrange(60)))
        else:
            texts.append(f"{filler(rng.randrange(60))} {text} {filler(rng.randrange(60))}")
            expected.add((n, item))
    assert found(spark, texts) == expected


def test_filtering_keeps_clean_rows_and_columns(spark, odd_documents):
    questions = spark.createDataFrame(QUESTIONS, "item_id int, text string")
    assert sorted(map(str, D.without_questions(odd_documents, questions).collect())) == sorted(map(str, odd_documents.collect()))
    assert D.without_questions(odd_documents, questions.limit(0)).count() == odd_documents.count()
    assert D.matches(odd_documents.limit(0), questions).count() == 0
