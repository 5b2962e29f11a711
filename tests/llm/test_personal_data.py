from roomwise.llm import personal_data as P


def found(spark, texts):
    rows = P.find(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)).collect()
    return {r.doc_id: [s.kind for s in r.spans if s.kind.endswith("_like")] for r in rows}


# All numbers are made up for the tests.
def test_contexts_rich_in_unseen_numbers_are_trusted(spark):
    seeds = [f"Please call me at +1 555 100 {n:04}." for n in range(30)]
    unseen = [f"Please call me at 555 867 {n:04}." for n in range(30)]
    orders = [f"We shipped order {n + 70000} today." for n in range(30)]
    likes = found(spark, seeds + unseen + orders)
    assert [likes[n] for n in range(90)] == [[]] * 30 + [["phone_like"]] * 30 + [[]] * 30


def test_discovered_numbers_lead_to_further_contexts(spark):
    texts = [f"Please call me at +1 555 100 {n:04}." for n in range(8)]
    texts += [f"Please call me at 555 867 {n:04}." for n in range(8)]
    texts += [f"Her pager is 555-867-{n:04}." for n in range(8)] + [f"Her pager is 555-222-{n:04}." for n in range(6)]
    texts += [f"Ring Bob via 555.222.{n:04}." for n in range(6)] + ["Ring Bob via 555 333 0001."]
    likes = found(spark, texts)
    assert [likes[n] for n in range(len(texts))] == [[]] * 8 + [["phone_like"]] * 29


def test_identifiers_with_letters_are_discovered(spark):
    texts = [f"Her mail address is ann{n}@mail.example now." for n in range(12)]
    texts += [f"Her mail address is bob{n} at post dot example now." for n in range(6)]
    texts += [f"His account at +1 555 100 {n:04} works." for n in range(12)] + [f"His account at XK-{n}204Q works." for n in range(6)]
    texts += [f"The model A{n}00x is sold out." for n in range(12)]
    likes = found(spark, texts)
    assert [likes[n] for n in range(len(texts))] == [[]] * 12 + [["email_like"]] * 6 + [[]] * 12 + [["phone_like"]] * 6 + [[]] * 12
    [row] = P.find(spark.createDataFrame([(0, texts[12])], "doc_id int, text string"), least_seeds=1).collect()
    assert row.spans == []
