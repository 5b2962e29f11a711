import random
import re

import numpy as np

from roomwise.llm.bloom import Filter
from roomwise.llm.url_filter import judge

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block"), ("a.b.net", "/", "allow")]


def plain(url, listed):
    """The verdict of one URL by the definitions, rule by rule."""
    def cut(u):
        m = re.search(r"://([^/?#]*)([^?#]*)", u or "", re.S)
        return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    host, path = cut(url)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if url and "://" in url and (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    pages = {(h, p.rstrip("/")) for h, p in map(cut, listed)}
    return host, path, None, "block" if url and "://" in url and (host, path.rstrip("/")) in pages else "allow"


def test_equals_the_definitions(spark):
    rng = random.Random(4)
    hosts = ["example.com", "WWW.Example.com", "x.example.com", "notexample.com", "b.net", "a.b.net", "c.a.b.net", "z.org", "Z.org:80", "com", "", "a..org"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/', '/en/1', '/es/2', '/espresso', '/p/3/'])}{rng.choice(['', '?q=/en/', '#top'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "http://", "http://a.org/x\ny", "http://" + "a." * 3000 + "net/es" + "/x" * 3000, *urls[:5]]
    listed = [u for u in urls[:400:7]] + [None, "nothing"]
    out = judge(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string"),
                spark.createDataFrame(RULES, "host string, path string, verdict string"), spark.createDataFrame([(u,) for u in listed], "url string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == {i: plain(u, listed) for i, u in enumerate(urls)}


def test_no_rules_no_list_no_urls(spark):
    urls = spark.createDataFrame([("http://a.org/",)], "url string")
    rules, listed = spark.createDataFrame([], "host string, path string, verdict string"), urls.limit(0)
    assert [r.verdict for r in judge(urls, rules, listed).collect()] == ["allow"]
    assert judge(listed, rules, urls).count() == 0


def test_filter_holds_all_members_and_few_others(spark):
    known = Filter.build(spark.range(20000).selectExpr("xxhash64(id)"))
    inside = np.array([r[0] for r in spark.range(20000).selectExpr("xxhash64(id)").collect()])
    outside = np.array([r[0] for r in spark.range(100000, 120000).selectExpr("xxhash64(id)").collect()])
    assert known.may_hold(inside).all() and known.may_hold(outside).mean() < 0.02
