import html
import random

import pytest

from roomwise.llm.main_text import extract, main_text

# Pages made up for the tests.
NAV = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
FOOT = "<footer>&copy; 2024 Someone. All rights reserved by the people who made this page.</footer>"


def words(rng, n):
    return " ".join(rng.choice(["salt", "river", "a", "of", "Größe", "R&D", "<b>", "stone", "walks"]) for _ in range(n))


@pytest.mark.parametrize("wrap", ["<article>{}</article>", '<div class="content"><div>{}</div></div>', "<main><div>{}</div></main>"])
def test_whole_article_and_nothing_else(wrap):
    rng = random.Random(5)
    for _ in range(50):
        parts = [words(rng, rng.randrange(8, 60)) for _ in range(rng.randrange(2, 8))]
        body = "".join(f"<p>{html.escape(p)}</p>\n" for p in parts)
        page = (f"<html><head><title>Not me</title><style>p {{}}</style></head><body>{NAV}<div class='ad'>Buy this now, it is cheap.</div>"
                f"<script>var x = '</p>';</script>{wrap.format(body)}<div id='comments'><p>First! I liked this a lot, thanks for writing.</p></div>"
                f"<aside>Other stories that you may like</aside><form><input><button>Send</button></form>{FOOT}</body></html>")
        assert extract(page) == " ".join(" ".join(parts).split())


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("no markup   at all", "no markup at all"), ("<p>one<p>two", "one two"), ("<p>a<b>b</b>c<br>d</p>", "abc d"),
    ("<!-- <p>x</p> -->", ""), ("<article>&lt;p&gt; &amp;amp;</article>", "<p> &amp;"), ("<p title='a > b'>text</p>", "text"),
    ("<article><h1>Short</h1><p>x</article><footer>a much longer footer than the article", "Short x"), ("<p>cut off in a ta<b", "cut off in a ta"),
])
def test_odd_pages(page, text):
    assert extract(page) == text


@pytest.mark.parametrize("link", ['href="/hidden-gems"', 'title="the hidden valley"', 'href="?id=related"', "href=/x?class=ad", 'data-id="ad"'])
def test_values_are_not_taken_for_attributes(link):
    assert extract(f"<article><p>Walk to <a {link}>the valley</a> at dawn.</p></article>") == "Walk to the valley at dawn."
    assert extract(f"<article><p>Walk <a {link} hidden>the valley</a> at dawn.</p></article>") == "Walk at dawn."


@pytest.mark.parametrize("name", ["content has-sidebar", "content-sidebar-wrap", "sidebar-right"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_layout_wrappers_keep_their_article(name, tag):
    article = "The river rises in the hills and reaches the sea after nine days."
    side = '<div class="sidebar"><p>Read more.</p></div>'
    talk = f'<div class="comments"><article class="comment"><p>{"I walked there once. " * 9}</p></article></div>'
    assert extract(f'<body>{NAV}<div class="{name}"><{tag}><p>{article}</p></{tag}>{side}</div>{FOOT}</body>') == article
    assert extract(f'<body>{NAV}<div class="{name}"><{tag}><p>{article}</p></{tag}>{side}{talk}</div>{FOOT}</body>') == article
    assert extract(f"<body>{NAV}<{tag}><p>{article}</p></{tag}>{side}{talk}{FOOT}</body>") == article


def test_deep_and_long_pages():
    assert extract("<div>" * 20000 + "deep") == "deep"
    assert len(extract("<article>" + "<p>word</p>" * 50000 + "</article>")) == 5 * 50000 - 1


def test_column(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>"), (1, None)], "page_id int, html string")
    assert [r[0] for r in pages.select(main_text("html")).collect()] == ["a", ""]


def test_split_articles_stay_whole_and_adverts_go():
    parts = [f"Part {n} of the story goes on for a while by the river." for n in range(3)]
    advert = '<div class="adsbygoogle">Buy this now, it is cheap.</div>'
    page = f"<body>{NAV}<div>" + "".join(f"<article><p>{p}</p>{advert}</article>" for p in parts) + f"</div>{FOOT}</body>"
    assert extract(page) == " ".join(parts)
