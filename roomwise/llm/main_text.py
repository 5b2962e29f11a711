"""Main text of web pages by composite text density.

Elements that never hold main text (menus, headers, footers, forms, scripts, and whatever calls
itself an advert, notice, sidebar or comment section) are cut off. A name alone does not cut off
the page's largest ``article`` or ``main`` element, nor most of its unlinked text: that is a layout
wrapper such as "has-sidebar". Every other node of the page
gets a density: its characters per tag, lowered by the share of them that stand in links. The node
whose children have the largest density sum is the core of the article. The lowest density on
the path from the core up to the body is the threshold for everything beside that path; an
``article`` or ``main`` element on the path bounds the text, together with elements of its kind right beside
it that reach the threshold. Nothing inside the core is dropped.

Pages may be cut off anywhere, leave tags open or hold no markup at all. Null and empty pages give
an empty text. White space within a block becomes one space, as do the gaps between blocks.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
BOILERPLATE = frozenset("head nav header footer aside form button select menu dialog object canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Words that mark an element as something else than the article when they stand in its class or id.
HINTS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices overlay popup promo promotion "
    "promoted related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Of these, the words for what readers write, which may be longer than the article.
TALK = ("comment", "disqus", "repl", "respond")
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("body article main section div table ul ol dl blockquote td th aside nav form footer header".split())


def judge(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether an element is boilerplate for certain, and its class and id if they hint at that."""
    hints = ""
    if tag in BOILERPLATE:
        return True, hints
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True, hints
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True, hints
        if name in ("class", "id") and tag not in ("body", "html") and HINTS & set(re.split(r"[^a-z]+", value)):
            hints += f" {value}"
    return False, hints


class Page:
    """The nodes of a page in document order, and its pieces of text with their node and block."""

    def __init__(self, source: str):
        self.tag, self.parent, self.cut = ["body"], [0], [False]
        self.texts: list[tuple[int, int, str]] = []
        self.hints: dict[int, str] = {}
        self.open, self.block = [0], 0
        at = 0
        for m in MARKUP.finditer(source):
            self._text(source[at : m.start()])
            at = m.end()
            if m[3]:
                self._tag(m[3].lower(), bool(m[2]), m[4])
        self._text(source[at:])
        if self.hints:
            self._cut_hinted()

    def _text(self, text: str) -> None:
        node = self.open[-1]
        if text and not self.cut[node]:
            self.texts.append((node, self.block, html.unescape(text) if "&" in text else text))

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[k]]
            if tag in tags:
                del self.open[k:]
                return
            if tag in within:
                return

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        self.block += tag not in INLINE
        if ends:
            self._close({tag})
        elif tag not in ("html", "body"):
            if tag not in INLINE and tag not in VOID:
                self._close({"p"}, SCOPES)
            if tag in CLOSED_BY:
                self._close(CLOSED_BY[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
            if tag in VOID and tag != "img":
                return
            up = self.open[-1]
            self.tag.append(tag)
            self.parent.append(up)
            certain, hints = (True, "") if self.cut[up] else judge(tag, attributes)
            self.cut.append(certain)
            if hints:
                self.hints[len(self.tag) - 1] = hints
            if tag not in VOID and not attributes.endswith("/"):
                self.open.append(len(self.tag) - 1)

    def _cut_hinted(self) -> None:
        """Cut off the elements with a hint, unless they hold the largest article or most of the unlinked text.

        What readers write counts as neither, as long as the page has other text.
        """
        n = len(self.tag)
        named = {k: h for k, h in self.hints.items() if self.tag[k] not in ("article", "main")}
        talk = {k for k, h in named.items() if any(word.startswith(TALK) for word in h.split())}
        linked, in_talk, chars = [False] * n, [False] * n, [0] * n
        for k in range(1, n):
            linked[k] = linked[self.parent[k]] or self.tag[k] == "a"
            in_talk[k] = in_talk[self.parent[k]] or k in talk
        for node, _, text in self.texts:
            if not linked[node]:
                chars[node] += len(text.strip())
        for k in range(n - 1, 0, -1):
            if k not in talk:
                chars[self.parent[k]] += chars[k]
        articles = [k for k in range(1, n) if self.tag[k] in ("article", "main") and chars[k] and k not in self.hints]
        holders, k = set(), max(articles, key=lambda k: (not in_talk[k], chars[k]), default=0)
        while k:
            holders.add(k)
            k = self.parent[k]
        for k in range(1, n):
            spared = k in holders or (not chars[0] if k in talk else 2 * chars[k] > chars[0])
            self.cut[k] = self.cut[k] or self.cut[self.parent[k]] or k in named and not spared
        self.texts = [t for t in self.texts if not self.cut[t[0]]]

    def densities(self) -> list[float]:
        """Composite text density of every node: characters per tag, adjusted by the links below it."""
        n = len(self.tag)
        chars, tags, link_chars, links = [0] * n, [1] * n, [0] * n, [0] * n
        for node, _, text in self.texts:
            chars[node] += len(text.strip())
        for k in range(n - 1, -1, -1):
            if self.tag[k] == "a":
                link_chars[k], links[k] = chars[k], links[k] + 1
            if k and not self.cut[k]:
                up = self.parent[k]
                for of in (chars, tags, link_chars, links):
                    of[up] += of[k]
        body = link_chars[0] / max(1, chars[0])
        out = []
        for c, t, lc, lt in zip(chars, tags, link_chars, links, strict=True):
            base = math.log(c / max(1, c - lc) * lc + body * c + math.e)
            ratio = c / max(1, lc) * t / max(1, lt)
            out.append(c / t * math.log(ratio) / math.log(base) if c and ratio > 1 and base > 1 else c / t if c and not lc else 0.0)
        return out

    def main_text(self) -> str:
        density = self.densities()
        total = [0.0] * len(density)
        for k in range(1, len(density)):
            total[self.parent[k]] += density[k]
        core = max(range(len(total)), key=total.__getitem__)
        path = [core]
        while path[-1]:
            path.append(self.parent[path[-1]])
        bound = next((k for k in path if self.tag[k] in ("article", "main")), None)
        threshold = min(density[k] for k in path)
        inside = [False] * len(density)
        on_path = set(path)
        for k in range(len(density)):
            if k in on_path:
                inside[k] = True
            elif self.parent[k] in on_path and self.parent[k] != core and bound is None:
                inside[k] = density[k] >= threshold
            else:
                inside[k] = inside[self.parent[k]]
        if bound is not None:
            # An article can be split into several elements of one kind.
            beside = [k for k in range(1, len(density)) if self.parent[k] == self.parent[bound] and self.tag[k] == self.tag[bound] and density[k] >= threshold]
            inside = [False] * len(density)
            for k in {bound, *beside}:
                inside[k] = True
            for k in range(1, len(density)):
                inside[k] = inside[k] or inside[self.parent[k]]
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.texts:
            if inside[node]:
                blocks.setdefault(block, []).append(text)
        return " ".join(" ".join("".join(b) for b in blocks.values()).split())


def extract(source: str | None) -> str:
    """The main text of one page."""
    return Page(source).main_text() if source else ""


def main_text(page: Column | str) -> Column:
    """The main text of a column of HTML pages."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(texts, "string")(page)
