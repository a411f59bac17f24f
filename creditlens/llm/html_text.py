"""Main text of web pages by a tree-structured graphical model.

A page becomes a tree of its block elements, with runs of text as leaves. Every
node is either main text or not. Its tag, its class names, the length and links
of its text and how much of the page's text it holds speak for one of these;
potentials between parent and child make neighbours agree. Messages passed up the tree and down again give every
node its exact probability, and text is kept from one half on. All potentials
are learnt from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from math import exp, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.session import ship_package


_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z""",
    re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
"""Elements that start a block of text."""

HIDDEN = frozenset("button iframe math noscript object script select style svg template textarea title".split())
"""Elements whose content is never text of the page."""

RAW = frozenset("iframe script style textarea title".split())
"""Hidden elements that hold no tags and, left open, go on to the end of the page."""

ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}}
"""Open elements that a new one of the same list or table ends."""

ASIDE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice outbrain pager pagination
popup promo promoted reactions recommended related replies reply search share sharing sidebar signup skip social sponsor
sponsored subscribe taboola tags toolbar topbar widget""".split())
"""Words of class names, ids and roles that name something beside the main text."""

MAIN_NAMES = frozenset("article body content entry main post story text".split())
"""Words of class names, ids and roles that name the main text."""


@dataclass
class Page:
    """Nodes in page order: the parent's number, what can be seen of the node, and the text of leaves."""

    parents: list[int] = field(default_factory=list)
    signs: list[tuple[str, ...]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add(self, parent: int, signs: tuple[str, ...], text: str = "") -> int:
        self.parents.append(parent)
        self.signs.append(signs)
        self.texts.append(text)
        return len(self.parents) - 1


def read_page(html: str) -> Page:
    """Builds the tree of a page; tags that are missing, doubled or cut off do no harm."""
    page, links, closings = Page(), {}, {}
    open_nodes, open_tags = [page.add(-1, ("tag root",))], ["root"]
    pieces: list[str] = []
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = "".join(pieces)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                share = linked / max(1, sum(map(len, pieces)))
                size = "short" if len(text) < 40 else "medium" if len(text) < 160 else "long"
                linking, kind = ("all", "link") if share > 0.7 else ("some" if share else "none", "text")
                leaf = page.add(open_nodes[-1], (f"size {size}", f"links {linking}", f"{kind} in {open_tags[-1]}"), text)
                links[leaf] = min(1.0, share)
            pieces.clear()
            linked = 0

    while at < len(html):
        token = _TOKEN.search(html, at)
        start, end = token.span() if token else (len(html), len(html))
        if start > at:
            pieces.append(html[at:start])
            linked += (start - at) * bool(in_link)
        elif start == at == end:
            break
        at = end
        tag = token[2].lower() if token and token[2] else ""
        if not tag:
            continue
        if tag in HIDDEN:
            if not token[1] and not token[3].endswith("/"):
                at = _hidden_end(html, at, tag, open_tags, closings)
        elif tag == "a":
            in_link = not token[1]
        elif tag == "br":
            flush()
        elif tag in BLOCKS:
            flush()
            in_link = 0
            if token[1]:
                if tag in open_tags:
                    depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
                    del open_nodes[depth:], open_tags[depth:]
                continue
            if open_tags[-1] == "p" or open_tags[-1] in ENDS_LIKE.get(tag, ()):
                open_nodes.pop(), open_tags.pop()
            if tag == "tr" and open_tags[-1] == "tr":
                open_nodes.pop(), open_tags.pop()
            node = page.add(open_nodes[-1], (f"tag {tag}", f"name {_named(token[3])}", f"{tag} in {open_tags[-1]}"))
            if tag != "hr":
                open_nodes.append(node), open_tags.append(tag)
    flush()
    _add_shares(page, links)
    return page


def _add_shares(page: Page, links: dict[int, float]) -> None:
    """Tells each element how much of the page's text outside links it holds, and whether links fill it."""
    plain = [len(t) * (1 - links.get(node, 0)) for node, t in enumerate(page.texts)]
    whole = [len(t) for t in page.texts]
    for node in range(len(whole) - 1, 0, -1):
        plain[page.parents[node]] += plain[node]
        whole[page.parents[node]] += whole[node]
    for node, text in enumerate(page.texts):
        if node and not text and whole[node]:
            share = plain[node] / max(1.0, plain[0])
            held = "most" if share > 0.5 else "much" if share > 0.15 else "little"
            page.signs[node] += (f"holds {held}", f"filled {'links' if plain[node] < 0.4 * whole[node] else 'text'}")


def _hidden_end(html: str, at: int, tag: str, open_tags: list[str], closings: dict) -> int:
    """Where a hidden element ends: behind its closing tag, or at the next block if the one around it ends before that.

    ``closings`` keeps the last search for a closing tag of each kind, so many open elements do not repeat it.
    """
    start, close = closings.get(tag, (len(html) + 1, None))
    if at < start or close and close.start() < at:
        close = _closing(tag).search(html, at)
        closings[tag] = at, close
    if tag in RAW:
        return close.end() if close else len(html)
    next_block, inside = len(html), Counter()
    while close and (token := _TOKEN.search(html, at)):
        at, name = token.end(), (token[2] or "").lower()
        if name == tag and token[1]:
            return at
        if name in RAW and not token[1] and not token[3].endswith("/"):
            at = _hidden_end(html, at, name, open_tags, closings)
        elif name in BLOCKS:
            next_block = min(next_block, token.start())
            if token[1] and not inside[name] and name in open_tags:
                return next_block
            inside[name] = max(0, inside[name] + (-1 if token[1] else 1))
    while not close and (token := _TOKEN.search(html, at)):
        if (token[2] or "").lower() in BLOCKS:
            return token.start()
        at = token.end()
    return next_block


@cache
def _closing(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}[^>]*>", re.I)


def _named(attributes: str) -> str:
    """Whether class, id and role name a thing beside the main text, the main text, or neither."""
    if "=" not in attributes:
        return "none"
    words = {w.lower() for value in _NAMES.findall(attributes) for w in _WORDS.findall(value)}
    return "aside" if words & ASIDE_NAMES else "main" if words & MAIN_NAMES else "none"


@dataclass(frozen=True)
class ContentModel:
    """Weight of each sign for main text, and of every move from a parent's state to an element's or a leaf's."""

    signs: dict[str, float]
    moves: dict[tuple[bool, int, int], float]

    def messages(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log odds of every node from its subtree, of its message to the parent, and from the whole page."""
        factors = [[exp(self.moves[leaf, a, b]) for a in (0, 1) for b in (0, 1)] for leaf in (False, True)]
        count = len(page.parents)
        below = [sum(self.signs.get(s, 0.0) for s in signs) for signs in page.signs]
        message = [0.0] * count
        for node in range(count - 1, 0, -1):
            stay, enter, leave, go_on = factors[page.texts[node] != ""]
            odds = _odds(below[node])
            message[node] = log((leave + go_on * odds) / (stay + enter * odds))
            below[page.parents[node]] += message[node]
        belief = below[:1] + [0.0] * (count - 1)
        for node in range(1, count):
            stay, enter, leave, go_on = factors[page.texts[node] != ""]
            odds = _odds(belief[page.parents[node]] - message[node])
            belief[node] = below[node] + log((enter + go_on * odds) / (stay + leave * odds))
        return below, message, belief

    def extract(self, html: str | None) -> str:
        """The main text, a line for each block: all leaves that are likelier main text than not."""
        page = read_page(html or "")
        return "\n".join(t for t, belief in zip(page.texts, self.messages(page)[2]) if t and belief >= 0)


def _odds(logarithm: float) -> float:
    return exp(max(-300.0, min(logarithm, 300.0)))


def _labels(page: Page, text: str) -> list[int]:
    """A leaf is main text if it is a line of the page's main text, an element if most characters in it are."""
    lines = set(text.split("\n"))
    inside, whole = [len(t) * (t in lines) for t in page.texts], [len(t) for t in page.texts]
    for node in range(len(page.texts) - 1, 0, -1):
        inside[page.parents[node]] += inside[node]
        whole[page.parents[node]] += whole[node]
    return [0] + [int(2 * i > w) for i, w in zip(inside[1:], whole[1:])]


def train_content(pages: Iterable[tuple[str, str]], steps: int = 250, rate: float = 0.5) -> ContentModel:
    """Learns from pages (html, main text with a line for each block) by climbing their penalised likelihood.

    Each step compares how often signs and moves occur with main text in the
    labelled pages and how often the messages expect them to.
    """
    known = [(page, _labels(page, text)) for page, text in ((read_page(html), text) for html, text in pages)]
    seen: Counter = Counter()
    for page, labels in known:
        for node, (signs, parent) in enumerate(zip(page.signs, page.parents)):
            seen.update({s: labels[node] for s in signs})
            if node:
                seen[page.texts[node] != "", labels[parent], labels[node]] += 1
    moves = [(leaf, a, b) for leaf in (False, True) for a in (0, 1) for b in (0, 1)]
    weights = dict.fromkeys([*seen, *moves], 0.0)
    squares = dict.fromkeys(weights, 1.0)
    for _ in range(steps):
        model = _model(weights)
        gap = Counter({k: seen[k] - 0.05 * w for k, w in weights.items()})
        for page, _labelled in known:
            below, message, belief = model.messages(page)
            for node, (signs, parent) in enumerate(zip(page.signs, page.parents)):
                odds = _odds(belief[node])
                for sign in signs:
                    gap[sign] -= odds / (1 + odds)
                if node:
                    above, under = _odds(belief[parent] - message[node]), _odds(below[node])
                    joint = {move: exp(weights[move]) * (above if move[1] else 1) * (under if move[2] else 1)
                             for move in moves if move[0] == (page.texts[node] != "")}
                    total = sum(joint.values())
                    for move, value in joint.items():
                        gap[move] -= value / total
        for k, slope in gap.items():
            squares[k] += slope ** 2
            weights[k] += rate * slope / squares[k] ** 0.5 * 2
    return _model(weights)


def _model(weights: dict) -> ContentModel:
    return ContentModel({k: w for k, w in weights.items() if isinstance(k, str)},
                        {k: w for k, w in weights.items() if not isinstance(k, str)})


def main_text(model: ContentModel, html: str = "html") -> Column:
    """Main text of a whole page; empty for null and for pages without any."""
    ship_package()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(model.extract)

    return extracted(F.coalesce(html, F.lit("")))
