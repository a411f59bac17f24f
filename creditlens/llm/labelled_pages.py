"""Labelled web pages from which the text extraction learns.

The pages are invented. Each layout shows a usual way to arrange a page; elements
of the main text have the attribute `data-text`, which is removed before a page is
used. Every layout is filled four times, with long and short texts in the main
text ({main}) and beside it ({side}), so that length alone decides nothing.
"""

from __future__ import annotations

import re

from creditlens.llm.html_text import read_page

MAIN = ("The river rose for three days before anyone in the valley thought of moving the cattle to the upper fields, "
        "and by then the lower road was already closed to carts and to most people on foot.", "Yes.")
SIDE = ("Boots that keep you dry are on offer at the mill until the end of the month, and whoever buys two pairs gets "
        "a hat, a map of the valley and a year of letters from the editors without any further charge.", "Hats.")

LAYOUTS = [
    """<html><head><title>Flood</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">{side}</a></li>
    <li><a href="/s">Sport</a></li></ul></nav><div class="ad">{side}</div><article><h1 data-text>The flood</h1>
    <p data-text>{main}</p><p data-text>{main}</p><p data-text>So it was.</p></article><footer>&copy; {side}</footer></body></html>""",
    """<html><body><header><h1>Valley News</h1><p>{side}</p></header><div id="cookie-notice"><p>{side}</p><button>Accept</button>
    </div><main><article><h2 data-text>Water everywhere</h2><p data-text>{main}</p><ul><li data-text>Two bridges</li>
    <li data-text>{main}</li></ul><p data-text>{main}</p></article></main><aside class="sidebar"><h3>Most read</h3><p>{side}</p>
    <ul><li><a href="/1">Sheep on the roof</a></li><li><a href="/2">{side}</a></li></ul></aside><footer><p>{side}</p></footer></body></html>""",
    """<html><body><div class="header"><a href="/">Start</a></div><div class="menu"><a href="/a">A to Z</a> <a href="/m">{side}</a>
    </div><div class="content"><h1 data-text>A dry summer</h1><div data-text>{main}</div><div data-text>{main}</div><p data-text>Dust.
    </p></div><div class="sidebar"><div>{side}</div><div><p>{side}</p></div></div><div class="footer">{side}</div></body></html>""",
    """<html><body><nav><a href="/">{side}</a></nav><article><header><h1 data-text>Letters</h1></header><p data-text>{main}</p>
    <blockquote data-text>We moved the cows first.</blockquote><p data-text>{main}</p><aside class="related"><p>{side}</p>
    <a href="/x">The mill owner speaks</a></aside><form><label>Your mail</label><p>{side}</p></form><p data-text>{main}</p></article>
    <section id="comments"><h3>Comments</h3><div class="comment"><p>{side}</p></div><div class="comment"><p>First!</p></div>
    <ul><li><p>{side}</p></li></ul></section><footer>{side}</footer></body></html>""",
    """<html><body><nav><a href="/">Home</a></nav><article><h1 data-text>Prices</h1><table><tr><td data-text>Hay</td><td data-text>12
    </td></tr><tr><td data-text>Oats</td><td data-text>{main}</td></tr></table><p data-text>{main}</p><p data-text><a href="/full">The
    full list hangs at the mill</a></p><h3 data-text>Ask there</h3></article><div class="newsletter"><p>{side}</p></div><div
    class="advert">{side}</div><footer><ul><li><a href="/i">Imprint</a></li><li>{side}</li></ul></footer></body></html>""",
    """<html><body><section class="promo banner"><p>{side}</p></section><section class="post"><h1 data-text>Rain</h1><p data-text>{main}
    </p><h2 data-text>And wind</h2><p data-text>{main}</p><pre data-text>12 mm</pre></section><section class="comments"><p>{side}</p>
    <p>Agreed.</p></section><footer><p>{side}</p></footer></body></html>""",
    """<html><body><div id="nav"><ul><li><a href="/">Home</a></li></ul></div><article><p data-text>Short.</p><p data-text>{main}</p>
    <div class="share"><a href="/t">Tell a friend</a></div><div class="ad"><p>{side}</p></div><p data-text>They stayed.</p></article>
    <aside><p>{side}</p></aside><form><p>{side}</p></form></body></html>""",
    """<html><body><nav><ul><li><a href="/">{side}</a></li><li><a href="/n">News</a></li></ul></nav><article><h1 data-text>One line</h1>
    <p data-text>{main}</p></article><footer>{side}</footer></body></html>""",
]

PLAIN_LAYOUTS = [
    """<html><body><ul><li><a href="/">Home</a></li><li><a href="/n">News of the valley</a></li></ul><div><h1 data-text>Hay</h1>
    <p data-text>{long}</p><p data-text>{main}</p><p data-text>{long}</p></div><div><a href="/i">Imprint</a></div></body></html>""",
    """<html><body><div><a href="/">Home</a> <a href="/a">All villages</a></div><section><h2 data-text>The mill</h2><p data-text>{main}</p>
    <p data-text>{long}</p></section></body></html>""",
    """<html><body><table><tr><td><a href="/">Home</a><br><a href="/w">Weather</a></td><td><span data-text>{long}</span><br><br>
    <span data-text>{main}</span></td></tr></table></body></html>""",
    """<span data-text>{long}</span><br><span data-text>{main}</span>""",
    """<html><body><div><div><a href="/">Home</a></div><div><div data-text>{main}</div><div data-text>{long}</div><div data-text>{long}</div>
    </div><div><a href="/x">More of this</a></div></div></body></html>""",
    """<span data-text>{main}</span>""",
    """<html><body><a href="/">Home</a><br><span data-text>{main}</span><br><span data-text>{long}</span></body></html>""",
    """<html><body><h1 data-text>Snow</h1><p data-text>{long}</p><p data-text>{main}</p><p><a href="/b">Back</a></p></body></html>""",
    """<html><body><div class="sidebar"><p>{side}</p></div><div><h1 data-text>Ice</h1><p data-text>{long}</p><p data-text>{main}</p></div>
    <div id="comments"><div>{side}</div><p>{side}</p></div><div class="footer">{side}</div></body></html>""",
]
"""Pages that don't name their main text: it is what is neither links nor named as something else."""


def labelled_pages() -> list[tuple[str, str]]:
    """Pairs of a page and its main text."""
    pages = []
    filled = [layout.format(main=main, side=side) for layout in LAYOUTS for main in MAIN for side in SIDE]
    filled += [layout.format(main=main, long=MAIN[0], side=side) for layout in PLAIN_LAYOUTS for main in MAIN
               for side in SIDE[:1 + ("{side}" in layout)]]
    for marked in filled:
        kept = re.findall(r"<(\w+) data-text>(.*?)</\1>", marked, re.S)
        text = [t for _, part in kept for t in read_page(part).texts if t]
        pages.append((marked.replace(" data-text", ""), "\n".join(text)))
    return pages
