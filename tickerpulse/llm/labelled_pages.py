"""Labelled training pages for the main-text model.

The pages are invented.  Each layout is filled with invented sentences; a
block that belongs to the article starts with the mark."""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN = "⌗"

#: {h} heading, {s} short sentence, {m} medium paragraph, {l} long paragraph, {w} a word or two.
LAYOUTS = (
    "<head><title>{h}</title></head><nav><ul><li><a>{w}</a></li><li><a>{w}</a></li><li><a>{w}</a></li></ul></nav>"
    "<div class=ad>{m}</div><article><h1>*{h}</h1><p>*{l}</p><p>*{s}</p><p>*{m}</p><p>*{w}.</p></article><footer>© {w} · {s}</footer>",
    "<head><title>{h}</title></head><header><h1>{w}</h1><p>{s}</p></header><div class=menu><a>{w}</a></div><main><h1>*{h}</h1>"
    "<p>*{m}</p><h2>*{h}</h2><p>*{l}</p><ul><li>*{s}</li><li>*{s}</li></ul></main><aside><h3>{h}</h3><p>{m}</p></aside><footer><p>{m}</p></footer>",
    "<div id=cookie-notice><p>{m}</p><button>{w}</button></div><div id=header>{w}</div><div class=post-content><h1>*{h}</h1>"
    "<div>*{l}</div><div>*{m}</div><p>*{s}</p></div><div class=comments><h3>{w}</h3><div><p>{m}</p></div><div><p>{l}</p></div></div>"
    "<div id=footer>{s}</div>",
    "<div class=navbar><a>{w}</a><p><a>{w}</a></p></div><article><header><h1>*{h}</h1></header><p>*{l}</p><aside><p>{m}</p></aside>"
    "<p>*{m}</p><form><label>{w}</label><p>{s}</p></form><p>*{l}</p><section class=comments><p>{m}</p><p>{l}</p></section></article>",
    "<table><tr><td>{w}</td></tr></table><p><a>{w}</a></p><h1>*{h}</h1><p>*{l}</p><p>*{l}</p><p>*{s}</p><p>*{m}</p><p>© {s}</p>",
    "<div class=banner><p>{m}</p></div><div class=sidebar><h3>{h}</h3><p>{l}</p><ul><li><a>{h}</a></li><li><a>{h}</a></li></ul></div>"
    "<div class=article-body><p>*{m}</p><blockquote>*{m}</blockquote><p>*{s}</p><pre>*{s}</pre><table><tr><td>*{w}</td><td>*{w}</td></tr></table>"
    "</div><div class=related><h4>{w}</h4><a>{h}</a></div><div class=newsletter><p>{m}</p></div>",
    "<nav><a>{w}</a></nav><article><h1>*{h}</h1><p>*{s}</p></article><footer>{s}</footer>",
    "<nav><ul><li>{w}</li><li>{w}</li></ul></nav><div role=alert>{m}</div><main><article><h2>*{h}</h2><p>*{m}</p><div class=advert><p>{m}</p></div>"
    "<p>*{m}</p><figure>*{s}</figure><div class=share><a>{w}</a></div></article><div id=comments><p>{l}</p></div></main><footer><p>{l}</p></footer>",
    "<header class=site-header><h1>{w}</h1><nav><a>{w}</a></nav></header><article><header><h1>*{h}</h1><p>*{s}</p></header><p>*{m}</p><p>*{l}</p>"
    "<footer><p>{w} {w}</p></footer></article><footer>{s}</footer>",
    "<header><h1>{w}</h1></header><article><header><h1>*{h}</h1></header><p>*{m}</p><p>*{m}</p></article><footer>© {w}</footer>",
    "<header><h1>{w}</h1></header><main><h1>*{h}</h1><p>*{l}</p></main><footer>{s}</footer>",
    "<div class='layout sidebar-right'><div class=content><h1>*{h}</h1><p>*{l}</p><p>*{m}</p><p>*{s}</p></div>"
    "<div class=sidebar><div class=text><p>{m}</p><p>{s}</p></div></div></div>",
    "<div class='page banner-wrap'><main class=entry-content><h1>*{h}</h1><p>*{m}</p><p>*{s}</p><p>*{m}</p></main></div>"
    "<div class='comment-list'><div class=comment-body><p>{l}</p></div><div class=comment-body><p>{s}</p></div></div>",
    "<form class=search><label>{w}</label></form><nav>{w}</nav><div class=promo>{s}</div><footer>{m}</footer>",
)
LENGTHS = {"w": (1, 2), "h": (3, 12), "s": (4, 12), "m": (15, 45), "l": (50, 160)}


def labelled_pages(copies: int = 6) -> Iterator[str]:
    """Every layout, filled several times with random words."""
    chance = random.Random(5)

    def sentence(kind: str) -> str:
        words = ["".join(chance.choices("aeinorst", k=chance.randint(2, 9))) for _ in range(chance.randint(*LENGTHS[kind]))]
        text = " ".join(w + "," * (chance.random() < 0.08) for w in words).capitalize()
        return text if kind in "wh" else text.rstrip(",") + "."

    for layout in LAYOUTS * copies:
        for kind in LENGTHS:
            while "{" + kind + "}" in layout:
                layout = layout.replace("{" + kind + "}", sentence(kind), 1)
        yield layout.replace("*", MAIN)
