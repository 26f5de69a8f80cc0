"""Labelled web pages to train the main-text extraction on.

The pages are made up: common layouts of articles and of what surrounds them, filled with
invented words. Each text block carries its label, 1 for main text.
"""

from __future__ import annotations

import random

# {t} is a few words, {s} a sentence, {p} a paragraph.
WRAPPERS = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<div id="post" class="post">{}</div>',
    '<div class="entry-content">{}</div>',
    '<div class="article-body">{}</div>',
    '<section class="story text">{}</section>',
    "<div><div>{}</div></div>",
]
MAIN_BLOCKS = [
    "<p>{p}</p>",
    "<p>{p}</p>",
    "<p>{s}</p>",
    "<p>{t}</p>",
    "<p><b>{s}<br>",
    "<p>{s} <a href='/x'>{t}</a> {s}</p>",
    "<h2>{t}</h2>",
    "<ul><li>{s}</li><li>{t}</li></ul>",
    "<ol><li>{s}</li></ol>",
    "<blockquote>{s}</blockquote>",
    "<pre>{s}</pre>",
    "<figure><figcaption>{s}</figcaption></figure>",
    "<table><tr><td>{t}</td><td>{s}</td></tr></table>",
    "<div>{p}</div>",
]
TITLES = ["<h1>{t}</h1>", "<h1>{s}</h1>", "<header><h1>{t}</h1></header>", '<h1 class="title">{t}</h1>']
ABOVE = [
    "<nav><ul><li><a href='/a'>{t}</a></li><li><a href='/b'>{t}</a></li><li><a href='/c'>{t}</a></li></ul></nav>",
    "<header><a href='/'>{t}</a><p>{s}</p></header>",
    "<div class='header' id='top'><h1>{t}</h1><p>{s}</p></div>",
    "<ul class='menu'><li><a href='/a'>{t}</a></li><li>{t}</li></ul>",
    "<div class='breadcrumb breadcrumbs'><a href='/'>{t}</a> {t}</div>",
    "<div class='cookie-notice' id='consent'><p>{s}</p><button>{t}</button></div>",
    "<div class='notice banner alert'>{s}</div>",
    "<form action='/search' class='search'><label>{t}</label><input></form>",
]
BETWEEN = [
    "<div class='ad'>{s}</div>",
    "<div class='ad'>{p}</div>",
    "<div class='ads advert advertisement'><p>{s}</p></div>",
    "<div class='sponsored promo'><p>{p}</p></div>",
    "<div class='share social'><a href='/s'>{t}</a></div>",
    "<form class='newsletter subscribe signup'><p>{s}</p><button>{t}</button></form>",
    "<aside>{p}</aside>",
    "<nav class='pagination'><a href='/2'>{t}</a></nav>",
]
BELOW = [
    "<aside class='sidebar'><h3>{t}</h3><ul><li><a href='/r'>{t}</a></li></ul><p>{p}</p></aside>",
    "<div class='sidebar widget' id='sidebar'><h2>{t}</h2><p>{s}</p></div>",
    "<div class='related recommended'><h3>{t}</h3><p><a href='/r'>{s}</a></p></div>",
    "<section class='comments' id='comments'><h2>{t}</h2><article class='comment'><p>{p}</p></article></section>",
    "<section id='comments'><article><p>{p}</p></article><article><p>{s}</p></article></section>",
    "<div class='comments'><div class='comment'><b>{t}</b><p>{p}</p></div><form><p>{t}</p></form></div>",
    "<ol class='comment-list'><li class='comment reply'><p>{p}</p></li></ol>",
    "<div id='disqus_thread' class='responses'><p>{p}</p></div>",
    "<footer>&copy; {t} &middot; {s}</footer>",
    "<footer><p>{s}</p><ul><li><a href='/i'>{t}</a></li></ul></footer>",
    "<div class='footer copyright' id='footer'><p>&copy; {s}</p></div>",
    "<form action='/login' class='login'><p>{s}</p></form>",
]


def labelled_pages(count: int, seed: int = 7) -> list[tuple[str, dict[str, int]]]:
    """`count` pages, each with the label of every word in it; a word occurs in one block only."""
    rng = random.Random(seed)
    return [_page(rng) for _ in range(count)]


def _page(rng: random.Random) -> tuple[str, dict[str, int]]:
    labels: dict[str, int] = {}

    def fill(template: str, label: int) -> str:
        for mark, low, high in (("{t}", 1, 6), ("{s}", 5, 20), ("{p}", 20, 120)):
            while mark in template:
                words = []
                for _ in range(rng.randint(low, high)):
                    words.append(f"w{len(labels)}" + "a" * rng.randint(0, 6))
                    labels[words[-1]] = label
                template = template.replace(mark, " ".join(words) + ("." if mark != "{t}" else ""), 1)
        return template

    def some(templates: list[str], most: int) -> list[str]:
        return [fill(t, 0) for t in rng.sample(templates, rng.randint(0, most))]

    above = some(ABOVE, 4) + some(BETWEEN, 2)
    main = [fill(rng.choice(TITLES), 1)] if rng.random() < 0.8 else []
    for _ in range(rng.randint(0 if main else 1, 12)):
        main.append(fill(rng.choice(MAIN_BLOCKS), 1))
        if rng.random() < 0.1:
            main.append(fill(rng.choice(BETWEEN), 0))
    inside = some(BELOW, 1) if rng.random() < 0.2 else []
    body = rng.choice(WRAPPERS).format("".join(main + inside))
    below = some(BETWEEN, 2) + some(BELOW, 5)
    return f"<html><head><title>x</title></head><body>{''.join(above)}{body}{''.join(below)}</body></html>", labels
