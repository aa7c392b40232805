"""Labelled web pages to train the main-text model on.

The pages are made up by rule: common layouts of articles, and around or inside them the
menus, notices, adverts, forms and comments that sites add. Each text carries its label.
"""

from __future__ import annotations

import random
from functools import lru_cache

from salesledger.llm.html_text import Leaf, MainTextModel, leaf_blocks, train

# Opening tags whose content is the article, and those whose content is not.
ARTICLES = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">', '<div class="post-body entry">',
            '<section class="article-text">', '<div class="story">', '<article class="post">', '<div role="main">']
OTHERS = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="nav">', '<div class="breadcrumb">', '<div role="navigation">'],
    "short": ["<header>", '<div class="header">', '<div class="share social">', '<div class="toolbar">', '<div class="tags">', '<div class="meta">'],
    "text": ["<aside>", '<div class="sidebar">', '<div class="ad">', '<div class="ads advert">', '<div class="advertisement banner">', '<div class="promo sponsored">',
             '<div class="cookie notice">', '<div id="cookie-banner">', '<div class="consent">', '<div class="alert">', '<div class="related">', '<div class="widget">',
             '<div class="newsletter subscribe">', '<div class="popup modal">', "<form>", "<dialog>", '<div role="complementary">', '<div role="banner">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="comment-list">', '<div class="replies reply">', '<div class="discussion">'],
    "end": ["<footer>", '<div class="footer">', '<div id="footer" class="copyright">', '<div role="contentinfo">'],
}
MAIN = "①"  # marks the made-up texts that belong to the article


def _closing(opening: str) -> str:
    return "".join(f"</{part.split('>')[0].split()[0]}>" for part in reversed(opening.split("<")[1:]))


def _page(rng: random.Random) -> str:
    def words(low: int, high: int, end: str = ".") -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high))) + end

    def article_part() -> str:
        kind = rng.random()
        text = MAIN + words(1, 120, rng.choice([".", ".", ".", "!", "?", ":", ""]))
        if kind < 0.75:
            return f"<p>{text}</p>" if rng.random() < 0.8 else f"<p><b>{text}<br>"
        if kind < 0.85:
            level = rng.choice("2234")
            return f"<h{level}>{MAIN}{words(1, 9, '')}</h{level}>"
        if kind < 0.93:
            return "<ul>" + "".join(f"<li>{MAIN}{words(1, 20, '')}</li>" for _ in range(3)) + "</ul>"
        return rng.choice([f"<blockquote>{text}</blockquote>", f"<table><tr><td>{text}</td></tr></table>", f"<pre>{text}</pre>", f'<p><a href="/">{text}</a></p>'])

    def other(kind: str) -> str:
        opening = rng.choice(OTHERS[kind])
        if kind == "menu":
            inside = "".join(f'<li><a href="/">{words(1, 3, "")}</a></li>' for _ in range(rng.randint(2, 7)))
            inside = inside if rng.random() < 0.3 else f"<ul>{inside}</ul>"
        elif kind == "comments":
            inside = "".join(f"<div><b>{words(1, 2, '')}</b><p>{words(3, 60)}</p></div>" for _ in range(rng.randint(1, 4)))
        elif kind == "end":
            inside = rng.choice(["© ", "", "<p>"]) + words(2, 20, rng.choice([".", ""]))
        else:
            inside = rng.choice(["<p>", "", "<h3>", "<h2>", "<ul><li>", "<div>"]) + words(1, 12 if kind == "short" else 40, rng.choice([".", "!", ""]))
        return opening + inside + _closing(opening)

    opening = rng.choice(ARTICLES)
    body = [f"<h1>{MAIN}{words(2, 12, rng.choice(['', '.']))}</h1>"] if rng.random() < 0.9 else []
    body += [article_part() for _ in range(rng.choice([1, 2, 4, 8, 12]))]
    for kind in rng.choices(["text", "comments", "short"], k=rng.choice([0, 1, 2, 3])):
        body.insert(rng.randint(1, len(body)), other(kind))
    before = [other(k) for k in rng.choices(["menu", "short", "text"], k=rng.randint(0, 3))]
    after = [other(k) for k in rng.choices(["text", "comments", "menu", "end"], k=rng.randint(0, 2))] + [other("end")] * (rng.random() < 0.8)
    return f"<html><head><title>{words(2, 12, '')}</title></head><body>{''.join(before)}{opening}{''.join(body)}{_closing(opening)}{''.join(after)}</body></html>"


def labelled_pages(count: int = 600, seed: int = 7) -> list[tuple[list[Leaf], list[bool]]]:
    """Leaf blocks of made-up pages, with a label for each: whether it is main text."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        leaves = leaf_blocks(_page(rng))
        out.append(([Leaf(x.text.replace(MAIN, ""), x.ancestors, x.linked) for x in leaves], [MAIN in x.text for x in leaves]))
    return out


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The model trained on these pages."""
    return train(labelled_pages())
