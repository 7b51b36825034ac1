"""Labelled web pages to learn text extraction from.

The pages are made up: each puts an article of random prose between the parts
that surround articles on the web, under the element and class names that sites
commonly give them.
"""

from __future__ import annotations

import random

ARTICLES = [
    "<article>", "<article class='post'>", "<main>", "<main id='content'>", "<div class='content'>",
    "<div class='article-body'>", "<div id='story'>", "<div class='entry text'>", "<section class='article'>",
    "<div class='post-content'>", "<div itemprop='articleBody'>", "<div>", "<td>",
]
#: Elements around text that is not part of the article.
MENUS = [
    "<nav>", "<ul class='menu'>", "<div class='navbar'>", "<div id='nav'>", "<div class='breadcrumbs'>", "<header>",
    "<div role='navigation'>", "<div class='tags'>", "<div class='pagination'>", "<div class='toolbar'>",
]
AROUND = [
    "<header>", "<div class='header'>", "<div id='masthead'>", "<footer>", "<div class='footer'>", "<div id='copyright'>",
    "<aside>", "<div class='sidebar'>", "<div class='widget'>", "<div class='related'>", "<div class='recommended'>",
    "<div class='trending'>", "<div role='complementary'>", "<div role='contentinfo'>", "<div class='social share'>",
    "<div class='legal'>",
]
INSIDE = [
    "<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='advertisement'>",
    "<div class='sponsored'>", "<div class='promo'>", "<div class='banner'>", "<div class='cookie'>",
    "<div class='cookies consent'>", "<div class='notice'>", "<div role='alert'>", "<div class='popup'>",
    "<div class='modal'>", "<form>", "<form class='newsletter'>", "<div class='subscribe'>", "<div class='signup'>",
    "<div class='login'>", "<div class='search'>", "<aside>", "<nav>", "<footer>",
]
COMMENTS = [
    "<section class='comments'>", "<div id='comments'>", "<div class='comment'>", "<ul class='comment-list'>",
    "<div class='replies'>", "<div class='discussion'>", "<div id='respond'>",
]


def _closing(start: str) -> str:
    return f"</{start[1:].split()[0].rstrip('>')}>"


def labelled_pages(count: int = 400, seed: int = 0) -> list[tuple[str, set[str]]]:
    """Pairs of a page's html and the texts of its article's blocks."""
    rng = random.Random(seed)

    def prose(least: int, most: int) -> str:
        words = ["".join(rng.choices("aeinorstlmd", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "?", "", ":"])

    def surrounding(starts: list[str]) -> str:
        start = rng.choice(starts)
        if start in MENUS:
            inner = "".join(f"<li><a href='#'>{prose(1, 2)}</a></li>" for _ in range(rng.randint(2, 7)))
        elif start in COMMENTS:
            inner = "".join(f"<p>{prose(2, 60)}</p>" for _ in range(rng.randint(1, 5)))
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3>", "<p><a href='#'>{}</a></p>"]).format(prose(1, 40))
        return start + inner + _closing(start)

    pages = []
    for _ in range(count):
        wanted: set[str] = set()
        start = rng.choice(ARTICLES)
        body = []
        for n in range(rng.randint(1, 12)):
            text = prose(1, rng.choice([3, 20, 120]))
            wanted.add(text)
            tag = "h1" if n == 0 and rng.random() < 0.7 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre"])
            body.append(f"<{tag}>{text}</{tag}>")
            if rng.random() < 0.12:
                body.append(surrounding(INSIDE))
        if rng.random() < 0.15:
            body.append(surrounding(COMMENTS))
        before = [surrounding(rng.choice([MENUS, AROUND, INSIDE])) for _ in range(rng.randint(0, 4))]
        after = [surrounding(rng.choice([COMMENTS, AROUND, INSIDE, MENUS])) for _ in range(rng.randint(0, 4))]
        pages.append(("".join(["<body>", *before, start, *body, _closing(start), *after, "</body>"]), wanted))
    return pages
