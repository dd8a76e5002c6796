"""Labelled pages to train the extraction of main text.

The pages are composed from the parts that web pages are made of, in the tags
and class names in common use.  Each part says whether it is main text.
"""

from __future__ import annotations

import random

#: Markup of parts that are not main text; ``{}`` is a short text, ``{{}}`` a row of links.
OTHER_PARTS = {
    "top": ['<header><div class="logo">{}</div></header>', '<div id="header"><p>{}</p></div>', "<nav><ul>{{}}</ul></nav>",
            '<div class="menu"><ul>{{}}</ul></div>', '<div class="navbar" role="navigation">{{}}</div>',
            '<div class="breadcrumbs">{{}}</div>', '<div class="cookie-notice"><p>{}</p></div>',
            '<div id="cookie-banner">{}</div>', '<div class="ad">{}</div>', '<div class="banner">{}</div>',
            '<form class="search"><label>{}</label></form>', '<div class="notice"><p>{}</p></div>',
            '<div role="alert" class="alert">{}</div>'],
    "inside": ['<aside><p>{}</p></aside>', '<div class="ad">{}</div>', '<div class="advert"><p>{}</p></div>',
               '<div class="share social">{{}}</div>', '<div class="related"><h3>{}</h3><ul>{{}}</ul></div>',
               '<div class="newsletter"><form><p>{}</p></form></div>', '<div class="sponsored promo"><p>{}</p></div>',
               '<nav class="toc"><ul>{{}}</ul></nav>', '<div class="related-posts"><h3>{}</h3><ul>{{}}</ul></div>',
               '<div class="ad-slot">{}</div>', '<div class="google-ads"><p>{}</p></div>'],
    "bottom": ['<section class="comments"><h2>{}</h2><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>',
               '<div id="comments"><ol><li class="comment">{}</li><li class="comment">{}</li></ol></div>',
               '<div class="reply"><p>{}</p></div>', '<aside class="sidebar"><h3>{}</h3><p>{}</p></aside>',
               '<div id="sidebar"><p>{}</p><ul>{{}}</ul></div>', '<div class="subscribe"><form><p>{}</p></form></div>',
               '<footer>&copy; {}</footer>', '<footer><p>{}</p></footer>', '<div id="footer">&copy; {} &middot; 2020</div>',
               '<div class="related">{{}}</div>', '<div class="popup modal"><p>{}</p></div>',
               '<div class="disclaimer legal"><p>{}</p></div>',
               '<ol class="comment-list"><li><p>{}</p></li><li><p>{}</p></li></ol>',
               '<div id="respond" class="comment-respond"><p>{}</p></div>',
               '<section id="discussion"><div class="response"><p>{}</p></div><div class="response"><p>{}</p></div></section>',
               '<ul class="user-comments"><li><p>{}</p></li></ul>', '<div class="replies"><p>{}</p><p>{}</p></div>',
               '<div class="related-articles"><h3>{}</h3>{{}}</div>', '<div class="widget"><p>{}</p></div>'],
}
#: Around the main text.
FRAMES = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
          '<div id="content"><div class="post">{}</div></div>', '<div class="article-body">{}</div>',
          '<div class="entry-content">{}</div>', '<section class="story">{}</section>', "<div>{}</div>",
          '<div id="main" role="main">{}</div>']
MAIN_PARTS = ["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li><li>{}</li></ul>",
                                  "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>",
                                  "<figure><figcaption>{}</figcaption></figure>"]
#: Names of sections of the main text.  They share words with names of other parts, so a word alone decides little.
SECTIONS = ["related-work", "related-research", "ad-hoc", "ad-hoc-networks", "banner-history", "comment-on-method", "note",
            "social-history", "share-of-voters", "legal-background", "menu-of-the-day", "notice-period", "introduction",
            "section", "chapter", "abstract", "results", "methods", "references", "lead", "text", "body-copy"]
TITLES = ["<h1>{}</h1>", "<header><h1>{}</h1></header>", ""]
SYLLABLES = "an ber con de en fa gor hi in ka lo men ni or pa qui ra su ter un ver wo".split()


def _sentence(draw: random.Random, sentences: int) -> str:
    words = lambda: " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(2, 14)))
    return " ".join(words().capitalize() + draw.choice("...?!") for _ in range(sentences))


def _fill(part: str, draw: random.Random, longest: int) -> tuple[str, int]:
    """The part with made-up text, and how many blocks that makes."""
    count = 0
    links = "".join(f'<li><a href="/{i}">{_sentence(draw, 1)[:12]}</a></li>' for i in range(draw.randint(1, 5)))
    if "{{}}" in part:
        part, count = part.replace("{{}}", links), links.count("<li>")
    while "{}" in part:
        part, count = part.replace("{}", _sentence(draw, draw.randint(1, longest)), 1), count + 1
    return part, count


def labelled_pages(count: int = 400, seed: int = 7) -> list[tuple[str, list[int]]]:
    """Pages with a label for each of their blocks, in order: 1 for main text."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        labels: list[int] = []

        def add(part: str, label: int, longest: int) -> str:
            text, blocks = _fill(part, draw, longest)
            labels.extend([label] * blocks)
            return text

        page = "".join(add(part, 0, 3) for part in draw.sample(OTHER_PARTS["top"], draw.randint(0, 4)))
        main = add(draw.choice(TITLES), 1, 1)
        for _ in range(draw.randint(1, 9)):
            part = add(draw.choice(MAIN_PARTS), 1, 6)
            if draw.random() < 0.2:
                part = f'<{(tag := draw.choice(["div", "section"]))} {draw.choice(["id", "class"])}="{draw.choice(SECTIONS)}">{part}</{tag}>'
            main += part
            if draw.random() < 0.12:
                main += add(draw.choice(OTHER_PARTS["inside"]), 0, 3)
        bottom = draw.sample(OTHER_PARTS["bottom"], draw.randint(0, 5))
        if draw.random() < 0.3 and bottom:
            main += add(bottom.pop(), 0, 3)
        page += draw.choice(FRAMES).replace("{}", main)
        page += "".join(add(part, 0, 3) for part in bottom)
        pages.append((f"<!DOCTYPE html><html><head><title>x</title></head><body>{page}</body></html>", labels))
    return pages
