"""Extract the main text of web pages with a conditional random field.

A page is cut into its leaf blocks of text.  Each block is described by the tags
and class names around it and by its text.  A linear-chain conditional random
field, trained on labelled pages, then finds the likeliest sequence of main and
other blocks (Viterbi), so a block is judged together with its neighbours.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from dutyroll.llm.page_labels import labelled_pages

#: Elements whose content is no markup and no text of the page; without an end they take the rest.
_SKIPPED = "script|style|noscript|iframe|title|textarea"
#: Elements whose text is not shown, or belongs to a control.
HIDDEN = {"<template>", "<svg>", "<object>", "<select>", "<button>", "<canvas>"}
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<skipped>{_SKIPPED})\b(?:[^>]*+>)(?:.*?</(?P=skipped)\s*>|.*\Z)
    | <(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^"'>]|"[^"]*+"|'[^']*+')*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_CONTEXT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that stand inside a line of text and don't end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr "
             "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
             "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
             "munderover none semantics".split())
VOID = set("area base col embed hr img input link meta param source track wbr br".split())
#: Elements that an opening tag of the same kind closes.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
LABELS = (0, 1)
#: Letters that names of the same kind have in common.
BEGINNING = 7


class Block(NamedTuple):
    text: str
    context: tuple[str, ...]
    link_characters: int


def _names(attributes: str) -> Iterator[str]:
    """Words of the class, id and role of an element, their beginnings, and pairs of neighbouring words.

    Names in the plural or run together begin alike; pairs tell ``related-work`` from ``related-posts``.
    """
    for value in _CONTEXT.findall(attributes):
        for name in value.strip("\"'").split():
            words = [word.lower() for word in _NAME_WORDS.findall(name)]
            yield from words
            yield from (f"{word[:BEGINNING]}*" for word in words if len(word) >= BEGINNING)
            yield from (f"{first}-{second}" for first, second in zip(words, words[1:]))


def cut_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order, without blank ones; broken and unclosed markup is tolerated."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    in_link = links = at = 0

    def finish() -> None:
        nonlocal links
        context = tuple(name for _, names in open_tags for name in names)
        if HIDDEN.isdisjoint(context) and (text := " ".join(html.unescape("".join(pieces)).split())):
            blocks.append(Block(text, context, links))
        pieces.clear()
        links = 0

    for match in _MARKUP.finditer(page):
        between = page[at:match.start()]
        at = match.end()
        if between:
            pieces.append(between)
            links += in_link and len(between)
        if not match["tag"]:
            continue
        tag, closing = match["tag"].lower(), match["close"]
        if tag in INLINE:
            if tag == "a":
                in_link = int(not closing)
            elif tag == "br":
                pieces.append(" ")
            continue
        finish()
        depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
        if closing:
            if depth is not None:
                del open_tags[depth:]
        elif tag not in VOID:
            if tag in CLOSED_BY_NEXT and depth is not None and depth == len(open_tags) - 1:
                del open_tags[depth:]
            open_tags.append((tag, (f"<{tag}>", *_names(match["attributes"]))))
    pieces.append(page[at:])
    finish()
    return blocks


def block_features(block: Block) -> list[str]:
    """What surrounds a block, and what its text looks like."""
    text, length = block.text, len(block.text)
    features = ["any", *set(block.context), f"size {min(6, int(math.log2(length + 1)) // 2)}",
                f"links {min(3, 4 * block.link_characters // length)}"]
    if block.context:
        inner = [name for name in block.context if name[0] == "<"][-1]
        features.append(f"inner {inner}")
    if text[-1] in ".!?:;\"'”»…。":
        features.append("sentence end")
    if "©" in text:
        features.append("copyright")
    return features


class PageModel(NamedTuple):
    """How much each feature speaks for main text, and the scores of label pairs."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def fit_page_model(pages: list[tuple[str, list[int]]], epochs: int = 12, rate: float = 0.2,
                   decay: float = 1e-4) -> PageModel:
    """Maximise the likelihood of the labels by stochastic gradient steps (forward-backward sums)."""
    weights: dict[str, float] = defaultdict(float)
    moves = [[0.0, 0.0], [0.0, 0.0]]
    known = [([block_features(b) for b in cut_blocks(page)], labels) for page, labels in pages]
    order = random.Random(0)
    for _ in range(epochs):
        order.shuffle(known)
        for features, labels in known:
            scores = [sum(weights[f] for f in own) for own in features]
            forward = [(0.0, scores[0])]
            for score in scores[1:]:
                last = forward[-1]
                forward.append(tuple(_log_add(last[0] + moves[0][k], last[1] + moves[1][k]) + k * score for k in LABELS))
            backward = [(0.0, 0.0)]
            for score in reversed(scores[1:]):
                later = backward[-1]
                backward.append(tuple(_log_add(moves[k][0] + later[0], moves[k][1] + score + later[1]) for k in LABELS))
            backward.reverse()
            total = _log_add(*forward[-1])
            steps = [[0.0, 0.0], [0.0, 0.0]]
            for i, own in enumerate(features):
                error = labels[i] - math.exp(forward[i][1] + backward[i][1] - total)
                for feature in own:
                    weights[feature] += rate * (error - decay * weights[feature])
                if i:
                    steps[labels[i - 1]][labels[i]] += 1
                    for a in LABELS:
                        for b in LABELS:
                            steps[a][b] -= math.exp(forward[i - 1][a] + moves[a][b] + b * scores[i] + backward[i][b] - total)
            moves = [[moves[a][b] + rate * steps[a][b] / len(features) for b in LABELS] for a in LABELS]
    return PageModel(dict(weights), tuple(map(tuple, moves)))


def label_blocks(blocks: list[Block], model: PageModel) -> list[int]:
    """The likeliest labels of all blocks together: 1 for main text."""
    best, steps = [0.0, 0.0], []
    for block in blocks:
        score = sum(model.weights.get(f, 0.0) for f in block_features(block))
        if steps:
            ways = [[best[a] + model.moves[a][b] for a in LABELS] for b in LABELS]
            steps.append([int(way[1] > way[0]) for way in ways])
            best = [max(ways[0]), max(ways[1]) + score]
        else:
            steps.append([0, 0])
            best = [0.0, score]
    labels, at = [], int(best[1] > best[0])
    for step in reversed(steps):
        labels.append(at)
        at = step[at]
    return labels[::-1]


def main_text(page: str | None, model: PageModel) -> str:
    """Main blocks of a page, with an empty line between them; empty if there are none."""
    blocks = cut_blocks(page or "")
    return "\n\n".join(block.text for block, label in zip(blocks, label_blocks(blocks, model)) if label)


def extract_pages(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a null page has an empty text.

    Without a model, one is trained on :func:`labelled_pages`.
    """
    model = model or fit_page_model(labelled_pages())
    shared = pages.sparkSession.sparkContext.broadcast(tuple(model))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PageModel(*shared.value)
        for batch in batches:
            texts = [main_text(page.as_py(), own) for page in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64())})

    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"{kinds}, text string, n_chars long")
