"""Near duplicates against brute force, fingerprints and page texts."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from conftest import data_dir
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyroll.llm import shingle_join
from dutyroll.llm.components import connect
from dutyroll.llm.fingerprints import add_fingerprints, add_likeness, phrase_set
from dutyroll.llm.page_labels import labelled_pages
from dutyroll.llm.page_text import block_features, cut_blocks, extract_pages, fit_page_model, label_blocks, main_text
from dutyroll.llm.shingle_join import group_similar


@pytest.fixture(scope="module")
def page_model():
    return fit_page_model(labelled_pages())


def brute_groups(rows, words, percent):
    sets = {}
    for key, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    group = {key: key for key in sets}
    keys = sorted(key for key in sets if sets[key])
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {(key, len(sets[key]), group[key]) for key in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_match_brute_force(spark, words, percent):
    draw = random.Random(words)
    vocabulary = [f"w{i}" for i in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts = [None, "", "  ", "One", "one", "a b", "A  b\n", "a b c"]
    for _ in range(40):
        base = draw.choices(vocabulary, k=draw.choice([6, 20, 60, 150]))
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy) + (" " + passage if draw.random() < 0.3 else ""))
    rows = list(enumerate(texts))
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {tuple(r) for r in found} == brute_groups(rows, words, percent) and len(found) == len(rows)


def test_work_for_a_large_group_grows_with_its_size(spark, monkeypatch):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(120):
        copy = list(base)
        # A few texts are too far from the base to be linked to it directly.
        for place in draw.sample(range(60), 3 if i % 40 == 7 else i % 2):
            copy[place] = f"x{draw.randrange(5)}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    sent = []

    def counted(compare):
        def run(*args):
            sent.append([frame.count() for frame in args if isinstance(frame, DataFrame)])
            return compare(*args)
        return run

    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 600)
    for name in ("compare_in_blocks", "compare_guests"):
        monkeypatch.setattr(shingle_join, name, counted(getattr(shingle_join, name)))
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {tuple(r) for r in found} == brute_groups(rows, 5, 80)
    (members,), (guests, hosts) = sent
    assert 0 < guests < members / 4 and hosts <= members


def test_no_documents(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("left"), (F.col("id") + 1).alias("right"))
    found = connect(edges.union(spark.createDataFrame([(900, 901)], edges.schema))).collect()
    assert {r.component for r in found if r.node <= 200} == {0} and {r.component for r in found if r.node >= 900} == {900}


def test_fingerprints(spark):
    draw = random.Random(1)
    words = [f"word{i}" for i in range(3000)]
    text, other = " ".join(draw.choices(words, k=800)), " ".join(draw.choices(words, k=800))
    rows = [(1, text, text), (2, text, text[:len(text) // 2] + other[:len(text) // 2]), (3, text, other), (4, None, ""), (5, "", text)]
    prints = add_fingerprints(spark.createDataFrame(rows, "id long, a string, b string"), {"a": "x", "b": "y"})
    near = {r.id: r.near for r in add_likeness(prints, {"near": ("x", "y")}).collect()}
    assert near[1] == near[4] == 1 and 0.2 < near[2] < 0.6 and near[3] < 0.15 and near[5] < 0.1


def plain_phrases(words):
    """Phrases as tuples of words: the longest one known so far and one more word."""
    phrases, at = set(), 0
    while at < len(words):
        end = at + 1
        while end < len(words) and tuple(words[at:end]) in phrases:
            end += 1
        phrases.add(tuple(words[at:end]))
        at = end
    return phrases


def test_phrases_and_likeness_match_brute_force(spark):
    draw = random.Random(5)
    rows = []
    for number in range(40):
        own = [draw.randrange(1, 400) for _ in range(draw.choice([0, 1, 30, 900, 2500]))]
        other = own[:int(len(own) * draw.random())] + [draw.randrange(1, 400) for _ in range(300)]
        assert len(phrase_set(own)) == len(plain_phrases(own))
        rows.append((number, own, other))
    texts = [(number, *(" ".join(f"w{word}" for word in words) for words in pair)) for number, *pair in rows]
    prints = add_fingerprints(spark.createDataFrame(texts, "id long, a string, b string"), {"a": "x", "b": "y"})
    near = {r.id: r.near for r in add_likeness(prints, {"near": ("x", "y")}).collect()}
    errors = []
    for number, own, other in rows:
        a, b = plain_phrases(own), plain_phrases(other)
        errors.append(abs(near[number] - len(a & b) / len(a | b)))
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.05


def test_unseen_pages():
    model = fit_page_model(labelled_pages())
    for page, labels in labelled_pages(100, seed=99):
        assert label_blocks(cut_blocks(page), model) == labels


def test_broken_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "<p>one &amp; <b>two<p>three<br>four &lt;x&gt;<script>var a='</p>';"),
            (4, "u", "<" * 50_000), (5, "u", "<div><button>ok</button><p>text</div></nav>")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == found[2] == ("", 0) and len(found) == 5
    assert [b.text for b in cut_blocks(rows[2][2])] == ["one & two", "three four <x>"]


def test_articles_of_the_page_table(spark):
    model = fit_page_model(labelled_pages())
    for row in spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").collect():
        article = re.search("<article>.*?</article>", row.html, re.DOTALL)[0]
        assert main_text(row.html, model) == "\n\n".join(b.text for b in cut_blocks(article))


def test_formulas_stay_in_their_paragraph():
    page = "<p>Let <math><mrow><mi>x</mi><mo>=</mo><msup><mn>3</mn><mi>k</mi></msup></mrow></math> be odd.</p><p>Next</p>"
    assert [b.text for b in cut_blocks(page)] == ["Let x=3k be odd.", "Next"]


SENTENCES = "This says something of use to those who read it. And it goes on for a while, as texts do."


@pytest.mark.parametrize("page, blocks", [
    ('<article><p>{}</p><section class="related-theorems"><p>{}</p></section><p>{}</p></article>', 3),
    ('<article><p>{}</p><div class="ad-hoc-rules"><p>{}</p></div><p>{}</p></article>', 3),
    ('<main><p>{}</p><div class="commentary-on-law"><p>{}</p></div></main>', 2),
    ('<article><p>{}</p><p>{}</p></article><ol class="commentlist"><li><p>{}</p></li><li><p>{}</p></li></ol>', 2),
    ('<main><p>{}</p><p>{}</p></main><section class="reader-comments"><div><p>{}</p></div></section>', 2),
])
def test_names_that_training_never_saw(page_model, page, blocks):
    assert not any(name in str(labelled_pages()) for name in re.findall('class="([^"]*)"', page))
    assert main_text(f"<html><body>{page.replace('{}', SENTENCES)}</body></html>", page_model) == "\n\n".join([SENTENCES] * blocks)


def test_labels_are_the_likeliest_of_all_sequences(page_model):
    for page, _ in labelled_pages(60, seed=3):
        blocks = cut_blocks(page)[:9]
        scores = [sum(page_model.weights.get(f, 0.0) for f in block_features(b)) for b in blocks]

        def likelihood(labels):
            return sum(label * score for label, score in zip(labels, scores)) + sum(
                page_model.moves[a][b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(blocks)), key=likelihood)
        assert likelihood(label_blocks(blocks, page_model)) == pytest.approx(likelihood(best))
