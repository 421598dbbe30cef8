"""Main text of pages: parsing of odd markup, decoding against all label sequences, and layouts of real sites."""

import itertools
import random
import time

import numpy as np
import pytest

from carelens.llm import queries
from carelens.llm.html_blocks import Block, leaf_blocks
from carelens.llm.labelled_pages import PAGES, page_pair
from carelens.llm.main_text import ConditionalRandomField, features, train
from tests.compare import data_dir

PARAGRAPH = "The council met on Tuesday to discuss the new bridge, which residents have long asked for. It opens in spring."


@pytest.fixture(scope="module")
def model():
    r = random.Random(11)
    return train([page_pair(r) for _ in range(PAGES)])


def main_of(model, html):
    blocks = leaf_blocks(html)
    return [b.text for b, main in zip(blocks, model.main_blocks(blocks), strict=True) if main]


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<p>a<style-guide>b</style-guide>c<title-bar>d</title-bar></p>", ["abcd"]),
        ("a<!-->b<!--->c<!-- x --!>d<!-- never ended", ["abcd"]),
        ("<p>one <script>var a='</p>'</SCRIPT >two</p>", ["one two"]),
        ("<p>x<script>never ended</p>", ["x"]),
        ("2 < 3 <b", ["2 < 3 <b"]),
        ("<p title='a>b'>c</p><p title='a>d", ["c", "d"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
        ("<dl><dt>a<dd>b<dt>c</dl>", ["a", "b", "c"]),
    ],
)
def test_odd_markup(html, want):
    assert [b.text for b in leaf_blocks(html)] == want


@pytest.mark.parametrize(
    "unit", ["<script ", "<a ", '<a "', "<a '>'", "</div>", "<div>", "<li></li>", "<!--", "<b<b", "<svg>", "<td>", "<div id=x>"]
)
def test_time_grows_with_the_page_on_malformed_markup(unit):
    page = "<li><ul>" + "<div>" * 20_000 + unit * (1_000_000 // len(unit))
    start = time.process_time()
    leaf_blocks(page)
    leaf_blocks(page + ">")
    assert time.process_time() - start < 30


def test_decoding_finds_the_best_of_all_label_sequences():
    r = np.random.default_rng(3)
    for n in range(1, 9):
        blocks = [Block("word " * int(r.integers(1, 40)) + "end.", float(r.random()), "p", frozenset({f".c{r.integers(4)}"})) for _ in range(n)]
        found = features(blocks)
        weights = {name: float(r.normal()) for name in sorted(set().union(*found))}
        crf = ConditionalRandomField(weights, r.normal(size=(2, 2)), r.normal(size=2))

        def score(labels, found=found, crf=crf):
            total = crf.first[labels[0]] + sum(crf.steps[a, b] for a, b in itertools.pairwise(labels))
            return total + sum(sum(crf.weights[name] for name in f) for f, label in zip(found, labels, strict=True) if label)

        best = max(itertools.product((0, 1), repeat=n), key=score)
        assert [int(main) for main in crf.main_blocks(blocks)] == list(best)


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("<article>", "</article>"),
        ("<section>", "</section>"),
        ("<main><section>", "</section></main>"),
        ("<div>", "</div>"),
        ('<div class="wrapper"><section class="story">', "</section></div>"),
    ],
)
def test_articles_come_out_whole(model, start, end):
    menu = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
    page = f"<html><body>{menu}{start}%s{end}<footer>&copy; The site 2020</footer></body></html>"
    assert main_of(model, page % f"<h1>New bridge</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>") == ["New bridge", PARAGRAPH, PARAGRAPH]
    if "article" in start or "main" in start:  # one paragraph needs an element that tells what it is
        assert main_of(model, page % f"<p>{PARAGRAPH}</p>") == [PARAGRAPH]


def test_held_out_pages(model):
    r, right, seen = random.Random(77), 0, 0
    for _ in range(200):
        html, main = page_pair(r)
        blocks, lines = leaf_blocks(html), set(main.split("\n"))
        right += sum(found == (b.text in lines) for b, found in zip(blocks, model.main_blocks(blocks), strict=True))
        seen += len(blocks)
    assert right >= 0.98 * seen


def test_every_page_gives_a_row(spark):
    folder = data_dir("odd")
    got = queries.main_texts(spark, folder)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(len(r.text) == r.n_chars for r in rows)
