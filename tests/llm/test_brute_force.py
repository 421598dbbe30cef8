"""Models, searches and plans against slow computations that follow their definitions word by word."""

import random

import numpy as np
import pytest

from carelens.llm import decontaminate, licences, mixing, quality
from carelens.llm.edit_distance import closest


def test_quality_scores_are_ratios_of_normal_densities(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices(["rain", "Falls", "on", "12", "hills,", "$$"], k=r.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("held", quality.held_out())
    labels = {i: int("$$" not in t[: r.randint(1, 60)]) for i, t in enumerate(texts)}
    model = quality.fit_quality(docs, spark.createDataFrame(list(labels.items()), "doc_id long, quality int"), 0.3, 0.1)
    held = {row.doc_id for row in docs.filter("held").collect()}

    found = np.array([quality.statistics(t) for t in texts])
    classes = [found[[i for i, label in labels.items() if label == c and i not in held]] for c in (0, 1)]
    known = sum(map(len, classes))
    spread = [np.cov(rows.T, bias=True) for rows in classes]
    pooled = sum(len(rows) / known * s for rows, s in zip(classes, spread, strict=True))
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-12))
    density = []
    for rows, own in zip(classes, spread, strict=True):
        covariance = (0.7 * own + 0.3 * pooled) / np.outer(scale, scale) + 0.1 * np.eye(len(scale))
        away = (found - rows.mean(axis=0)) / scale
        distance = (away * np.linalg.solve(covariance, away.T).T).sum(axis=1)
        density.append(np.log(len(rows) / known) - (np.linalg.slogdet(covariance)[1] + distance) / 2)
    want = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
    got = {row.doc_id: row.score for row in quality.with_quality(docs, model).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, abs=1e-6)


def edited(r, parts, edits, choices):
    """A copy with so many places left out, replaced or added to."""
    parts = list(parts)
    for _ in range(edits):
        at = r.randrange(len(parts))
        parts[at : at + r.randint(0, 1)] = r.choice([[], [r.choice(choices)]])
    return parts


def least_distance(pattern, text):
    """The least edit distance to any stretch of a text, from the whole table of distances."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_benchmark_search_misses_no_item_within_the_budget():
    r = random.Random(6)

    def prose(n):
        return " ".join("".join(r.choices("abc", k=r.randint(1, 5))) for _ in range(n))

    items = [(i, prose(r.randint(14, 25))) for i in range(12)]
    items = [(i, text) for i, text in items if len(text) >= decontaminate.MIN_CHARS]
    search = decontaminate.ItemSearch(items, 0.1)
    seen = set()
    for _ in range(60):
        _, item = r.choice(items)
        text = f"{prose(5)} {''.join(edited(r, item, r.randint(0, 20), 'abc'))} {prose(5)}"
        plain = decontaminate.normal_form(text)
        distances = {i: least_distance(item, plain) for i, item in items}
        want = {i: distances[i] for i, item in items if distances[i] <= int(0.1 * len(item))}
        assert {i: distance for i, distance, _, _ in search.matches(text)} == want
        seen.add(bool(want))
    assert seen == {True, False}


def test_licence_search_misses_no_wording_that_is_alike_enough(spark):
    r = random.Random(8)
    words = [a + b for a in "bcdfghklmnprst" for b in ("an", "el", "or", "ut", "ix")]
    wordings = [(f"terms-{i}", " ".join(r.choices(words, k=r.choice([6, 12, 30])))) for i in range(8)]
    texts = []
    for _ in range(150):
        _, wording = r.choice(wordings)
        inside = edited(r, wording.split(), r.randint(0, len(wording.split()) // 3), words)
        texts.append(" ".join([*r.choices(words, k=r.randint(0, 40)), *inside, *r.choices(words, k=r.randint(0, 40))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.labels for row in licences.find_licences(docs, wordings, 0.8).collect()}

    def alike(wording, text):
        wording, text = licences.words_of(wording), licences.words_of(text)
        return 1 - closest(wording, text)[0] / len(wording) >= 0.8

    want = {i: ",".join(sorted(label for label, w in wordings if alike(w, text))) for i, text in enumerate(texts)}
    assert got == want
    assert 30 < sum(map(bool, want.values())) < 150


def test_positions_follow_the_integral_of_the_schedule(spark):
    r = random.Random(3)
    docs = spark.createDataFrame([(i, "w " * r.randint(1, 20), "only") for i in range(4000)], "doc_id long, text string, source string")
    schedule = ((0, 1), (0.25, 3), (0.5, 0), (0.75, 0), (1, 2))
    rows = mixing.mix(docs, [schedule], total_share=1.4, max_repeats=2).collect()
    uses = sorted((at, row.size) for row in rows for at in row.positions)
    times = np.linspace(0, 1, 100_001)
    weights = np.interp(times, *zip(*schedule, strict=True))
    demand = np.concatenate(([0], np.cumsum((weights[1:] + weights[:-1]) / 2)))
    wanted = rows[0].target * np.interp([at for at, _ in uses], times, demand / demand[-1])
    assert np.cumsum([size for _, size in uses]) == pytest.approx(wanted, abs=0.01 * rows[0].target)
