"""Secret scan: fixed patterns against plain regular expressions, the network on findings it has not seen.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from carelens.llm import char_network, queries, secret_scan
from carelens.llm.secret_examples import labelled_findings
from carelens.llm.text_chunks import bytes_of, closed
from tests.compare import data_dir

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


@pytest.fixture(scope="module")
def model():
    return secret_scan.fit_secrets(labelled_findings())


def by_hand(text):
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda f: (f[1], secret_scan.KINDS.index(f[0])))


def test_fixed_patterns_equal_regular_expressions(spark, model):
    r = random.Random(6)
    parts = ["ToKen", "secret", "api_key", "APIKEY", '"', " ", " ", "=", ":", "é", "😀", "\n", "AKIA", "ABCDEFGH12345678"]
    parts += ["0123456789abcdef01234567", "abc", "pass", "word", "ſecret", "x" * 5, "."]
    texts = ["".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(1500)]
    texts += [None, "", "token=" + "a1" * 200_000, "token = abcde", "é" * 50_000 + " token = abcdef"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "secret: abcdef", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, findings int").repartition(3)
    found = secret_scan.find_secrets(docs, model).collect()
    assert len(found) == len(rows)
    want = {i: by_hand(t) for i, t, _ in rows}
    for f in found:
        assert [(x.kind, x.start, x.end) for x in f.findings if x.kind in secret_scan.PATTERNS] == want[f.doc_id]
        assert all(0 <= x.score <= 1 for x in f.findings)
    assert secret_scan.find_secrets(docs.limit(0), model).isEmpty()
    plain = spark.createDataFrame([(1, "nothing to see here"), (2, None)], "doc_id long, text string")
    assert [f.findings for f in secret_scan.find_secrets(plain, model).collect()] == [[], []]


def test_query_reports_all_places(spark):
    folder = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.secrets_found(spark, folder).collect()
    assert len(found) >= len(texts)
    for f in found:
        base = by_hand(texts[f.doc_id])
        places = [":".join(map(str, b)) for b in base]
        assert [f.n_assign, f.n_access, f.n_hex] == [sum(b[0] == k for b in base) for k in secret_scan.PATTERNS]
        assert f.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert set(places) <= set(f.spans.split(","))


def test_unseen_secrets_are_found_and_harmless_strings_are_not(spark, model):
    unseen = labelled_findings(count=2000, seed=77)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(unseen)], "doc_id long, text string")
    caught, wrong = 0, 0
    for row in secret_scan.find_secrets(docs, model).collect():
        text, secret = unseen[row.doc_id]
        learned = [text[f.start : f.end] for f in row.findings if f.kind in secret_scan.LEARNED]
        if secret is None:
            wrong += bool(learned)
        else:
            caught += bool(row.findings)
    assert caught >= 0.94 * 1000
    assert wrong <= 0.02 * 1000


def test_scores_are_probabilities(model):
    unseen = labelled_findings(count=2000, seed=78)
    data, offsets = bytes_of(closed(pa.array([t for t, _ in unseen])))
    found = [c for c in secret_scan.candidates(data) if c.kind >= len(secret_scan.PATTERNS)]
    spans = secret_scan._spans(found, offsets)
    owners = np.searchsorted(offsets, spans[:, 0], side="right") - 1
    scores = model.scores(char_network.Windows.of(data, spans))
    assert abs(scores.mean() - np.mean([unseen[o][1] is not None for o in owners])) < 0.03


def test_long_strings_are_read_in_steps(model, monkeypatch):
    data, offsets = bytes_of(closed(pa.array(["x " + "aB3" * 500 + " y", "key = 'q9ZpL0vTt4'"])))
    spans = np.array([[2, 1502, offsets[0], offsets[1]], [offsets[1] + 7, offsets[1] + 17, offsets[1], offsets[2]]])
    windows = char_network.Windows.of(data, spans)
    whole = model.network.logits(windows)
    monkeypatch.setattr(char_network, "STEP", 100)
    assert np.allclose(model.network.logits(windows), whole, atol=1e-3)


def test_gradients_equal_small_differences():
    data, offsets = bytes_of(closed(pa.array(["pwd = 'aB3dE6'", "see page42 of it"])))
    spans = np.array([[7, 13, 0, offsets[1]], [offsets[1] + 4, offsets[1] + 10, offsets[1], offsets[2]]])
    network, windows, labels = char_network.CharNetwork(), char_network.Windows.of(data, spans), np.array([1.0, 0.0])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss():
        # single steps: two strings fit in one
        out = network._dense(*_pooled(network, windows))[2]
        return np.mean(np.logaddexp(0, out) - labels * out)

    gradients = network.gradients(windows, labels)
    r = np.random.default_rng(0)
    for name, weights in network.weights.items():
        flat = weights.reshape(-1)
        for at in r.choice(np.flatnonzero(gradients[name]), 3) if gradients[name].any() else []:
            before = flat[at]
            flat[at] = before + 1e-6
            up = loss()
            flat[at] = before - 1e-6
            down = loss()
            flat[at] = before
            assert abs((up - down) / 2e-6 - gradients[name].reshape(-1)[at]) < 1e-4


def _pooled(network, windows):
    found = network._convolved(windows.codes)
    sizes = np.diff(np.r_[windows.regions, len(found)])[1::3, None]
    return np.maximum.reduceat(found, windows.regions), np.add.reduceat(found, windows.regions)[1::3] / sizes
