"""Find passwords, keys and tokens in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.char_network import CharNetwork, Windows
from carelens.llm.text_chunks import blocks, bytes_of, closed

#: Kinds that a fixed pattern finds; they always count.
PATTERNS = ("assign", "access", "hex")
#: Kinds that the network decides on: long strings, values of telling names, and passwords in addresses.
LEARNED = ("string", "named", "login")
KINDS = (*PATTERNS, *LEARNED)

_VALUE = rb"[a-z0-9+/_.=-]+"
# these run over text in lower case
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(""" + _VALUE + rb")")
_NAMED = re.compile(
    rb"""(?:pwd|pass(?:word|phrase|code)|credentials?|private_?key|auth(?:orization|_?key)|bearer)"""
    rb"""["']?[\x20\t]*[:=\x20][\x20\t]*["']?(?:bearer\x20)?([!-&(-~]{6,})"""
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_LOGIN = re.compile(rb"://[^\s:/@]{1,64}:([^\s/@]{1,256})@")

LEAST_VALUE, LEAST_ACCESS, LEAST_HEX, LEAST_STRING = 6, 20, 24, 16


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_DIGITS = _table("0123456789")
_LETTERS = _table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = _table("0123456789abcdef")
_STRING = _DIGITS | _LETTERS | _table("+/_.=-")


def _runs(inside: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Unbroken stretches of at least so many bytes."""
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= least
    return zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True)


@dataclass(frozen=True, slots=True)
class Candidate:
    """A place in the data: its kind, the span to report, and the span of the possible secret itself."""

    kind: int
    start: int
    end: int
    value_start: int
    value_end: int


def candidates(data: np.ndarray) -> list[Candidate]:
    """Everything that may be a secret, by start and kind.

    Texts in the data must be parted by line ends, which no candidate crosses.
    Places that no fixed pattern finds need a letter and a digit, and must not
    touch one that such a pattern finds, nor one of an earlier kind.
    """
    raw = data.tobytes()
    low = raw.lower()
    found = [
        Candidate(0, *m.span(), *m.span(1)) for m in _ASSIGN.finditer(low) if m.end(1) - m.start(1) >= LEAST_VALUE
    ]
    found += [Candidate(1, *m.span(), *m.span()) for m in _ACCESS.finditer(raw) if m.end() - m.start() >= LEAST_ACCESS]
    found += [Candidate(2, a, b, a, b) for a, b in _runs(_HEX[data], LEAST_HEX)]
    likely = [(4, *m.span(1)) for m in _NAMED.finditer(low)] + [(5, *m.span(1)) for m in _LOGIN.finditer(raw)]
    likely += [(3, a, b) for a, b in _runs(_STRING[data], LEAST_STRING)]
    taken = np.zeros(len(data) if likely else 0, bool)
    for c in found if likely else []:
        taken[c.start : c.end] = True
    for kind, a, b in sorted(likely, key=lambda c: (-c[0], c[1])):
        part = data[a:b]
        if not taken[a:b].any() and _DIGITS[part].any() and _LETTERS[part].any():
            taken[a:b] = True
            found.append(Candidate(kind, a, b, a, b))
    return sorted(found, key=lambda c: (c.start, c.kind))


def _spans(found: Sequence[Candidate], offsets: np.ndarray) -> np.ndarray:
    """Per candidate: start and end of the possible secret, and of the text it is in."""
    text = np.searchsorted(offsets, [c.start for c in found], side="right") - 1
    values = np.array([(c.value_start, c.value_end) for c in found], np.int64).reshape(-1, 2)
    return np.column_stack([values, offsets[text], offsets[text + 1]])


@dataclass(frozen=True)
class SecretModel:
    """A trained network, its calibration (slope and offset of the log odds) and the least score per learned kind."""

    network: CharNetwork
    slope: float
    offset: float
    thresholds: dict[int, float]

    def scores(self, windows: Windows) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.network.logits(windows).astype(float) + self.offset)))


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn outputs into log odds (logistic regression by Newton steps)."""
    # labels a little away from 0 and 1 keep the slope finite where the classes are apart
    counts = labels.sum(), len(labels) - labels.sum()
    soft = np.where(labels == 1, (counts[0] + 1) / (counts[0] + 2), 1 / (counts[1] + 2))
    x, at = np.column_stack([logits, np.ones_like(logits)]), np.array([0.1, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - soft) + 1e-6 * at)
    return float(at[0]), float(at[1])


def fit_secrets(findings: Sequence[tuple[str, str | None]], recall: float = 0.97) -> SecretModel:
    """Learn to tell secrets from harmless strings.

    ``findings`` are texts with the secret that each holds, or None; they are
    trained on in one process, so pass some thousands.  Every fourth is held out
    to calibrate scores as probabilities and to set, for each learned kind, the
    highest threshold that still finds ``recall`` of its secrets.
    """
    data, offsets = bytes_of(closed(pa.array([text for text, _ in findings], pa.large_string())))
    found = candidates(data)
    spans = _spans(found, offsets)
    owner = np.searchsorted(offsets, spans[:, 0], side="right") - 1
    labels = np.zeros(len(found))
    for i, (start, end, *_) in enumerate(spans):
        text, secret = findings[owner[i]]
        at = text.encode().find(secret.encode()) + offsets[owner[i]] if secret else -1
        labels[i] = secret is not None and start < at + len(secret.encode()) and at < end
    held_out = owner % 8 >= 6
    network = CharNetwork()
    network.train(data, spans[~held_out], labels[~held_out])
    logits = network.logits(Windows.of(data, spans[held_out])).astype(float)
    slope, offset = _calibrated(logits, labels[held_out])
    scores = 1 / (1 + np.exp(-(slope * logits + offset)))
    kinds = np.array([c.kind for c in found])[held_out]
    thresholds = {}
    for kind in range(len(PATTERNS), len(KINDS)):
        secrets = np.sort(scores[(kinds == kind) & (labels[held_out] == 1)])
        thresholds[kind] = float(secrets[int((1 - recall) * len(secrets))]) if len(secrets) else 0.5
    return SecretModel(network, slope, offset, thresholds)


_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Find secrets in whole texts.

    Three fixed patterns always count: a value given to a password, secret,
    token or API key (``assign``), a cloud access key (``access``) and a long run
    of hexadecimal digits (``hex``).  Besides, a convolutional network reads
    every other suspicious string with the characters around it: long strings of
    letters and digits (``string``), values of further telling names (``named``)
    and passwords in addresses (``login``).  It also scores what the patterns
    found, for review.

    NULL and empty texts hold nothing; repeated rows each return a row; other
    columns are ignored; an empty table gives an empty one.

    Output: doc_id and findings, in order of start, then kind: kind, start and
    end (code points, end exclusive) and score (probability of a secret).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(rows, "text"):
            data, offsets = bytes_of(closed(block["text"]))
            found, learnt = candidates(data), shared.value
            spans = _spans(found, offsets)
            scores = learnt.scores(Windows.of(data, spans))
            # places in code points: bytes that begin a character, counted from the start of the text
            characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            findings: list[list[dict]] = [[] for _ in range(len(block))]
            owners = np.searchsorted(offsets, spans[:, 0], side="right") - 1
            for c, owner, score in zip(found, owners, scores, strict=True):
                if c.kind < len(PATTERNS) or score >= learnt.thresholds[c.kind]:
                    start, end = characters[[c.start, c.end]] - characters[offsets[owner]]
                    findings[owner].append({"kind": KINDS[c.kind], "start": start, "end": end, "score": score})
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(findings, _FINDINGS)], ["doc_id", "findings"])

    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    return narrow.mapInArrow(
        batches, "doc_id long, findings array<struct<kind: string, start: long, end: long, score: double>>"
    )
