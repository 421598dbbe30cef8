"""Document quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Byte classes whose shares of a text are measured.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".,;:'\"?()-",
    "stress": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "blank": b" \t\n\x0b\x0c\r",
}
_CLASS_OF = np.full(256, len(CLASSES))
for _i, _chars in enumerate(CLASSES.values()):
    _CLASS_OF[list(_chars)] = _i

#: Every text is measured as if this many bytes of each class, in four words of
#: ordinary prose, stood behind it: a text of a few words is not judged by chance.
PROSE = np.array([19, 1, 0, 1, 0, 0, 4])
PROSE_WORDS = 4

#: Names of the statistics, in order.
STATISTICS = (*CLASSES, "length", "word_length", "variety", "echo")


def statistics(text: str | None) -> np.ndarray:
    """What a text looks like, on scales where good texts are roughly normal.

    Shares are arcsines of their square roots, lengths are logarithms.
    ``variety`` compares the logarithms of distinct and all words; ``echo`` is
    the share of words equal to the one before.
    """
    raw = (text or "").encode()
    words = raw.split()
    kinds = np.bincount(_CLASS_OF, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=8)
    kinds[:7] += PROSE
    n = len(words) + PROSE_WORDS
    echo = sum(map(eq, words, islice(words, 1, None))) / n
    return np.concatenate(
        (
            np.arcsin(np.sqrt(kinds[:7] / kinds.sum())),
            (
                np.log(n),
                np.log((kinds.sum() - kinds[6]) / n),
                np.log(len(set(words)) + PROSE_WORDS) / np.log(n),
                np.arcsin(np.sqrt(echo)),
            ),
        )
    )


@dataclass
class QuadraticDiscriminant:
    """Two normal densities over scaled statistics, each kept as the inverse of its Cholesky factor."""

    scale: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float, ridge: float):
        """From each class's number of rows, sums and sums of products."""
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), own, 1)
        scale = np.sqrt(np.maximum(np.diag(pooled), 1e-12))
        both = np.outer(scale, scale)
        factors = [
            np.linalg.cholesky(((1 - shrinkage) * c + shrinkage * pooled) / both + ridge * np.eye(len(scale)))
            for c in own
        ]
        offsets = np.log(counts / counts.sum()) - [np.log(np.diag(f)).sum() for f in factors]
        return cls(scale, means, np.array([np.linalg.inv(f) for f in factors]), offsets)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1, from the difference of the log densities."""
        logs = [
            offset - 0.5 * np.square(((rows - mean) / self.scale) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.whiten, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


@dataclass
class OneClass:
    """Stands in when the labels show one class only, or none."""

    value: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.full(len(rows), self.value)


def held_out() -> Column:
    """Rows whose labels are kept for evaluation: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: float = 0.2, ridge: float = 0.05
) -> QuadraticDiscriminant | OneClass:
    """Learn from all labelled documents that are not held out.

    ``labels`` has doc_id and quality (1 good, 0 bad; anything else is ignored).
    Only each class's count, sums and sums of products reach the driver, so
    every labelled row counts, however many there are.  Each class covariance is
    shrunk towards the common one and gets a ridge, so that rare or constant
    statistics cannot decide alone.  With labels of one class every document
    gets that class's score; without any label, 1.
    """

    def moments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "found"])

    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").dropDuplicates()
    measured = (
        docs.filter(~held_out() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(moments, "doc_id long, found array<double>")
        .join(known, "doc_id")
    )
    one_and_found = F.concat(F.array(F.lit(1.0)), F.col("found"))
    sums = (
        measured.select("quality", F.posexplode(one_and_found).alias("i", "x"), one_and_found.alias("row"))
        .select("quality", "i", "x", F.posexplode("row").alias("j", "y"))
        .filter("i <= j")
        .groupBy("quality", "i", "j")
        .agg(F.sum(F.col("x") * F.col("y")).alias("total"))
        .collect()
    )
    table = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for r in sums:
        table[r.quality, r.i, r.j] = table[r.quality, r.j, r.i] = r.total
    counts = table[:, 0, 0]
    if not counts.all():
        return OneClass(0.0 if counts[0] else 1.0)
    return QuadraticDiscriminant.fit(counts, table[:, 0, 1:], table[:, 1:, 1:], shrinkage, ridge)


def with_quality(
    docs: DataFrame, model: QuadraticDiscriminant | OneClass, column: str = "score"
) -> DataFrame:
    """Add a column with a number from 0 to 1: how likely a document is good.

    Whole texts are measured where they lie; NULL, empty and blank texts count
    as the empty text.  All other columns stay; one of that name is replaced.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([statistics(t.as_py()) for t in batch["text"]]).reshape(-1, len(STATISTICS))
            at = batch.schema.get_field_index(column)
            yield batch.set_column(at, column, pa.array(model.score(found)))

    rows = docs.withColumns({"text": F.col("text").cast("string"), column: F.lit(None).cast("double")})
    return rows.mapInArrow(batches, rows.schema)
