"""Main text of web pages: a linear-chain conditional random field over leaf blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.html_blocks import Block, leaf_blocks

#: Labelled pages that training uses at most, chosen by a hash of their html.
MAX_PAGES = 3000
#: A feature must occur in so many blocks of the labelled pages.
LEAST_USES = 3


def _shape(block: Block) -> tuple[str, str]:
    """How long a block is and how much of it is links, in steps."""
    return f"words{min(7, (block.text.count(' ') + 1).bit_length())}", f"links{round(block.linked * 3)}"


def features(blocks: Sequence[Block]) -> list[set[str]]:
    """What each block says about itself: its ancestors, its text and its neighbours' shapes."""
    shapes = [("edge", "edge"), *map(_shape, blocks), ("edge", "edge")]
    out = []
    for i, block in enumerate(blocks, 1):
        text = block.text
        words, links = shapes[i]
        found = {
            "always",
            f"in<{block.tag}",
            words,
            links,
            words + links,
            "before:" + "".join(shapes[i - 1]),
            "after:" + "".join(shapes[i + 1]),
            f"commas{min(3, text.count(','))}",
        }
        found |= block.path
        if text[-1] in ".!?…:;\"”»":
            found.add("sentence")
        if "©" in text or "copyright" in text[:200].lower():
            found.add("rights")
        if text.isupper():
            found.add("upper")
        out.append(found)
    return out


@dataclass
class ConditionalRandomField:
    """Two labels, other and main: weights of features for main, of transitions and of the first label."""

    weights: dict[str, float]
    steps: np.ndarray
    first: np.ndarray

    def main_blocks(self, blocks: Sequence[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks as a whole (Viterbi)."""
        if not blocks:
            return []
        get = self.weights.get
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main = self.first.tolist()
        back = []
        for i, found in enumerate(features(blocks)):
            emit = sum(get(name, 0.0) for name in found)
            if i:
                back.append((mo + main > oo + other, mm + main > om + other))
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
            main += emit
        labels = [main > other]
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def train(
    pages: Sequence[tuple[str, str]], rounds: int = 200, rate: float = 0.1, penalty: float = 1e-4
) -> ConditionalRandomField:
    """Learn from (html, main text) pairs; a block is main if its text is a line of the main text.

    Maximises the conditional likelihood of whole label sequences, with a
    penalty on squared weights, by gradient steps (Adam).  All pages advance
    together, block by block, in the forward and backward passes.
    """
    parsed = [(blocks, set(main.split("\n"))) for html, main in pages if (blocks := leaf_blocks(html))]
    if not parsed:
        raise ValueError("no labelled page has text")
    found = [features(blocks) for blocks, _ in parsed]
    uses = Counter(name for page in found for block in page for name in block)
    names = {name: i for i, name in enumerate(sorted(n for n, c in uses.items() if c >= LEAST_USES))}

    n, longest = len(parsed), max(len(blocks) for blocks, _ in parsed)
    truth, real = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    cells, columns = [], []
    for p, (blocks, main) in enumerate(parsed):
        real[p, : len(blocks)] = True
        truth[p, : len(blocks)] = [block.text in main for block in blocks]
        for b, block in enumerate(found[p]):
            own = [names[name] for name in block if name in names]
            cells += [p * longest + b] * len(own)
            columns += own
    cells, columns = np.array(cells), np.array(columns)
    pairs = real[:, 1:]
    seen_steps = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    seen_first = np.bincount(truth[:, 0], minlength=2)

    size = len(names)
    theta, mean, spread = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    for step in range(1, rounds + 1):
        weights, steps, first = theta[:size], theta[size : size + 4].reshape(2, 2), theta[size + 4 :]
        emit = np.zeros((n, longest, 2))
        emit[..., 1] = np.bincount(cells, weights[columns], minlength=n * longest).reshape(n, longest)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = first + emit[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(steps + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        main = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - whole), 0)
        between = ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - whole[..., None, None]
        expected = np.where(pairs[..., None, None], np.exp(np.minimum(between, 0)), 0).sum(axis=(0, 1))
        gradient = np.concatenate(
            (
                np.bincount(columns, (truth - main).ravel()[cells], minlength=size),
                (seen_steps - expected).ravel(),
                seen_first - np.array([(1 - main[:, 0]).sum(), main[:, 0].sum()]),
            )
        )
        gradient = gradient / real.sum() - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights = dict(zip(names, theta[:size].tolist(), strict=True))
    return ConditionalRandomField(weights, theta[size : size + 4].reshape(2, 2), theta[size + 4 :])


def fit_main_text(labelled: DataFrame) -> ConditionalRandomField:
    """Train on labelled pages (html, main_text), at most ``MAX_PAGES`` of them."""
    rows = labelled.filter("html IS NOT NULL").select("html", F.coalesce("main_text", F.lit("")).alias("main_text"))
    chosen = rows.orderBy(F.xxhash64("html"), "html", "main_text").limit(MAX_PAGES)
    return train([(r.html, r.main_text) for r in chosen.collect()])


def with_main_text(pages: DataFrame, model: ConditionalRandomField) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``, one line per block.

    The main text is the article, without menus, headers, footers, sidebars,
    notices, adverts, forms and reader comments.  Character references are
    decoded and white space within a block is one space.  A NULL or empty page,
    or one without main text, gives an empty string.  All columns and repeated
    rows stay; a ``text`` column is replaced.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = []
            for html in batch["html"]:
                blocks = leaf_blocks(html.as_py())
                kept = (b.text for b, main in zip(blocks, model.main_blocks(blocks), strict=True) if main)
                texts.append("\n".join(kept))
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    rows = pages.withColumns({"html": F.col("html").cast("string"), "text": F.lit(None).cast("string")})
    return rows.mapInArrow(batches, rows.schema)
