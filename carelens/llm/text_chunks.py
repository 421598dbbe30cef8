"""Cut texts into overlapping chunks at places that the words themselves choose.

Copies of a passage are cut alike wherever they stand, so a corpus has far fewer
different chunks than chunks.  All work is on whole columns of bytes: UTF-8 text
with words parted by one blank and pieces parted by one line end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that two neighbouring chunks share.
OVERLAP = 3
#: One place in so many starts a chunk.
PERIOD = 40
#: Bytes of text that are cut at once, unless one text is longer.
BLOCK_BYTES = 2 << 20

BLANK, BREAK = 32, 10
#: What each byte becomes: A-Z in lower case, tabs blanks, and all that ends a piece a line end.
_PLAIN = np.frombuffer(
    bytes(BREAK if c in b".,;:!?\n\x0b\x0c\r" else BLANK if c == 9 else c for c in range(256)).lower(), np.uint8
)
_ODD = 0x9E3779B97F4A7C15
_STEP = 1 << 16


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of strings without NULLs, and where each string begins and ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A column of the stretches ``starts`` to ``ends`` of the data, which may overlap."""
    lengths = ends - starts
    offsets = np.r_[0, np.cumsum(lengths)]
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, modulo 2^64."""
    low = np.full(min(count, _STEP), base, np.uint64)
    low[:1] = 1
    low = np.cumprod(low, dtype=np.uint64)
    high = np.full(-(-count // _STEP), pow(base, _STEP, 1 << 64), np.uint64)
    high[:1] = 1
    return np.outer(np.cumprod(high, dtype=np.uint64), low).ravel()[:count]


class StretchHashes:
    """Hashes of any stretches of some bytes, equal for equal stretches."""

    def __init__(self, data: np.ndarray):
        terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(data))
        self.sums = np.r_[np.uint64(0), np.cumsum(terms, dtype=np.uint64)]
        self.inverses = _powers(pow(_ODD, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(_ODD)
        return mixed ^ (mixed >> np.uint64(29))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end."""
    inside = np.r_[False, (data != BLANK) & (data != BREAK), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def closed(texts: pa.Array) -> pa.Array:
    """The texts with a line end after each."""
    nothing, line_end = (pa.scalar(b, pa.large_binary()) for b in (b"", b"\n"))
    return pc.binary_join_element_wise(texts.cast(pa.large_binary()), nothing, line_end)


def _normal(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end in normal form, every word followed by one byte; and where each text ends."""
    data, offsets = bytes_of(closed(texts))
    data = _PLAIN[data]
    starts, ends = word_bounds(data)
    breaks = np.r_[0, np.cumsum(data == BREAK)]
    keep = (data != BLANK) & (data != BREAK)
    keep[ends] = True
    following = np.r_[starts[1:], len(data)]
    data[ends] = np.where(breaks[following] > breaks[ends], BREAK, BLANK)
    kept = np.r_[0, np.cumsum(keep)]
    return data[keep], kept[offsets[1:]]


def chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of some texts: the text each is from, its words, and how many of them are its own.

    A chunk runs from one chosen word to the next, and on over the ``OVERLAP``
    words that chose it.  These are the next chunk's own, so each run of up to
    ``OVERLAP`` + 1 words that begins in a chunk's own words lies wholly inside
    it, and begins in the own words of no other.  Texts without words have none.
    """
    data, text_ends = _normal(texts)
    starts, ends = word_bounds(data)
    last = np.searchsorted(starts, text_ends)  # number of the first word after each text
    owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, last]))
    words = np.arange(len(starts))
    window = np.minimum(words + OVERLAP, last[owner])
    chosen = StretchHashes(data).of(starts, ends[window - 1]) % np.uint64(PERIOD) == 0
    chosen &= window == words + OVERLAP
    chosen[np.r_[0, last[:-1]][np.diff(np.r_[0, last]) > 0]] = True
    first = np.flatnonzero(chosen)
    following = np.r_[first[1:], len(starts)]
    until = np.minimum(following + OVERLAP, last[owner[first]])
    return owner[first], strings_of(data, starts[first], ends[until - 1]), following - first


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES`` of one column."""
    waiting, size = [], 0
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        block = np.cumsum(lengths) // BLOCK_BYTES
        cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                waiting.append(batch.slice(a, b - a))
                size += int(lengths[a:b].sum())
            if size >= BLOCK_BYTES:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)
