"""Approximate matching of one sequence inside another."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence


def closest(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any stretch of ``text``, and where the first such stretch ends.

    Works on strings and on lists of words.  Myers' bit-parallel algorithm: one
    column of the distance table is held in the bits of two integers.
    """
    if not pattern:
        return 0, 0
    masks: dict[Hashable, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        same |= down
        up, down = less | (full & ~(same | more)), more & same
        if score < best:
            best, end = score, at
    return best, end
