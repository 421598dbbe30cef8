"""Rearrange documents so that a model learns to fill in their middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.boundary_set import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per hundred documents, how many are rearranged, and how many of those begin with their suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Where a text may be cut: around words, or anywhere.
UNITS = ("words", "characters")
_CUTS = "units long, first long, second long"


def boundaries(text: str, unit: str = "words") -> BoundarySet:
    """Offsets in code points at which a text may be cut, its start and end included.

    A word takes the ASCII white space before it; white space that ends the text
    is a unit of its own.
    """
    if unit == "characters":
        return BoundarySet.of(np.arange(len(text) + 1))
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    word_ends = np.flatnonzero(~blank & np.r_[blank[1:], True]) + 1
    rest = [len(text)] if len(text) and blank[-1] else []
    return BoundarySet.of(np.r_[0, word_ends, rest].astype(np.int64))


def _draw(number: int, seed: int) -> Column:
    """One of the eight 32-bit numbers that a document's id stands for."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, unit: str = "words") -> DataFrame:
    """Cut every document at two places and put the middle last.

    The places are drawn from the document's id and ``seed``, evenly over all
    boundaries of its whole text, so a rerun on other machines gives the same
    cuts.  The boundaries are held in a ``BoundarySet``, which returns both.

    ``form`` tells what became of a document: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle), each part behind its mark, or ``plain``,
    as it was.  Half of the documents stay plain, and so do all that contain a
    mark themselves and all without text.

    A NULL text counts as empty.  Documents without an id share their draws.
    Repeated rows give repeated rows, an empty table an empty one.

    Output: the columns of ``docs`` (columns named as the new ones are replaced),
    with ``text`` rearranged, and units (number of units to cut between), form,
    prefix_chars and middle_chars (code points; NULL if plain).
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")

    @F.pandas_udf(_CUTS)
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, other in batches:
            found = []
            for text, a, b in zip(texts, one, other, strict=True):
                places = boundaries(text, unit)
                low, high = sorted((a % len(places), b % len(places)))
                found.append((len(places) - 1, places.select(low), places.select(high)))
            yield pd.DataFrame(found, columns=["units", "first", "second"])

    new = ("units", "form", "prefix_chars", "middle_chars")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (_draw(3, seed) % 100 >= REARRANGED), "plain")
        .when(_draw(4, seed) % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    first, second = F.col("__cuts.first").cast("int"), F.col("__cuts.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    cut = F.col("form") != "plain"
    return (
        docs.drop(*new)
        .withColumn("text", text)
        .withColumns({"form": form, "__cuts": cuts("text", _draw(1, seed), _draw(2, seed))})
        .withColumns(
            {
                "text": F.when(F.col("form") == "plain", F.col("text"))
                .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)),
                "units": F.col("__cuts.units"),
                "prefix_chars": F.when(cut, F.col("__cuts.first")),
                "middle_chars": F.when(cut, F.col("__cuts.second") - F.col("__cuts.first")),
            }
        )
        .select(*[c for c in docs.columns if c not in new], *new)
    )


def restored(text: Column, form: Column) -> Column:
    """The original text of a document, from its rearranged text and form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    one, two, middle = parts[1], parts[2], parts[3]
    return (
        F.when(form == "plain", text).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
    )
