"""Cuts against regular expressions, and the compressed boundary set against plain lists."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from carelens.llm.fill_in_middle import boundaries, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\t ", "one", " one", "one ", "één  twee\tdrie\x85vier \n", "has <P> in it", "😀 b 😀", "a b c d " * 20_000]


@pytest.mark.parametrize(
    ("offsets", "form"),
    [
        (range(0, 50_000, 13), ArrayContainer),
        (range(0, 65_536, 3), BitmapContainer),
        (range(70_000, 130_000), RunContainer),
        ([*range(60_000, 70_000), 200_001, *range(300_000, 360_000, 2)], None),
        ([], None),
    ],
)
def test_selects_the_kth_offset(offsets, form):
    places = BoundarySet.of(np.array(offsets, np.int64))
    assert [places.select(k) for k in range(len(places))] == list(offsets)
    assert form is None or {type(c) for c in places.containers} == {form}
    for k in (-1, len(offsets)):
        with pytest.raises(IndexError):
            places.select(k)


def test_boundaries_lie_where_units_end():
    for text in TEXTS[1:]:
        places = boundaries(text)
        assert [places.select(k) for k in range(len(places))] == [0, *(m.end() for m in UNIT.finditer(text))]


def by_hand(doc_id, text):
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, text, len(units), "plain", None, None
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, out, len(units), form, len(prefix), len(middle)


def test_rearranges_and_restores(spark):
    r = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS * 8)] + [(None, "no id here"), (3, "same id"), (3, "same id")]
    rows += [(1000 + i, "".join(r.choices("ab <P>\n\té", k=r.randint(0, 40)))) for i in range(200)]
    docs = spark.createDataFrame([(d, t, "mine") for d, t in rows], "doc_id long, text string, form string")
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "units", "form", "prefix_chars", "middle_chars"]
    found = out.withColumn("original", restored(F.col("text"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(f)[:-1] for f in found))) == sorted(repr(by_hand(*row)) for row in rows)
    assert sorted(f.original for f in found) == sorted(t or "" for _, t in rows)
    assert {f.form for f in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).isEmpty()


def test_cuts_anywhere_between_characters(spark):
    docs = spark.createDataFrame([(i, "abcdefghij" * 3) for i in range(300)], "doc_id long, text string")
    found = fill_in_middle(docs, unit="characters").filter("form <> 'plain'").collect()
    assert {f.units for f in found} == {30}
    assert len({f.prefix_chars for f in found}) > 20
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(docs, unit="lines")
