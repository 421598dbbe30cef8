"""Find licence texts in documents by diagonal voting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.edit_distance import closest
from carelens.llm.sized import broadcast_if_small

#: Phrases that name a licence by themselves.
PHRASES = ((b"mit license", "mit"), (b"apache license", "apache"), (b"general public license", "gpl"))
#: Words that tell one licence from another, and what they say; wordings differ in little else.
NAMING = {
    word: name
    for name, words in {
        b"apache": b"apache",
        b"cc0": b"cc0",
        b"epl": b"epl eclipse",
        b"gpl": b"gpl gnu general",
        b"mit": b"mit",
        b"mpl": b"mpl mozilla",
        b"nc": b"nc noncommercial commercial",
        b"nd": b"nd noderivatives noderivs derivatives derivs derivative",
        b"sa": b"sa sharealike alike",
    }.items()
    for word in words.split()
}
#: Words in a run that is hashed; every statement looked for is at least this long.
GRAM = 3
SLICE_ROWS = 500
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes to words: A-Z in lower case, letters, digits and all beyond ASCII kept, the rest blank.
_BLANKED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, first: int, last: int, score: double>>"
)


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8: runs of letters, digits and anything beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_BLANKED).split()


@lru_cache(maxsize=1 << 18)
def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def gram_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A rolling hash of every run of ``GRAM`` words, in order, as signed integers."""
    hashes = np.array([_word_hash(w) for w in words], np.uint64)
    n = max(0, len(words) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(GRAM):
            out = out * np.uint64(MULTIPLIER) + hashes[i : i + n]
    return out.view(np.int64)


def named_by(words: Sequence[bytes]) -> set[bytes]:
    """What the naming words among these say."""
    return {NAMING[w] for w in words if w in NAMING}


def phrase_places(words: Sequence[bytes]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after another: number of the first word, and label."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES:
        at, word, seen = joined.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            word += joined.count(b" ", seen, at)
            seen = at
            found.append((word, label))
            at = joined.find(b" " + phrase + b" ", at + 1)
    return found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``SLICE_ROWS`` documents: a text's hashes take more room than the text."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _candidates(docs: DataFrame, texts: Sequence[tuple[str, str]], likeness: float) -> DataFrame:
    """Per key of a document, stretches of words where a licence text may stand."""
    words = [words_of(text) for _, text in texts]
    places = [(int(h), i, at) for i, ws in enumerate(words) for at, h in enumerate(gram_hashes(ws))]
    # an edited word spoils GRAM runs at most, so a text that is alike enough keeps so many votes
    rules = []
    for i, ws in enumerate(words):
        edits = max(e for e in range(len(ws) + 1) if 1 - e / len(ws) >= likeness)
        rules.append((i, len(ws), edits, max(1, len(ws) - GRAM + 1 - GRAM * edits)))
    spark = docs.sparkSession
    positions = spark.createDataFrame(places, "gram long, template int, place int")
    rules = spark.createDataFrame(rules, "template int, length int, edits int, least int")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(rows):
            grams = [gram_hashes(words_of(t.as_py())) for t in batch["text"]]
            offsets = np.cumsum([0, *map(len, grams)])
            values = np.concatenate([np.empty(0, np.int64), *grams])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch["key"], lists], ["key", "grams"])

    diagonals = (
        docs.mapInArrow(batches, "key long, grams array<long>")
        .select("key", F.posexplode("grams").alias("at", "gram"))
        .join(F.broadcast(positions), "gram")
        .groupBy("key", "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .join(F.broadcast(rules), "template")
    )
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits")
    return (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("band", F.sum("apart").over(along))
        .groupBy("key", "template", "band", "length", "edits", "least")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .filter("votes >= least")
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "template",
                        F.greatest(F.col("low") - F.col("edits"), F.lit(0)).alias("first"),
                        (F.col("high") + F.col("length") + F.col("edits")).alias("last"),
                    )
                )
            ).alias("candidates")
        )
    )


def find_licences(docs: DataFrame, texts: Sequence[tuple[str, str]], likeness: float = 0.8) -> DataFrame:
    """Label documents with the licences they state.

    ``texts`` are (label, wording) pairs.  Every run of three words of every
    document is joined by hash to the places where the wordings have it.  Hits of
    one occurrence lie on one diagonal (place in the document less place in the
    wording), or on neighbouring ones where words were added or left out; these
    are merged, and a band with enough votes gives a stretch of the document.  It
    counts if its words match the wording but for 1 - ``likeness`` of them and its
    naming words say the same, as CC BY-ND is one word away from CC BY-NC.  The
    vote needed is the least that such a match can have, so none is missed, but
    for one case: a wording of five words whose middle word differs has no run of
    three left.  Of overlapping matches the most alike, then the longest, counts.

    Besides, places where the words of ``PHRASES`` stand one after another are
    labelled as they are.

    A NULL text has no words.  Documents are told apart by id and text, so an id
    may be missing or stand for several texts.
    Repeated rows each return a row; other columns are ignored.

    Output: doc_id, n_words, n_base (places of phrases), first_word and last_word
    (the smallest and largest of these places, from 0), base_labels, labels (both
    sorted and joined by commas), score (1 with a phrase, else the best likeness,
    else 0) and spans (label, first and last word, likeness).
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    narrow = narrow.withColumn("key", F.xxhash64("doc_id", "text"))
    candidates = broadcast_if_small(_candidates(narrow, texts, likeness).checkpoint())
    wordings = [(label, words_of(text)) for label, text in texts]

    def spans(words: list[bytes], stretches: list[dict]) -> list[tuple[str, int, int, float]]:
        kept: list[tuple[str, int, int, float]] = []
        for span in sorted(verified(words, stretches), key=lambda s: (-s[3], s[1] - s[2], s)):
            if all(span[2] < k[1] or k[2] < span[1] for k in kept):
                kept.append(span)
        return kept

    def verified(words: list[bytes], stretches: list[dict]) -> Iterator[tuple[str, int, int, float]]:
        for s in stretches:
            label, wording = wordings[s["template"]]
            part = words[s["first"] : s["last"]]
            distance, end = closest(wording, part)
            alike = 1 - distance / len(wording)
            if alike >= likeness:
                length = closest(wording[::-1], part[:end][::-1])[1]
                if named_by(part[end - length : end]) == named_by(wording):
                    yield label, s["first"] + end - length, s["first"] + end - 1, alike

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc_id, text, stretches in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["candidates"].to_pylist(), strict=True
            ):
                words = words_of(text.as_py())
                base, found = phrase_places(words), spans(words, stretches or [])
                names = {label for _, label in base}
                out.append(
                    {
                        "doc_id": doc_id,
                        "n_words": len(words),
                        "n_base": len(base),
                        "first_word": min(base)[0] if base else None,
                        "last_word": max(base)[0] if base else None,
                        "base_labels": ",".join(sorted(names)),
                        "labels": ",".join(sorted(names | {s[0] for s in found})),
                        "score": 1.0 if base else max((s[3] for s in found), default=0.0),
                        "spans": [dict(zip(("label", "first", "last", "score"), s, strict=True)) for s in found],
                    }
                )
            yield pa.RecordBatch.from_pylist(out, SCHEMA)

    return narrow.join(candidates, "key", "left").mapInArrow(batches, RESULT)


SCHEMA = pa.schema(
    [
        *[(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")],
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        (
            "spans",
            pa.list_(
                pa.struct([("label", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])
            ),
        ),
    ]
)
