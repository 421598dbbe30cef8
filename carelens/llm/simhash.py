"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.sized import broadcast_if_small
from carelens.operators.graph import components_through_hubs
from carelens.session import shared_dir

SEED = 42
#: Shingles whose bits are counted at once, so that very long texts stay within memory.
CHUNK = 1 << 16
#: Fingerprints that may share a half before their links are found by midpoints instead of pairs.
CROWD = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 if it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  Each run of ``shingle_words`` words counts, repeats included; a
    shorter text is one shingle.  A bit is set if over half the shingles' XXH64
    values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        values = np.array(
            [digest(joined[a:b], SEED) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK], strict=True)], "<u8"
        )
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(counts * 2 > n, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = pa.array((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(batches, "doc_id long, fingerprint long")


def _halves(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and half: fingerprint, half (0 low, 1 high) and its 32 bits."""
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fingerprint", 32)
    return prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "bits"))


def links_within(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``max_bits`` (1 or 2) bits.

    Two such fingerprints agree in one 32-bit half but for at most one bit.  So
    every fingerprint is entered under each of its halves and looks up, for each
    half, the small Hamming ball around it: the half itself and the halves with
    one bit more set (the partner with that bit clear looks from its own side).
    Whatever it finds is verified by the complete distance.

    A half shared by more than ``CROWD`` fingerprints would give pairs by the
    square of their number.  All who look it up are linked by midpoints instead:
    fingerprints two bits apart share one at a single bit from both, so each
    names its 65 neighbours and those naming the same one are linked.

    Output: fingerprint, hub.  Fingerprints with a common hub belong together.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    table = _halves(prints)
    one_more = F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("bit")
    flipped = F.when(F.col("bit") < 0, F.col("bits")).otherwise(
        F.col("bits").bitwiseXOR(F.expr("shiftleft(1L, greatest(bit, 0))"))
    )
    looks = (
        table.select("*", one_more)
        .filter((F.col("bit") < 0) | (F.expr("shiftright(bits, greatest(bit, 0)) & 1") == 0))
        .select(F.col("fingerprint").alias("seeker"), "half", flipped.alias("bits"))
    )
    crowds = table.groupBy("half", "bits").count().filter(F.col("count") > CROWD).select("half", "bits").checkpoint()

    # one lookup serves both: a crowd answers with its half alone, others with each fingerprint they hold
    calm = table.join(crowds, ["half", "bits"], "left_anti")
    entries = calm.unionByName(crowds.withColumn("fingerprint", F.lit(None).cast("long")))
    apart = F.bit_count(F.col("seeker").bitwiseXOR(F.col("fingerprint")))
    matches = (
        looks.join(entries, ["half", "bits"])
        .filter(F.col("fingerprint").isNull() | apart.between(1, max_bits))
        .select("seeker", "fingerprint")
        .distinct()
        .checkpoint()
    )
    pairs = matches.filter("fingerprint IS NOT NULL").select(
        F.least("seeker", "fingerprint").alias("hub"), F.greatest("seeker", "fingerprint").alias("other")
    )
    links = pairs.select(F.explode(F.array("hub", "other")).alias("fingerprint"), "hub")
    if crowds.isEmpty():
        return links

    crowded = matches.filter("fingerprint IS NULL").select(F.col("seeker").alias("fingerprint"))
    ball = F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")
    near = crowded.select("fingerprint", ball).select(
        "fingerprint",
        F.when(F.col("bit") < 0, F.col("fingerprint"))
        .otherwise(F.col("fingerprint").bitwiseXOR(F.expr("shiftleft(1L, greatest(bit, 0))")))
        .alias("hub"),
    )
    if max_bits == 1:  # then a midpoint must itself be a fingerprint
        near = near.join(prints.select(F.col("fingerprint").alias("hub")), "hub", "left_semi")
    shared = near.groupBy("hub").agg(F.min("fingerprint").alias("low"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    named = near.join(shared, "hub").select("fingerprint", F.col("low").alias("hub"))
    return links.unionByName(named).unionByName(named.select(F.col("hub").alias("fingerprint"), "hub")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Equal fingerprints always belong together, so copies are counted once and
    only distinct fingerprints are compared.  NULL, empty and blank texts all
    have fingerprint 0, which is linked like any other.  A NULL id never names a
    group unless the whole group has none.  Repeated rows each return a row;
    other columns are ignored; an empty table gives an empty result.

    Output: doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id of the group).
    """
    return _groups(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (long), component (one value per group) and component_id of every document."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = components_through_hubs(links_within(classes.select("fingerprint"), max_bits), "fingerprint", "hub")
    grouped = classes.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    Of rows that share a ``doc_id``, one stays for each group in which that is the
    smallest.  Rows without an id cannot be told apart and all stay.
    """
    groups = _groups(docs, shingle_words, max_bits).filter("doc_id IS NOT NULL")
    ids = (
        groups.groupBy("doc_id")
        .agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("surplus"), F.count(F.lit(1)).alias("rows"))
        .filter("surplus OR rows > 1")
        .checkpoint()
    )
    repeated = ids.filter("NOT surplus").select("doc_id")
    kept = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    firsts = (
        groups.filter("doc_id = component_id")
        .join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id", "component")
        .agg(F.min("fingerprint").alias("__fingerprint"))
        .select("doc_id", "__fingerprint")
    )
    printed = F.udf(lambda text: fingerprint(text, shingle_words), "long")(F.col("text").cast("string"))
    once = (
        docs.join(repeated, "doc_id", "left_semi")
        .withColumn("__fingerprint", printed)
        .join(firsts, ["doc_id", "__fingerprint"], "left_semi")
        .dropDuplicates(["doc_id", "__fingerprint"])
    )
    return kept.unionByName(once.select(*docs.columns))
