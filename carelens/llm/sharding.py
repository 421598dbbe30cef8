"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.running import running_totals

#: The order in which documents are laid end to end.
ORDER = ("doc_id", "text_crc32", "size")


def with_size_and_checksum(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus one separator) and ``text_crc32``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text.cast("binary"))}
    )


def _cut(rows: DataFrame, order: Sequence[str], shards: int) -> DataFrame:
    """Lay rows with a ``size`` end to end and give each the shard in which its middle byte lies."""
    line = running_totals(rows.withColumn("one", F.lit(1)), order, ("size", "one"))
    total = line.agg(F.sum("size")).first()[0] or 1
    return line.withColumn("shard", F.expr(f"int((2 * size_before + size) * {shards} div {2 * total}L)"))


def shard_layout(docs: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard and a slot in it.

    Documents are laid end to end in order of ``doc_id`` (then checksum and
    size), and the line is cut at equal targets: a document belongs to the shard
    in which its middle byte lies, so a shard's bytes differ from the target by
    at most the largest document.  ``slot`` counts a shard's documents from 0
    without gaps.

    Only ids, sizes and checksums are shuffled, never texts.  A NULL text has no
    bytes and checksum 0; NULL ids come first; repeated rows each get their own
    slot; an empty table gives an empty layout.  Other columns are ignored.

    Output: doc_id, size, text_crc32, shard, slot.
    """
    cut = _cut(with_size_and_checksum(docs.select("doc_id", "text")).select(*ORDER), ORDER, shards)
    starts = cut.groupBy("shard").agg(F.min("one_before").alias("start"))
    return cut.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("one_before") - F.col("start")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int, order: Sequence[str] = ORDER) -> DataFrame:
    """The documents with their ``shard``, all columns kept.

    Documents are laid end to end in the order of ``shard_layout``, or in that of
    other whole-number columns, such as a place in a training sequence.  A
    contiguous shard is known by its first document, so each row finds its shard
    by comparing itself with one key per shard: texts are read where they lie and
    not shuffled.  Rows that tie in ``order`` and that a cut would part stay
    together in the later shard.  A ``shard`` column already present is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = {c: F.col(c).cast("long") for c in order if c in docs.columns}
    keys |= {"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text.cast("binary"))}
    cut = _cut(docs.select(*[k.alias(c) for c, k in keys.items()]), order, shards)
    firsts = cut.groupBy("shard").agg(F.min(F.struct(*order)).alias("first")).collect()
    here, shard = F.struct(*[keys[c] for c in order]), F.lit(None).cast("int")
    for row in sorted(firsts):
        first = F.struct(*[F.lit(row.first[c]).cast("long") for c in order])
        shard = F.when(here >= first, F.lit(row.shard)).otherwise(shard)
    return docs.withColumn("shard", shard)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Add ``__file`` and ``__row``, the place of each row of a table read from Parquet files.

    A table that was written in sorted order has its rows in that order; one that
    does not come from files cannot be asked.
    """
    return docs.select(
        "*",
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
