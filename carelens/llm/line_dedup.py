"""Drop lines that earlier documents already have."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.perfect_hash import PerfectHash
from carelens.session import run_folder

BLANK = b" \t\n\x0b\x0c\r"
#: Stands for a missing doc_id: the largest, so that such a document never keeps a shared line.
NO_ID = 2**63 - 1
#: Lines per index shard.
SHARD_LINES = 500_000
#: Bytes of index that every executor may receive; lines are sent to the shards of a larger one.
MAX_BROADCAST_BYTES = 256 << 20
#: Lines looked up in one copy of a shard; busier shards get more copies.
COPY_LOOKUPS = 20_000_000


def line_keys(lines: list[bytes], min_chars: int) -> tuple[list[int], np.ndarray]:
    """Which lines are long enough to compare, and their keys' 128-bit hashes as rows of two ``uint64``.

    A key is the line without ASCII white space at its ends and with A-Z in
    lower case; ``min_chars`` counts its code points.
    """
    at, digests = [], []
    for i, line in enumerate(lines):
        key = line.strip(BLANK)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            at.append(i)
            digests.append(xxhash.xxh3_128_digest(key.lower()))
    return at, np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Lines found in two documents or more: both halves of the hash, rows that have it, first document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            hashes, owners = [np.empty((0, 2), np.uint64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = np.unique(line_keys(_lines(text.as_py()), min_chars)[1], axis=0)
                hashes.append(own)
                owners.append(np.full(len(own), NO_ID if doc_id is None else doc_id, np.int64))
            both = np.concatenate(hashes).view(np.int64)
            columns = [both[:, 0].copy(), both[:, 1].copy(), np.concatenate(owners)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "mark", "doc_id"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (
        narrow.mapInArrow(batches, "key long, mark long, doc_id long")
        .groupBy("key", "mark")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .select("key", "mark", "documents", "first")
    )


def line_index(repeated: DataFrame) -> DataFrame:
    """Pack repeated lines into shards: shard, how many there are, how often their lines occur, and the packed arrays.

    A shard holds a minimal perfect hash over its line hashes and, in the order
    of its slots, three arrays: fingerprints (the other half of the hash), counts
    of documents and the first document.
    """

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key")  # equal in half the hash only: leave the second out of the index
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        lookup = PerfectHash.build(keys)
        order = np.empty(len(keys), np.int64)
        order[lookup.slots(keys)] = np.arange(len(keys))
        arrays = [
            rows["mark"].to_numpy(np.int64)[order],
            np.minimum(rows["documents"].to_numpy(np.int64)[order], 2**32 - 1).astype(np.uint32),
            rows["first"].to_numpy(np.int64)[order],
        ]
        packed = {"shard": key[0], "shards": key[1], "uses": rows["documents"].sum(), "arrays": pickle.dumps((lookup, *arrays))}
        return pd.DataFrame([packed])

    shards = repeated.count() // SHARD_LINES + 1
    return (
        repeated.withColumns({"shard": F.pmod("key", F.lit(shards)).cast("int"), "shards": F.lit(int(shards))})
        .groupBy("shard", "shards")
        .applyInPandas(pack, "shard int, shards int, uses long, arrays binary")
    )


def _late(packed: tuple, hashes: np.ndarray, owners: np.ndarray | int) -> np.ndarray:
    """Which lines a shard's arrays give to another document than their own."""
    lookup, marks, counts, firsts = packed
    slots = lookup.slots(hashes[:, 0])
    known = (slots >= 0) & (marks[slots] == hashes[:, 1].view(np.int64))
    return known & (counts[slots] > 1) & (firsts[slots] != owners)


def _without(docs: DataFrame, min_chars: int, finder: Callable, found: str | None = None) -> DataFrame:
    """Take lines out of each text and count them.

    ``finder()`` is called once per task and returns a function of the document's
    id, its line hashes and its value in column ``found``, which says what goes.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = finder()
        for batch in rows:
            texts, n_lines, n_dropped = [], [], []
            extra = batch[found] if found else pa.nulls(len(batch))
            for doc_id, text, value in zip(batch["doc_id"].to_pylist(), batch["text"], extra, strict=True):
                lines = _lines(text.as_py())
                at, hashes = line_keys(lines, min_chars)
                gone = {at[k] for k in np.flatnonzero(late(NO_ID if doc_id is None else doc_id, hashes, value)).tolist()}
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
                texts.append(b"\n".join(x for k, x in enumerate(lines) if k not in gone).decode())
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in schema.names], schema.names)

    counted = docs.withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(None).cast("long")})
    schema = (counted.drop(found) if found else counted).schema
    return counted.mapInArrow(batches, schema)


def _probe_everywhere(docs: DataFrame, index: DataFrame, min_chars: int) -> DataFrame:
    """Send the whole index to the executors; texts stay where they lie."""
    rows = index.select("shard", "shards", "arrays").collect()
    shards = rows[0].shards if rows else 1
    sent = docs.sparkSession.sparkContext.broadcast([(r.shard, bytes(r.arrays)) for r in rows])

    def finder() -> Callable:
        held = {shard: pickle.loads(arrays) for shard, arrays in sent.value}

        def late(own: int, hashes: np.ndarray, _) -> np.ndarray:
            out, shard_of = np.zeros(len(hashes), bool), hashes[:, 0].view(np.int64) % shards
            for shard in np.unique(shard_of).tolist():
                if shard in held:
                    here = np.flatnonzero(shard_of == shard)
                    out[here] = _late(held[shard], hashes[here], own)
            return out

        return late

    return _without(docs, min_chars, finder)


def _probe_in_shards(docs: DataFrame, index: DataFrame, min_chars: int) -> DataFrame:
    """Send line hashes to the shards of the index, and what must go back to the documents.

    A task reads a shard's arrays first, then the lines sent there in a stream.
    Shards with very common lines have several copies, among which documents
    are dealt.
    """
    index = index.withColumn("copies", F.ceil(F.col("uses") / COPY_LOOKUPS).cast("int"))
    sizes = index.select("shard", "shards", "copies").collect()
    shards = sizes[0].shards
    copies = np.zeros(shards, np.int64)
    copies[[r.shard for r in sizes]] = [r.copies for r in sizes]

    def lookups(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [np.unique(line_keys(_lines(t.as_py()), min_chars)[1], axis=0) for t in batch["text"]]
            hashes = np.concatenate([np.empty((0, 2), np.uint64), *found]).view(np.int64)
            document = np.repeat(np.arange(len(found)), [len(f) for f in found])
            shard = hashes[:, 0] % shards
            known = copies[shard] > 0
            hashes, document, shard = hashes[known], document[known], shard[known]
            own, version = (batch[c].to_numpy()[document] for c in ("own", "version"))
            columns = {
                "shard": shard.astype(np.int32),
                "copy": (version % copies[shard]).astype(np.int32),
                "own": own,
                "version": version,
                "key": hashes[:, 0].copy(),
                "mark": hashes[:, 1].copy(),
            }
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in rows:
            arrays = batch["arrays"]
            starts = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for a, b in zip([-1, *starts], [*starts, len(batch)], strict=True):
                if a >= 0:
                    held = pickle.loads(arrays[a].as_py())
                sent = batch.slice(a + 1, b - a - 1).select(["own", "version", "key", "mark"])
                if len(sent):
                    hashes = np.column_stack([sent[c].to_numpy().view(np.uint64) for c in ("key", "mark")])
                    yield sent.filter(pa.array(_late(held, hashes, sent["own"].to_numpy())))

    # rows without an id, or with the same one, are told apart by their texts
    marked = docs.withColumns({"__own": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "__version": F.xxhash64("text")})
    sent = marked.select(F.col("__own").alias("own"), F.col("__version").alias("version"), "text").mapInArrow(
        lookups, "shard int, copy int, own long, version long, key long, mark long"
    )
    copied = index.select("shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "arrays")
    gone = (
        sent.unionByName(copied, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
        .mapInArrow(search, "own long, version long, key long, mark long")
        .groupBy(F.col("own").alias("__own"), F.col("version").alias("__version"))
        .agg(F.collect_set(F.struct("key", "mark")).alias("__gone"))
    )

    def finder() -> Callable:
        def late(own: int, hashes: np.ndarray, value: pa.Scalar) -> np.ndarray:
            listed = {(g["key"], g["mark"]) for g in value.as_py() or ()}
            return np.array([tuple(h) in listed for h in hashes.view(np.int64).tolist()], bool)

        return late

    joined = marked.join(gone, ["__own", "__version"], "left").select(*docs.columns, "__gone")
    return _without(joined, min_chars, finder, "__gone")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Leave each line that several documents share only in the first of them.

    Lines are what stands between newlines; a NULL or empty text is one empty
    line.  They are compared without white space at the ends and without regard
    to the case of A-Z.  A line of at least ``min_chars`` characters that is in
    two documents or more stays in the one with the smallest ``doc_id``, as often
    as it stands there, and goes from all others.

    Line hashes are counted once, with partial sums where the documents are read.
    Repeated ones are packed into shards of a minimal perfect hash with compact
    arrays, where documents look their lines up.  An index of at most
    ``MAX_BROADCAST_BYTES`` goes to all executors; for a larger one the line
    hashes go to its shards.  Either way the number of passes over the documents
    is the same for every size of the index.

    Rows that repeat a ``doc_id`` count as one document; a document without an
    id comes after all others.  An empty table gives an empty result.

    Output: the columns of ``docs`` with the remaining text, then n_lines (before)
    and n_dropped.  Columns of these names are replaced.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-index")
    line_index(repeated_lines(docs, min_chars).checkpoint()).write.parquet(folder)
    index = spark.read.parquet(folder)
    size = index.agg(F.sum(F.octet_length("arrays"))).first()[0] or 0
    probe = _probe_everywhere if size <= MAX_BROADCAST_BYTES else _probe_in_shards
    return probe(docs.withColumn("text", F.col("text").cast("string")), index, min_chars)
