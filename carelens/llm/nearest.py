"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from carelens.session import shared_dir

#: Vectors on which the number of probes is fitted, and how many of them serve as queries.
SAMPLE_ROWS, SAMPLE_QUERIES = 10_000, 200
#: Hash tables, bucket width (for vectors of length 1) and vectors wanted in a bucket on average.
TABLES, WIDTH, BUCKET_ROWS = 4, 3.0, 200
#: Vectors in one block; blocks are compared as matrices.
BLOCK_ROWS = 1024
#: Pairs scored exactly at once, and results held before they are thinned out.
EXACT_PAIRS, HELD_ROWS = 1 << 16, 1 << 20
#: Queries that every task may receive to compare them with all vectors.
SENT_QUERIES = 50_000


@dataclass
class Hashes:
    """Random projections for all tables, cut into buckets of equal width.

    The largest inner product is turned into the smallest distance by one more
    component, which brings every vector to the length of the longest; queries
    have 0 there.
    """

    longest: float
    directions: np.ndarray  # dimensions + 1, tables, projections
    shifts: np.ndarray
    probes: int = 1

    @classmethod
    def draw(cls, dimensions: int, rows: int, longest: float, seed: int = 5) -> Hashes:
        projections = round(math.log(max(rows / BUCKET_ROWS, 1)) / math.log(2.6))
        random = np.random.default_rng(seed)
        return cls(
            longest,
            random.standard_normal((dimensions + 1, TABLES, projections)) / WIDTH,
            random.random((TABLES, projections)),
        )

    @classmethod
    def single(cls, dimensions: int, longest: float) -> Hashes:
        """One bucket that holds everything."""
        return cls(longest, np.zeros((dimensions + 1, 1, 0)), np.zeros((1, 0)))

    def _places(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.einsum("nd,dtk->ntk", np.column_stack((vectors, last)), self.directions) + self.shifts

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return _bucket_numbers(np.floor(self._places(scaled, rest)).astype(np.int64))

    def probed(self, queries: np.ndarray, probes: int | None = None) -> np.ndarray:
        """The buckets to visit for each query and table, the likeliest first.

        A neighbour is likelier in a perturbed bucket the nearer the query is to
        the borders that part them: perturbations are taken in order of the sum
        of squared distances to these borders.
        """
        probes = probes or self.probes
        scaled = queries / np.sqrt(np.square(queries).sum(axis=1, keepdims=True))
        places = self._places(scaled, np.zeros(len(queries)))
        home = np.floor(places).astype(np.int64)
        inside = places - home
        n, tables, projections = places.shape
        costs, moves = np.zeros((n, tables, 1)), np.zeros((n, tables, 1, projections), np.int8)
        for k in range(projections):
            step = np.stack((np.zeros((n, tables)), inside[..., k] ** 2, (1 - inside[..., k]) ** 2), axis=-1)
            costs = (costs[..., None] + step[:, :, None, :]).reshape(n, tables, -1)
            moves = np.repeat(moves, 3, axis=2)
            moves[..., k] = np.tile(np.array([0, -1, 1], np.int8), moves.shape[2] // 3)
            best = np.argsort(costs, axis=-1, kind="stable")[..., :probes]
            costs = np.take_along_axis(costs, best, axis=-1)
            moves = np.take_along_axis(moves, best[..., None], axis=2)
        return _bucket_numbers(home[:, :, None, :] + moves)

    def fit_probes(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Visit as many buckets as it takes to find this share of the sample's true neighbours within the sample."""
        queries = sample[:SAMPLE_QUERIES]
        products = queries @ sample.T
        products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        k = min(k, len(sample) - 1)
        if k < 1:
            return
        true = np.argpartition(-products, k - 1, axis=1)[:, :k]
        own = self.buckets(sample)[true]  # query, neighbour, table
        most = 3 ** self.directions.shape[2]
        while self.probes < most:
            probed = self.probed(queries)
            found = (own[:, :, :, None] == probed[:, None, :, :]).any(axis=(2, 3))
            if found.mean() >= recall:
                break
            self.probes = min(most, max(self.probes + 1, self.probes * 5 // 4))


def _bucket_numbers(cells: np.ndarray) -> np.ndarray:
    """One integer per bucket from its cell along each projection."""
    out = np.zeros(cells.shape[:-1], np.int64)
    with np.errstate(over="ignore"):
        for k in range(cells.shape[-1]):
            out = out * np.int64(1_000_003) + cells[..., k]
    return out


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, hashes: Hashes, as_queries: bool, name: str) -> DataFrame:
    """Vectors entered into their buckets (or those they probe), as blocks of one bucket each."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors = _matrix(part["vector"])
                buckets = hashes.probed(vectors) if as_queries else hashes.buckets(vectors)[:, :, None]
                n, tables, each = buckets.shape
                take = pa.array(np.repeat(np.arange(n), tables * each))
                table = np.tile(np.repeat(np.arange(tables, dtype=np.int32), each), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table), pa.array(buckets.ravel()), part["id"].take(take), part["vector"].take(take)],
                    ["table", "bucket", "id", "vector"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, bucket = batch["table"].to_numpy(), batch["bucket"].to_numpy()
            new = np.flatnonzero((np.diff(table) != 0) | (np.diff(bucket) != 0)) + 1
            edges = sorted({0, len(batch), *new.tolist(), *range(0, len(batch), BLOCK_ROWS)})
            ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"])
            spans = [(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([table[a] for a, _ in spans], pa.int32()),
                    pa.array([bucket[a] for a, _ in spans], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([vectors[a:b].astype(kind).tobytes() for a, b in spans], pa.binary()),
                ],
                ["table", "bucket", f"{name}_ids", f"{name}_vectors"],
            )

    kind = np.float32 if dict(rows.dtypes)["vector"] == "array<float>" else np.float64
    element = "float" if kind == np.float32 else "double"
    return (
        rows.mapInArrow(enter, f"table int, bucket long, id long, vector array<{element}>")
        .hint("rebalance", "table", "bucket")  # a crowded bucket may be split over several tasks
        .sortWithinPartitions("table", "bucket")
        .mapInArrow(pack, f"table int, bucket long, {name}_ids binary, {name}_vectors binary")
    )


def _nearest(found: np.ndarray, k: int) -> np.ndarray:
    """Of (query, id, score) records, the k best per query, each pair once."""
    if not len(found):
        return found
    found = found[np.lexsort((found["id"], -found["score"], found["query"]))]
    again = np.r_[False, (found["query"][1:] == found["query"][:-1]) & (found["id"][1:] == found["id"][:-1])]
    found = found[~again]
    starts = np.flatnonzero(np.r_[True, found["query"][1:] != found["query"][:-1]])
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    return found[rank < k]


PAIR = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])


def _best_in_blocks(query_ids, queries, ids, vectors, k: int) -> Iterator[np.ndarray]:
    """The k nearest within one pair of blocks, scored in double precision, one product at a time."""
    products = queries @ vectors.T
    products[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(products, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    slack = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    near_q, near_v = np.nonzero((products >= (least - slack)[:, None]) & np.isfinite(products))
    for at in range(0, len(near_q), EXACT_PAIRS):
        q, v = near_q[at : at + EXACT_PAIRS], near_v[at : at + EXACT_PAIRS]
        out = np.empty(len(q), PAIR)
        out["query"], out["id"] = query_ids[q], ids[v]
        out["score"] = (queries[q] * vectors[v]).sum(axis=1)
        yield _nearest(out, k)


def nearest_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both tables have id and vector.  Every vector is entered in ``TABLES`` hash
    tables, and a query visits in each the buckets where its neighbours most
    likely are.  How many it visits is fitted on at most ``SAMPLE_ROWS`` vectors,
    chosen by a hash of their ids, so that ``recall`` of the true neighbours
    among them are found.  Candidates of all tables are merged and ranked by
    their exact inner products.  Buckets are compared in blocks, so that neither
    a crowded bucket nor copies of one vector ever meet in one task as a whole.
    Queries whose buckets hold fewer than k vectors are compared with all vectors.

    A vector never finds its own id.  Vectors that are NULL, zero or hold NULL or
    non-finite components take no part.  Vectors are compared with those of as
    many components, in one search for each such number.  An empty table gives an
    empty result.

    Output: query_id, rank (from 1), id, score; ties go to the smaller id.
    """
    schema = "query_id long, rank int, id long, score double"
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        kept = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
        return kept.select(F.col("id").cast("long").alias("id"), "vector")

    pool = clean(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    lengths = (
        pool.groupBy(F.size("vector").alias("dimensions"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest"))
        .orderBy("dimensions")
        .collect()
    )
    asked = clean(queries)
    results = []
    for length in lengths:
        fits = F.size("vector") == length.dimensions
        results.append(_search(pool.filter(fits), asked.filter(fits), length, k, recall))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)


def _search(pool: DataFrame, asked: DataFrame, lengths: Row, k: int, recall: float) -> DataFrame:
    """The search among vectors of one number of components; ``lengths`` has it, their number and the longest."""
    hashes = Hashes.draw(lengths.dimensions, lengths.rows, lengths.longest)
    sample = pool.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    hashes.fit_probes(_matrix(sample.combine_chunks()), k, recall)

    kind = np.float32 if dict(pool.dtypes)["vector"] == "array<float>" else np.float64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found[c].copy()) for c in ("query", "id", "score")], ["query_id", "id", "score"]
            )

        held = np.empty(0, PAIR)
        for batch in batches:
            for row in range(len(batch)):
                query_ids, theirs, ids, ours = (
                    np.frombuffer(batch[c][row].as_buffer(), t)
                    for c, t in (("q_ids", np.int64), ("q_vectors", kind), ("v_ids", np.int64), ("v_vectors", kind))
                )
                theirs, ours = (
                    m.astype(np.float64).reshape(n, -1) for m, n in ((theirs, len(query_ids)), (ours, len(ids)))
                )
                held = np.concatenate((held, *_best_in_blocks(query_ids, theirs, ids, ours, k)))
                if len(held) > HELD_ROWS:
                    held = _nearest(held, k)
                    if len(held) > HELD_ROWS // 2:
                        yield result(held)
                        held = held[:0]
        yield result(_nearest(held, k))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def compared(theirs: DataFrame, ours: DataFrame) -> DataFrame:
        return (
            theirs.join(ours, ["table", "bucket"])
            .mapInArrow(search, "query_id long, id long, score double")
            .dropDuplicates(["query_id", "id"])
            .withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score")
        )

    found = compared(_blocks(asked, hashes, True, "q"), _blocks(pool, hashes, False, "v"))
    if not hashes.directions.shape[2]:  # a single bucket, so all were compared
        return found
    shared_dir(pool.sparkSession)
    found = found.checkpoint()
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti").checkpoint()
    missing = short.count()
    if not missing:
        return found
    everything = Hashes.single(lengths.dimensions, lengths.longest)
    theirs = _blocks(short, everything, True, "q")
    rest = compared(
        F.broadcast(theirs) if missing <= SENT_QUERIES else theirs, _blocks(pool, everything, False, "v")
    )
    whole = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return whole.unionByName(rest)
