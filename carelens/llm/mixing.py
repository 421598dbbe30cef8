"""A training mix whose source weights change over the run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.sized import broadcast_if_small
from carelens.session import shared_dir

#: A weight schedule: (time, weight) knots over training time 0 to 1, linear between them.
Schedule = Sequence[tuple[float, float]]

#: Equal slices of the hash range in which a source's words are counted.
SLICES = 2048


def area(schedule: Schedule) -> float:
    """The integral of a schedule over training time."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def share_out(total: float, sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Split ``total`` by weight; what exceeds ``max_repeats`` times a source's size is shared again."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        unit = left / (sum(weights[i] for i in open_) or 1)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = max_repeats * float(sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Per stretch between knots: demand when it ends, demand and time when it begins, weight then, and slope."""
    whole, done, out = area(schedule) or 1.0, 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        if t1 > t0:
            end = done + (t1 - t0) * (w0 + w1) / 2 / whole
            out.append((end, done, float(t0), w0 / whole, (w1 - w0) / (t1 - t0) / whole))
            done = end
    return out


def mix(
    docs: DataFrame,
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
    total_share: float,
    max_repeats: int,
    seed: int = 17,
) -> DataFrame:
    """Plan a curriculum: how often each document is used, and when.

    ``schedules`` gives each source its weight over training time, by name or as
    a list dealt to the sources in code-point order (NULL last) again and again.
    The integral of a schedule is the source's weight; ``total_share`` times all
    words are shared out by it, and no source gets more than ``max_repeats``
    times its own words.  Sources that a mapping leaves out get nothing.

    Within a source documents stand in a fixed random order (a hash of the id, or
    of the text where that is missing), read up to ``max_repeats`` times over.  A document's place in that order is
    an amount of words; the time at which the source's cumulative demand reaches
    this amount is its training position.  Documents beyond the target are not
    taken.  Places come from word counts per hash slice, so no source, however
    large, is sorted or sent to one task, and texts stay where they are.

    Words are runs of characters other than ASCII white space.  Documents
    without words (NULL, empty or blank texts) add nothing and are never taken.
    Repeated rows share a place and so a decision.  Reruns give the same plan.

    Output: the columns of ``docs`` (columns named as the new ones are replaced)
    with size, source_size, target (words of the source in all and in the mix),
    taken (words this document gives, repeats counted) and positions (its
    training positions, 0 to 1, one per use).
    """
    shared_dir(docs.sparkSession)
    new = ("size", "source_size", "target", "taken", "positions")
    named = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    place = F.xxhash64(named, F.lit(seed))
    rows = docs.drop(*new).withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
            "__at": (place.cast("double") / 2.0**64 + 0.5) * SLICES,
        }
    )
    rows = rows.withColumn("__slice", F.least(F.floor("__at"), F.lit(SLICES - 1)).cast("int"))

    slices = (
        rows.groupBy("source", "__slice")
        .agg(F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("docs"))
        .checkpoint()
    )
    sources = sorted(
        slices.groupBy("source").agg(F.sum("words").alias("words")).collect(), key=lambda r: (r.source is None, r.source or "")
    )
    if isinstance(schedules, Mapping):
        plans = [schedules.get(r.source, [(0.0, 0.0), (1.0, 0.0)]) for r in sources]
    else:
        plans = [schedules[i % len(schedules)] for i in range(len(sources))]
    sizes = [r.words for r in sources]
    targets = share_out(total_share * sum(sizes), sizes, [area(p) for p in plans], max_repeats)
    per_source = docs.sparkSession.createDataFrame(
        [(r.source, r.words, t, _segments(p)) for r, t, p in zip(sources, targets, plans, strict=True)],
        "__name string, source_size long, target double, "
        "__segments array<struct<end: double, done: double, time: double, rate: double, slope: double>>",
    )

    earlier = Window.partitionBy("source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    places = slices.select(
        F.col("source").alias("__source"),
        F.col("__slice").alias("__of"),
        F.col("words").alias("__words"),
        F.col("docs").alias("__docs"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("__before"),
    )
    places = broadcast_if_small(places)

    # a document alone in its slice lies there with its middle; others spread over the slice by hash
    inside = F.when(F.col("__docs") <= 1, F.lit(0.5)).otherwise(F.col("__at") - F.col("__slice"))
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda k: (k * F.col("source_size") + F.col("__before") + inside * F.col("__words"))
        / F.nullif(F.col("target"), F.lit(0.0)),
    )
    uses = F.filter(uses, lambda u: (u < 1) & (F.col("size") > 0))

    def when_reached(u):
        s = F.element_at(F.filter("__segments", lambda g: (u < g.end) | (g.end >= 1 - 1e-9)), 1)
        more = u - s.done
        # the root of rate * t + slope * t^2 / 2 = more, in the form that also holds for slope 0
        root = F.sqrt(F.greatest(s.rate * s.rate + 2 * s.slope * more, F.lit(0.0)))
        return F.least(s.time + F.coalesce(2 * more / F.nullif(s.rate + root, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))

    return (
        rows.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("__name")))
        .join(places, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__slice") == F.col("__of")))
        .withColumn("positions", F.transform(uses, when_reached))
        .withColumn("taken", F.size("positions") * F.col("size"))
        .select(*[c for c in docs.columns if c not in new], *new)
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Carry out a plan of ``mix``: one row per use of a document, range-sorted by its training position.

    ``positions`` gives way to ``use`` (a document's uses, numbered from 0) and
    ``position``.  Written to files, rows keep their order (see ``sharding.in_written_order``).
    """
    uses = mixed.select(*[c for c in mixed.columns if c != "positions"], F.posexplode("positions").alias("use", "position"))
    return uses.orderBy("position", "doc_id")


def training_sequence(docs: DataFrame, schedules, total_share: float, max_repeats: int) -> DataFrame:
    """The documents as trained on: ``mix`` carried out by ``in_training_order``, with the columns of ``docs``."""
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    mixed = mix(whole, schedules, total_share, max_repeats).select("document", "doc_id", "positions")
    return in_training_order(mixed).select("document.*")
