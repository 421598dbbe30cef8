"""Phrases whose words keep company more than chance would have it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.text_chunks import (
    BREAK,
    OVERLAP,
    StretchHashes,
    blocks,
    bytes_of,
    chunks,
    closed,
    strings_of,
    word_bounds,
)
from carelens.session import run_folder

#: Longest phrase; longer ones would need chunks that overlap more.
MAX_WORDS = OVERLAP + 1
#: Scores are whole numbers; a phrase whose parts never stand elsewhere scores half of this.
SCALE = 2_000_000
#: Bits of the largest sieve: 32 MB for every task, whatever the size of the corpus.
MAX_SIEVE_BITS = 1 << 28
#: Parts in which a language's phrases are ranked before the best of each part are ranked together.
PARTS = 64


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Different chunks per language: lang, chunk, own (words that are its own) and times (how often it occurs)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(rows, "text"):
            owner, found, own = chunks(block["text"])
            columns = [block["lang"].take(pa.array(owner)), found.cast(pa.string()), pa.array(own.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "own"])

    return (
        docs.select(
            F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .mapInArrow(batches, "lang string, chunk string, own int")
        .groupBy("lang", "chunk", "own")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def _marks(langs: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """40-bit numbers that stand for phrases, made to differ between languages."""
    coded = langs.dictionary_encode()
    data, offsets = bytes_of(coded.dictionary)
    names = StretchHashes(data).of(offsets[:-1], offsets[1:])
    return ((hashes ^ names[np.asarray(coded.indices)]) >> np.uint64(24)).view(np.int64)


def _sieve(marks: DataFrame) -> np.ndarray:
    """A bit for each mark; a phrase whose bit is not set is not among them.

    The sieve has 64 bits a mark up to ``MAX_SIEVE_BITS``.  Beyond that it fills
    up and lets more through, which costs time but changes no result.
    """
    bits = min(MAX_SIEVE_BITS, 1 << max(16, (64 * marks.count()).bit_length()))
    word = F.expr(f"int(mark % {bits} div 64)").alias("word")
    set_bits = marks.select(word, F.expr(f"shiftleft(1L, int(mark % {bits} % 64))").alias("bit"))
    words = set_bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    sieve = np.zeros(bits // 64, np.int64)
    sieve[np.asarray(words["word"])] = np.asarray(words["bits"])
    return sieve.view(np.uint64)


def _held(sieve: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = marks % (64 * len(sieve))
    return (sieve[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1


def _places(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of ``length`` words in some chunks: the bytes, all words' starts and ends, and each phrase's first word and chunk."""
    # a line end after every chunk keeps phrases from running on into the next
    data, offsets = bytes_of(closed(block["chunk"]))
    starts, ends = word_bounds(data)
    own = np.asarray(block["own"])
    chunk = np.repeat(np.arange(len(block)), own)
    at = np.arange(len(chunk)) + np.repeat(np.searchsorted(starts, offsets[:-1]) - np.r_[0, np.cumsum(own)[:-1]], own)
    breaks = np.r_[0, np.cumsum(data == BREAK)]
    fits = at + length <= len(starts)
    at, chunk = at[fits], chunk[fits]
    whole = breaks[starts[at]] == breaks[ends[at + length - 1]]
    return data, starts, ends, at[whole], chunk[whole]


def _count_marks(dictionary: DataFrame, length: int, parts: np.ndarray | None) -> DataFrame:
    """How often phrases of ``length`` words occur, by mark; left out are those with a part, one word shorter, not in a sieve."""
    shared = dictionary.sparkSession.sparkContext.broadcast(parts)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(rows, "chunk"):
            data, starts, ends, at, chunk = _places(block, length)
            hashes = StretchHashes(data)
            for a in (0, 1) if shared.value is not None else ():
                part = hashes.of(starts[at + a], ends[at + a + length - 2])
                likely = _held(shared.value, _marks(block["lang"].take(pa.array(chunk)), part))
                at, chunk = at[likely], chunk[likely]
            marks = _marks(block["lang"].take(pa.array(chunk)), hashes.of(starts[at], ends[at + length - 1]))
            table = pa.table({"mark": marks, "times": block["times"].take(pa.array(chunk))})
            yield from table.group_by("mark").aggregate([("times", "sum")]).rename_columns(["mark", "times"]).to_batches()

    return dictionary.mapInArrow(batches, "mark long, times long").groupBy("mark").agg(F.sum("times").alias("times"))


def _count_phrases(dictionary: DataFrame, length: int, likely: np.ndarray) -> DataFrame:
    """How often each phrase of ``length`` words occurs whose mark a sieve holds: lang, phrase, times."""
    shared = dictionary.sparkSession.sparkContext.broadcast(likely)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(rows, "chunk"):
            data, starts, ends, at, chunk = _places(block, length)
            hashes = StretchHashes(data).of(starts[at], ends[at + length - 1])
            held = _held(shared.value, _marks(block["lang"].take(pa.array(chunk)), hashes))
            at, chunk = at[held], chunk[held]
            table = pa.table(
                {
                    "lang": block["lang"].take(pa.array(chunk)),
                    "phrase": strings_of(data, starts[at], ends[at + length - 1]).cast(pa.string()),
                    "times": block["times"].take(pa.array(chunk)),
                }
            )
            counted = table.group_by(["lang", "phrase"]).aggregate([("times", "sum")])
            yield from counted.select(["lang", "phrase", "times_sum"]).rename_columns(["lang", "phrase", "times"]).to_batches()

    counted = dictionary.mapInArrow(batches, "lang string, phrase string, times long")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def frequent_phrases(dictionary: DataFrame, min_count: int) -> DataFrame:
    """All phrases of one to ``MAX_WORDS`` words that occur often enough: lang, phrase, words, times.

    Phrases are counted inside the different chunks, each time as often as the
    chunk occurs, length by length: a phrase can only be frequent if both its
    parts of one word less are.  Short numbers stand for the phrases first.  Two
    phrases may share one, which only makes it look more frequent, so those
    whose number is rare are out, and the few others are counted by their words.
    """
    found, sieve = None, None
    for length in range(1, MAX_WORDS + 1):
        marks = _count_marks(dictionary, length, sieve).filter(F.col("times") >= min_count).select("mark").checkpoint()
        sieve = _sieve(marks)
        frequent = _count_phrases(dictionary, length, sieve).filter(F.col("times") >= min_count)
        frequent = frequent.withColumn("words", F.lit(length)).checkpoint()
        found = frequent if found is None else found.unionByName(frequent)
    return found


def _weakest_cut(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut at which a phrase hangs together least."""
    first = F.expr("substring_index(phrase, ' ', cut)")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns(
        {"first": first, "rest": F.substring("phrase", F.length(first) + 2, F.length("phrase"))}
    )
    for part, count in (("first", "l"), ("rest", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(part), F.col("times").alias(count))
        cuts = cuts.join(parts, ["lang", part])
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("times", "l", "r")}
    score = F.expr(f"CAST({SCALE} * {wide['times']} div ({wide['l']} + {wide['r']}) AS BIGINT)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return (
        cuts.groupBy("lang", "phrase", "words", "times").agg(weakest).select("lang", "phrase", "words", "times", "weakest.*")
    )


def _inside_longer(candidates: DataFrame, share: int) -> DataFrame:
    """Phrases of which ``share`` per cent of the uses or more lie in one longer phrase: lang, phrase."""
    part = F.expr(
        """explode(flatten(transform(sequence(2, words - 1), n ->
            transform(sequence(1, words - n + 1), at -> array_join(slice(split(phrase, ' '), at, n), ' ')))))"""
    )
    longer = candidates.filter("words > 2").select("lang", F.col("times").alias("longer"), part.alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return (
        candidates.join(most, ["lang", "phrase"])
        .filter(f"100 * CAST(longer AS DECIMAL(19, 0)) >= {share} * CAST(times AS DECIMAL(19, 0))")
        .select("lang", "phrase")
    )


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, inside_share: int = 80) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are parsed into overlapping chunks cut where the words themselves say
    so; the different chunks and how often each occurs stand for the corpus, and
    phrases are counted in them.  A copied page or passage is so counted once,
    with its weight, and no group of copies meets in one task.

    Words are runs of anything but blanks and tabs, with A-Z in lower case;
    phrases of 2 to 4 words do not reach across line ends or ``.,;:!?``.  A
    phrase is cut in two where its parts are commonest: its score compares its
    count with theirs.  Phrases with fewer than ``min_count`` uses are left out,
    and so are those of which ``inside_share`` per cent or more lie in one
    longer phrase.  Counts and scores are exact.

    A NULL text is empty, a NULL language is ``und``; repeated rows count each
    time; other columns are ignored; an empty table gives no phrases.

    Output: lang, rank (from 1; by score, then count, then bytes of the phrase),
    phrase, a (its uses), l and r (uses of its parts), n (words of the language
    in all) and score.
    """
    folder = run_folder(docs.sparkSession, "phrases")
    # read once per length, so it is saved where it takes least room
    chunk_dictionary(docs).write.option("compression", "zstd").parquet(folder)
    dictionary = docs.sparkSession.read.parquet(folder)
    total = F.sum(F.col("own") * F.col("times")).alias("n")
    sizes = dictionary.groupBy("lang").agg(total)
    frequent = frequent_phrases(dictionary, min_count)
    candidates = frequent.filter("words > 1")
    scored = _weakest_cut(candidates, frequent).join(
        _inside_longer(candidates, inside_share), ["lang", "phrase"], "left_anti"
    )
    best = (F.desc("score"), F.desc("times"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    return (
        scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
        .filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .filter(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", F.col("times").alias("a"), "l", "r", "n", "score")
    )
