"""Find benchmark items in documents, allowing for a few edits."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.edit_distance import closest

WORD = re.compile(r"[^\W_]+")
#: Shorter items (in normal form) must stand in a text verbatim, as edits soon make another item of them.
MIN_CHARS = 32
#: Letters of Chinese and Japanese, and of Thai, Lao, Burmese and Khmer, which put no spaces between words.
_HAN_KANA = "\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_SOUTHEAST = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED = re.compile(f"[{_HAN_KANA}{_SOUTHEAST}]")
#: At most one word each; in scripts without spaces, as many letters as one word may have.
_ONE_WORD = re.compile(
    f"[\u30a0-\u30ff]+|[{_HAN_KANA}]{{1,4}}|[{_SOUTHEAST}]{{1,10}}|(?:(?![{_HAN_KANA}{_SOUTHEAST}])[^\\W_])+"
)
#: Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 8_000_000


def normal_form(text: str | None) -> str:
    """Letters and digits in lower case, words parted by one space."""
    return " ".join(WORD.findall(text or "")).lower()


def has_words(text: str) -> bool:
    """Whether a text has more than one word; a single one says nothing about where a text comes from."""
    letters = "".join(c for c in text if not unicodedata.category(c).startswith("M"))
    return len(_ONE_WORD.findall(letters)) > 1


def _parts_words(plain: str, at: int) -> bool:
    """Whether a word may end before this place of a normal form, and another begin there."""
    around = plain[max(0, at - 1) : at + 1]
    return at in (0, len(plain)) or " " in around or bool(UNSPACED.search(around))


class ItemSearch:
    """Benchmark items cut into pieces, to be looked for in texts.

    An item of n characters may differ by ``edit_rate`` times n edits and is cut
    into one piece more than that, so any match has at least one piece intact.
    What surrounds an intact piece is verified by its edit distance.  Items of
    fewer than ``MIN_CHARS`` characters may not differ, and must be whole words.
    """

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items = items
        self.budgets = [int(len(text) * edit_rate) if len(text) >= MIN_CHARS else 0 for _, text in items]
        pieces = defaultdict(list)
        for i, (_, text) in enumerate(items):
            cuts = [len(text) * k // (self.budgets[i] + 1) for k in range(self.budgets[i] + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Per item found: its id, the edit distance, and where the best match begins and ends in the text."""
        plain = normal_form(text)
        starts = defaultdict(set)
        for last, places in self.pieces.iter(plain):
            for i, end in places:
                starts[i].add(last + 1 - end)
        found = []
        for i, at in sorted(starts.items()):
            (item_id, item), budget = self.items[i], self.budgets[i]
            if len(item) < MIN_CHARS:
                whole = (a for a in sorted(at) if _parts_words(plain, a) and _parts_words(plain, a + len(item)))
                if (begin := next(whole, None)) is not None:
                    found.append((item_id, 0, *_in_original(text, begin, begin + len(item))))
                continue
            best = None
            for first, last in _stretches(sorted(at), len(item) + 2 * budget):
                begin = max(0, first - budget)
                window = plain[begin : last + len(item) + budget]
                distance, end = closest(item, window)
                if distance <= budget and (best is None or distance < best[0]):
                    length = closest(item[::-1], window[:end][::-1])[1]
                    best = distance, begin + end - length, begin + end
            if best:
                found.append((item_id, best[0], *_in_original(text, best[1], best[2])))
        return found


def _stretches(starts: list[int], reach: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of places closer than ``reach``, so that no text is verified twice."""
    first = last = starts[0]
    for at in starts[1:]:
        if at - last > reach:
            yield first, last
            first = at
        last = at
    yield first, last


def _in_original(text: str, begin: int, end: int) -> tuple[int, int]:
    """From a stretch of the normal form to that of the text, in whole words."""
    words = list(WORD.finditer(text))
    at = list(accumulate((len(w[0].lower()) + 1 for w in words), initial=0))
    return words[bisect_right(at, begin) - 1].start(), words[bisect_right(at, max(begin, end - 1)) - 1].end()


def _searches(items: DataFrame, edit_rate: float) -> Iterator[ItemSearch]:
    """The benchmark in blocks of bounded size."""
    rows = items.filter("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").dropDuplicates()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        usable = [(r.item_id, normal_form(r.text)) for r in part if has_words(r.text)]
        if usable:
            yield ItemSearch(sorted(usable), edit_rate)


def find_items(docs: DataFrame, items: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """Where documents contain benchmark items, whole but for a few edits.

    Texts and items (item_id, text) are compared as letters and digits in lower
    case with single spaces, so case, punctuation and line breaks do not count.
    An item matches if at most ``edit_rate`` of its characters must be inserted,
    deleted or replaced; one of fewer than ``MIN_CHARS`` characters only if its
    words stand there unchanged.  NULL texts match nothing, nor do items of a
    single word.  Every document is read whole, once per ``BLOCK_CHARS`` of
    benchmark text.  Repeated rows each return their matches.

    Output: doc_id, item_id, distance, start and end (characters of the text);
    one row per document and item, for the closest match.
    """
    schema = "doc_id long, item_id long, distance int, start int, end int"
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for search in _searches(items, edit_rate):

        def batches(rows: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                out = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                    for match in search.matches(text.as_py())
                ]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                columns = list(zip(*out, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "distance", "start", "end"],
                )

        found = found.unionByName(narrow.mapInArrow(batches, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """The documents in which ``find_items`` finds nothing, with all their columns."""
    for search in _searches(items, edit_rate):

        def batches(rows: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                yield batch.filter(pa.array([not search.matches(t.as_py()) for t in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(batches, docs.schema)
    return docs
