"""Phrases and their chunks against plain counting."""

import collections
import random
import re

import duckdb
import pyarrow as pa
import pytest

from carelens.llm import phrases, queries, reference_sql, text_chunks
from tests.compare import data_dir, diff


def pieces_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [p for p in (re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", low)) if p]


def counts_of(rows):
    found = collections.Counter()
    for lang, text in rows:
        for words in pieces_of(text):
            for n in range(1, 5):
                found.update((lang or "und", " ".join(words[i : i + n])) for i in range(len(words) - n + 1))
    return found


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = "the of and Île  naïve\tsun moon star . , ! \n red blue GREEN x".split(" ")
    texts = [" ".join(r.choices(words, k=r.randint(0, 300))) for _ in range(80)]
    passage = " ".join(r.choices(words, k=120))
    texts += [f"{t} {passage} {t}" for t in texts[:20]] + [None, "", " ", ".", "word", "same " * 5000] + [texts[3]] * 50
    return [(r.choice(["en", "nl", None]), t) for t in texts]


def test_chunks_hold_every_short_run_of_words_once(rows):
    owners, chunks, own = text_chunks.chunks(pa.array([t or "" for _, t in rows]))
    found = collections.defaultdict(collections.Counter)
    for owner, chunk, mine in zip(owners.tolist(), chunks.to_pylist(), own.tolist(), strict=True):
        words = re.findall(r"[^ \n]+|\n", chunk)
        starts = [i for i, w in enumerate(words) if w != "\n"][:mine]
        for i in starts:
            for n in range(1, 5):
                run = words[i : i + n]
                if len(run) == n and "\n" not in run:
                    found[owner][" ".join(run)] += 1
    for i, (_, text) in enumerate(rows):
        assert found[i] == collections.Counter({p: n for (_, p), n in counts_of([(None, text)]).items()})


def test_copied_passages_share_chunks():
    r = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    passage = " ".join(r.choices(words, k=2000))
    texts = [f"{' '.join(r.choices(words, k=k))} {passage}" for k in (3, 50, 201)]
    owners, chunks, _ = text_chunks.chunks(pa.array(texts))
    each = [{c for o, c in zip(owners.tolist(), chunks.to_pylist(), strict=True) if o == i} for i in range(3)]
    assert len(set.intersection(*each)) > 30


@pytest.mark.parametrize("sieve_bits", [phrases.MAX_SIEVE_BITS, 64])
def test_frequent_phrases_equal_plain_counts(spark, rows, sieve_bits, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_SIEVE_BITS", sieve_bits)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = phrases.frequent_phrases(phrases.chunk_dictionary(docs).checkpoint(), min_count=5).collect()
    assert {(f.lang, f.phrase): f.times for f in found} == {p: n for p, n in counts_of(rows).items() if n >= 5}
    assert all(f.words == len(f.phrase.split(" ")) for f in found)


def test_result_equals_reference_sql(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    for query, sql in (
        (queries.common_phrases, reference_sql.COMMON_PHRASES),
        (queries.middles_to_fill, reference_sql.MIDDLES_TO_FILL),
    ):
        assert not diff(query(spark, folder).collect(), con.execute(sql).fetchall())


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string, chunk int, times int")
    assert phrases.collocations(docs).isEmpty()
