"""The corpus pipeline on the smallest extract."""

import os

import pytest

import corpus_pipeline
from carelens.llm import mixing


def test_pipeline_keeps_columns_and_balances_shards(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*docs.columns, "shard"]
    assert {r.shard for r in got.select("shard").distinct().collect()} == set(range(8))


def test_shards_follow_the_training_order(spark, tmp_path):
    """A source that fades out fills the first shards, one that comes up the last."""
    rows = [(i, "some words to read " * 5, "ab"[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    schedules = {"a": ((0.0, 1.0), (1.0, 0.0)), "b": ((0.0, 0.0), (1.0, 1.0))}
    mixing.training_sequence(docs, schedules, total_share=1.0, max_repeats=2).write.parquet(f"{tmp_path}/mix")
    sharded = corpus_pipeline.deal_into_shards(spark, spark.read.parquet(f"{tmp_path}/mix"), "").collect()
    assert len(sharded) == pytest.approx(2000, rel=0.02)
    rising = []
    for shard in range(8):
        sources = [r.source for r in sharded if r.shard == shard]
        assert len(sources) == pytest.approx(250, rel=0.03)
        rising.append(sources.count("b") / len(sources))
    assert rising == sorted(rising)
    assert rising[0] < 0.1 < 0.9 < rising[-1]


def test_stages_take_odd_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int, shard int, positions int, __quality int"
    rows = [(1, None, None, None, None, 1, 1, 1, 1), (2, "", "en", "a", 0, 1, 1, 1, 1), (2, "", "en", "a", 0, 1, 1, 1, 1), (None, "plain words here", *[None] * 7)]
    for table in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, folder)
            assert set(out.columns) == set(table.columns)
            out.collect()
