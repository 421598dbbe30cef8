"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, source_dir), works on everything the stage before
it kept, and returns a DataFrame that is written as Parquet and read again for
the next one.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.decontaminate import drop_contaminated
from carelens.llm.mixing import training_sequence
from carelens.llm.quality import fit_quality, with_quality
from carelens.llm.queries import CURRICULUM, QUALITY_THRESHOLD
from carelens.llm.sharding import in_written_order, shard_documents
from carelens.llm.simhash import drop_near_duplicates
from carelens.session import run_folder

SHARDS = 8
#: Where a row of the table before stands.
PLACE = ("__file", "__row")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = with_quality(docs, model, "__quality")
    return scored.filter(F.col("__quality") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def keep_unseen(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return training_sequence(docs, CURRICULUM, total_share=1.5, max_repeats=2)


def deal_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add each document's shard, of near-equal bytes, so that shards follow the training order of the mix.

    That order is the one in which the stage before wrote its rows.  Documents
    that come from no files are dealt in order of their ids.
    """
    if not docs.inputFiles():
        return shard_documents(docs, SHARDS)
    return shard_documents(in_written_order(docs), SHARDS, order=PLACE).drop(*PLACE)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
