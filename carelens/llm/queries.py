"""The text operators applied to the tables of one folder.

Each function takes (spark, source_dir), where ``source_dir`` holds one
``<table>.parquet`` per table, and returns the operator's result over the whole
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (
    decontaminate,
    fill_in_middle,
    labelled_pages,
    licences,
    line_dedup,
    main_text,
    mixing,
    nearest,
    phrases,
    quality,
    secret_examples,
    secret_scan,
    sharding,
    simhash,
    warc,
)
from carelens.llm.licence_texts import LICENCE_TEXTS
from carelens.session import run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


#: Documents scored lower are predicted to be bad.
QUALITY_THRESHOLD = 0.3

#: Sources are weighted 5, 2 and 1 in turn: the first fade over the run, the last come up.
CURRICULUM = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))


def training_mix(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus, and when it is used.

    The mix itself, one row per use in training order, is saved to ``target`` or
    a new folder; words and positions are those of the uses found there.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source", F.xxhash64("text").alias("text_hash"))
    mixed = mixing.mix(docs, CURRICULUM, total_share=1.5, max_repeats=2)
    sequence = mixing.in_training_order(mixed.select(*docs.columns, "positions"))
    folder = target or run_folder(spark, "mix")
    sequence.write.parquet(folder, compression="zstd")

    # rows that are repeated in the table share their positions, so each has every use once
    found = (
        spark.read.schema(sequence.schema)
        .parquet(folder)
        .groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col("text_hash").alias("hash"))
        .agg(F.array_sort(F.collect_set(F.struct("use", "position"))).alias("uses"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
    positions = F.coalesce("uses.position", F.array().cast("array<double>"))
    return (
        mixed.drop("positions")
        .join(found, same & (F.col("text_hash") == F.col("hash")), "left")
        .withColumn("positions", positions)
        .withColumn("taken", F.size("positions") * F.col("size"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
    )


def byte_balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight contiguous shards of near-equal bytes."""
    return sharding.shard_layout(_table(spark, source_dir, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def repeated_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document once lines of earlier documents are gone."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good, learnt from the labels that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, source_dir, "labels"))
    return quality.with_quality(docs, model).select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_items_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and where."""
    return decontaminate.find_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    folder = run_folder(spark, "archive")
    warc.write_archive(_table(spark, source_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def licence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents state."""
    return licences.find_licences(_table(spark, source_dir, "documents"), LICENCE_TEXTS)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest.nearest_by_inner_product(vectors, vectors.filter("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def middles_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents rearranged to train filling in, and proof that each can be restored."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    original = fill_in_middle.restored(F.col("text"), F.col("form"))
    return fill_in_middle.fill_in_middle(docs, seed=42).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original.cast("binary"), 256).alias("restored_sha256"),
    )


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return phrases.collocations(_table(spark, source_dir, "documents"), min_count=30, top=2000)


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    model = secret_scan.fit_secrets(secret_examples.labelled_findings())
    found = secret_scan.find_secrets(_table(spark, source_dir, "documents"), model)

    def of_kinds(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f.kind.isin(*kinds))

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(places(of_kinds(*secret_scan.PATTERNS)).cast("binary"), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    found = main_text.with_main_text(pages, main_text.fit_main_text(labelled_pages.labelled_pages(spark)))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
