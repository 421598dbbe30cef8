"""Admissions that no care agreement followed in time, from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from carelens import schemas
from carelens.operators.joins import with_tag
from carelens.settings import DEFAULT, Settings
from carelens.streaming.history import append_new_rows, read_or_empty

KEY = "clientObjectId"
MOMENTS = StructType(
    [StructField(KEY, LongType()), StructField("at", TimestampNTZType()), StructField("month", DateType())]
)


def unanswered(admissions: DataFrame, agreements: DataFrame, days: int, s: Settings = DEFAULT) -> DataFrame:
    """Admissions (clientObjectId, at) without an agreement (same columns) from then until ``days`` days later.

    Time is cut into blocks of ``days`` days, so the time allowed ends in the block
    after the admission's.  The last agreement of one block and the first of the
    next then decide, and a client with very many admissions is spread over its
    blocks.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    block = F.floor(F.unix_date(F.to_date("at")) / days)
    nothing = F.lit(None).cast("timestamp_ntz")
    here = F.struct(block.alias("block"), F.col("at").alias("last"), nothing.alias("first"))
    before = F.struct((block - 1).alias("block"), nothing.alias("last"), F.col("at").alias("first"))
    nearest = (
        agreements.select(KEY, F.inline(F.array(here, before)))
        .groupBy(KEY, "block")
        .agg(F.max("last").alias("last"), F.min("first").alias("first"))
    )
    due = F.col("at") + F.make_dt_interval(F.lit(days))
    answered = F.coalesce(F.col("last") >= F.col("at"), F.lit(False)) | F.coalesce(F.col("first") <= due, F.lit(False))
    return (
        admissions.filter(due < s.as_of_col().cast("timestamp_ntz"))
        .withColumn("block", block)
        .join(nearest, [KEY, "block"], "left")
        .filter(~answered)
        .select(KEY, F.col("at").alias("admittedAt"), due.alias("dueAt"))
    )


def maintain_unanswered_admissions(
    spark: SparkSession,
    notifications_dir: str,
    documents_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    s: Settings = DEFAULT,
    days: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Take in all new notifications and documents; return the admissions that are overdue.

    Each stream only adds the moments it brings, of admissions or of agreements, to
    a duplicate-free history by month.  The answer is worked out from both when
    it is read, so a late document or notification corrects it, and neither the
    order of arrival nor a replayed batch matters.
    """

    def gather(feed: str, table: str, moments) -> DataFrame:
        history = f"{work_dir}/{table}"

        def add(batch: DataFrame, batch_id: int) -> None:
            found = moments(batch).withColumn("month", F.trunc(F.to_date("at"), "month"))
            append_new_rows(found.select(*MOMENTS.fieldNames()), history, "month")

        (
            spark.readStream.schema(schemas.SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch or 1000)
            .parquet(feed)
            .writeStream.foreachBatch(add)
            .option("checkpointLocation", f"{checkpoint_dir}/{table}")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        return read_or_empty(spark, history, MOMENTS)

    admissions = gather(
        notifications_dir,
        "client_notifications",
        lambda rows: rows.filter(F.col("notificationTypeObjectId") == s.admission_type).select(KEY, F.col("createdAt").alias("at")),
    )
    agreements = gather(
        documents_dir,
        "client_files",
        lambda rows: with_tag(rows, "tagIds", s.agreement_tag).filter("updatedAt IS NOT NULL").select(KEY, F.col("updatedAt").alias("at")),
    )
    return unanswered(admissions, agreements, days, s)
