"""Streaming jobs over the client notification feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from carelens import schemas
from carelens.settings import DEFAULT, Settings
from carelens.streaming.history import (
    BucketedState,
    append_new_rows,
    bucket_of,
    read_or_empty,
    replace_partitions,
)

SCHEMA = schemas.SCHEMAS["client_notifications"]
COLUMNS = SCHEMA.fieldNames()
BY_MONTH = StructType([*SCHEMA.fields, StructField("month", DateType())])
COUNTS = StructType(
    [
        StructField("day", DateType()),
        SCHEMA["notificationTypeObjectId"],
        StructField("notifications", LongType()),
        StructField("clients", LongType()),
    ]
)


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The notification files arriving in ``landing_dir`` as a stream."""
    r = spark.readStream.schema(SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing_dir)


def _run(feed: DataFrame, handle, checkpoint_dir: str, distinct: bool = False) -> None:
    """Give each available batch, or its distinct rows, to ``handle``, kept at hand while it is worked on."""

    def kept(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*COLUMNS)
        batch = (batch.distinct() if distinct else batch).persist()
        try:
            handle(batch)
        finally:
            batch.unpersist()

    q = (
        feed.writeStream.foreachBatch(kept)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def ingest_notifications(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append arriving notifications to ``target_dir``, dropping redelivered copies.

    A redelivered copy is an exact repeat, receivedAt included, so it belongs to
    the same month of the target, which is partitioned by month of receivedAt.  A
    batch is compared with the months it touches only.  There is no limit on
    lateness: a file from any month adds the rows that are missing, and a batch
    that is run again adds none.  Runs until the available files are processed;
    returns the target table.
    """
    _run(
        read_feed(spark, landing_dir, files_per_batch),
        lambda batch: append_new_rows(batch.withColumn("month", _month("receivedAt")), target_dir, "month"),
        checkpoint_dir,
    )
    return read_or_empty(spark, target_dir, BY_MONTH).select(*COLUMNS)


def maintain_admission_notifications(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    s: Settings = DEFAULT,
    buckets: int = 64,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each client's latest-admission notifications current as rows arrive.

    The wanted rows of a client are all its distinct notifications at the time
    of its newest admission notification.  Two tables hold the state: the
    history of distinct rows, partitioned by month of createdAt, and the target
    (the current rows, whole, partitioned by a client bucket).  Per batch:

    * new distinct rows are appended to the history; only the months the batch
      touches are read to recognise redelivered copies;
    * the newest admission time of each client in the touched buckets is that of
      its stored rows or of an admission in the batch;
    * the rows at that time are stored ones or lie in the history's months that
      the batch touches, so only these are read;
    * the touched client buckets of the target are rewritten.

    Late rows count whenever they arrive, and a batch costs the touched buckets
    of the target plus the touched months of the history, not the whole feed.
    A batch that is run again (after a failure, or replayed) changes nothing.
    """
    history = f"{work_dir}/history"
    target = BucketedState(spark, f"{work_dir}/target", SCHEMA)
    key = "clientObjectId"

    def upsert(batch: DataFrame) -> None:
        rows = batch.filter(F.col(key).isNotNull())
        months = append_new_rows(rows.withColumn("month", _month("createdAt")), history, "month")
        if not months:
            return
        touched = [r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()]
        stored = target.read(touched).select(*COLUMNS)
        arrived = rows.filter(F.col("notificationTypeObjectId") == s.admission_type)
        newest = (
            stored.select(key, "createdAt")
            .unionByName(arrived.select(key, "createdAt"))
            .groupBy(key)
            .agg(F.max("createdAt").alias("createdAt"))
        )
        # the history holds this batch by now, and with it every row at a time that has just become the newest
        known = read_or_empty(spark, history, BY_MONTH).filter(F.col("month").isin(months)).select(*COLUMNS)
        current = stored.unionByName(known).join(newest, [key, "createdAt"], "left_semi").distinct()
        target.replace(current.withColumn("bucket", bucket_of(key, buckets)), touched)

    _run(read_feed(spark, landing_dir, files_per_batch), upsert, checkpoint_dir, distinct=True)
    return target.read().select("clientObjectId", "createdAt", "title", "subtitle")


def _month(col: str) -> F.Column:
    """First day of the month of a timestamp column."""
    return F.trunc(F.to_date(col), "month")


def maintain_daily_counts(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily notification counts per type, revised in place by late rows.

    The history and the count table are partitioned by month of createdAt
    (few, large partitions rather than one tiny one per day).  Each batch
    appends its new distinct rows and recounts only the months it touched,
    replacing those months of the count table.  No lateness bound applies: a
    row for any past day updates it.
    """
    history = f"{work_dir}/history"
    target = f"{work_dir}/counts"

    def recount(batch: DataFrame) -> None:
        touched = append_new_rows(batch.withColumn("month", _month("createdAt")), history, "month")
        if not touched:
            return
        known = read_or_empty(spark, history, BY_MONTH).filter(F.col("month").isin(touched))
        counts = known.groupBy("month", F.to_date("createdAt").alias("day"), "notificationTypeObjectId").agg(
            F.count(F.lit(1)).alias("notifications"), F.count_distinct("clientObjectId").alias("clients")
        )
        # a month of counts is days x types rows: one task and one file per month
        replace_partitions(counts.repartition("month"), target, "month")

    _run(read_feed(spark, landing_dir, files_per_batch), recount, checkpoint_dir)
    return read_or_empty(spark, target, COUNTS).select(*COUNTS.fieldNames())
