"""Keep the newest care agreement per client current as documents change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from carelens import schemas
from carelens.functions import contains_flag
from carelens.operators.history import pick_one_per_key
from carelens.operators.joins import with_tag
from carelens.settings import DEFAULT, Settings
from carelens.streaming.history import BucketedState, bucket_of

SCHEMA = schemas.SCHEMAS["client_files"]
CANDIDATE = ["clientObjectId", "employeeObjectId", "filename", "status", "updatedAt", "objectId"]


def maintain_care_agreements(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    s: Settings = DEFAULT,
    buckets: int = 64,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge batches of changed documents into the newest-agreement table.

    The newest agreement of a client is the largest of its candidates (tagged,
    with updatedAt) by (updatedAt, objectId), and taking the largest is
    associative and idempotent.  So the target table itself is the whole
    state: each batch picks its best candidate per client, and the touched
    client buckets of the target are rewritten with, per client, the larger of
    the stored row and the batch's candidate.  A batch costs the size of the
    touched buckets of the target (one row per client), not of the document
    history; the result does not depend on batch boundaries, and a replayed
    batch changes nothing.
    """
    stored = StructType([*[SCHEMA[c] for c in CANDIDATE], StructField("Getekend", BooleanType())])
    target = BucketedState(spark, f"{work_dir}/target", stored)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cand = with_tag(batch, "tagIds", s.agreement_tag).filter(F.col("updatedAt").isNotNull()).select(*CANDIDATE)
        best = pick_one_per_key(cand, "clientObjectId", ["updatedAt", "objectId"])
        rows = best.select(
            *CANDIDATE,
            contains_flag("filename", s.signed_marker).alias("Getekend"),
            bucket_of("clientObjectId", buckets).alias("bucket"),
        )
        rows = rows.persist()  # one row per client of the batch
        touched = [r[0] for r in rows.select("bucket").distinct().collect()]
        if touched:
            merged = rows.unionByName(target.read(touched))
            target.replace(pick_one_per_key(merged, "clientObjectId", ["updatedAt", "objectId"]), touched)
        rows.unpersist()

    q = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch or 1000)
        .parquet(landing_dir)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return target.read().select(
        "clientObjectId", "employeeObjectId", "filename", "status", "updatedAt", "Getekend"
    )
