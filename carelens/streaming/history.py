"""Tables that streams feed batch by batch: duplicate-free histories and per-key state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def bucket_of(col: str, buckets: int) -> F.Column:
    """Stable hash bucket of a key (NULL keys get a bucket too)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system and path object of a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a stream writes; empty while nothing has been written."""
    fs, p = _folder(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


def append_new_rows(batch: DataFrame, path: str, part_col: str) -> list:
    """Append the batch's rows that the history does not hold yet.

    Rows are compared on all columns, NULLs equal, so redelivered copies and a
    replayed batch add nothing, however late they come.  Only the partitions
    that the batch touches are read.  Returns their values (bounded by the number
    of partitions, e.g. months).  Rows are grouped by partition before writing,
    and a large partition is split over several files.

    One aggregation finds copies within the batch and in the history, so the
    rows of both are shuffled once for it.
    """
    spark = batch.sparkSession
    values = [r[0] for r in batch.select(part_col).distinct().collect()]
    if not values:
        return []
    known = read_or_empty(spark, path, batch.schema).filter(_among(part_col, values))
    both = batch.withColumn("__known", F.lit(False)).unionByName(known.withColumn("__known", F.lit(True)))
    rows = both.groupBy(*batch.columns).agg(F.bool_or("__known").alias("__known")).filter("NOT __known").drop("__known")
    rows.hint("rebalance", part_col).write.mode("append").partitionBy(part_col).parquet(path)
    return values


def _among(col: str, values: list) -> F.Column:
    found = F.col(col).isin([v for v in values if v is not None])
    return found | F.col(col).isNull() if None in values else found


def replace_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Overwrite only the partitions present in ``df``, which must not be computed from them."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path)


class BucketedState:
    """A per-key table in hash buckets whose old content stays until the new is complete.

    Every bucket has two places.  A batch writes a bucket's new content to the
    place not in use and then, as one small table with the next number, which
    place holds each bucket.  The newest complete such table counts, so a batch
    that stops half-way changes nothing and can simply run again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        """``schema`` has the stored columns, without the bucket."""
        self.spark, self.path, self.columns = spark, path, schema.fieldNames()
        self.schema = StructType(
            [*schema.fields, StructField("place", IntegerType()), StructField("bucket", IntegerType())]
        )

    def _places(self) -> tuple[int, dict[int, int]]:
        """Number of the newest complete list of places, and the place of each bucket."""
        fs, p = _folder(self.spark, f"{self.path}/places")
        numbers = [int(s.getPath().getName()) for s in fs.listStatus(p)] if fs.exists(p) else []
        for number in sorted(numbers, reverse=True):
            fs, done = _folder(self.spark, f"{self.path}/places/{number}/_SUCCESS")
            if fs.exists(done):
                rows = self.spark.read.parquet(f"{self.path}/places/{number}").collect()
                return max(numbers), {r.bucket: r.place for r in rows}
        return max(numbers, default=0), {}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of those given, with their bucket."""
        places = {b: p for b, p in self._places()[1].items() if buckets is None or b in buckets}
        here = F.lit(False)
        for place in (0, 1):
            own = [b for b, p in places.items() if p == place]
            here = here | ((F.col("place") == place) & F.col("bucket").isin(own))
        return read_or_empty(self.spark, f"{self.path}/rows", self.schema).filter(here).drop("place")

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make ``rows`` (with their bucket) the whole content of the given buckets."""
        number, places = self._places()
        moved = {b: 1 - places.get(b, 1) for b in buckets}
        place = F.when(F.col("bucket").isin([b for b, p in moved.items() if p]), 1).otherwise(0)
        (
            rows.select(*self.columns, place.alias("place"), "bucket")
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("place", "bucket")
            .parquet(f"{self.path}/rows")
        )
        self._switch(number + 1, places | moved)

    def _switch(self, number: int, places: dict[int, int]) -> None:
        table = self.spark.createDataFrame(sorted(places.items()), "bucket int, place int")
        table.coalesce(1).write.parquet(f"{self.path}/places/{number}")
