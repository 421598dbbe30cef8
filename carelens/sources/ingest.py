"""Ingest raw extracts: validate, quarantine bad rows, write clean tables.

A row is bad when its key column is NULL (``objectId``, or ``clientObjectId``
for tables without an own key), or when a table with a declared unique
``objectId`` holds that id more than once (then every row with the id is bad,
since none can be trusted over the others).  Exact repeated rows of tables
without an own key are not bad.

Clean rows are written unchanged to ``<out>/clean/<table>`` and bad rows, with
a ``quarantineReason``, to ``<out>/quarantine/<table>``.  Writes overwrite, so a
rerun replaces the earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.sources.tables import SourceTables

COUNTS_COLUMNS = ("tableName", "rowsRead", "rowsWritten", "rowsQuarantined")


def flag_bad_rows(df: DataFrame, key: str, unique: bool) -> DataFrame:
    """The table with a ``quarantineReason`` column (NULL for good rows)."""
    if unique:
        dup = (
            df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("__dup_key"))
            .agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1)
            .select("__dup_key")
        )
        df = df.join(dup, F.col(key) == F.col("__dup_key"), "left")
        dup_flag = F.col("__dup_key").isNotNull()
    else:
        dup_flag = F.lit(False)
    reason = F.when(F.col(key).isNull(), F.lit(f"null {key}")).when(dup_flag, F.lit(f"repeated {key}"))
    cols = [c for c in df.columns if c != "__dup_key"]
    return df.select(*cols, reason.alias("quarantineReason"))


def ingest_table(src: SourceTables, name: str, out_dir: str) -> None:
    """Validate one table and write its clean and quarantined rows."""
    df = src.table(name)  # fails when a declared column is missing
    flagged = flag_bad_rows(df, schemas.KEYS[name], name in schemas.UNIQUE)
    clean = flagged.filter(F.col("quarantineReason").isNull()).drop("quarantineReason")
    bad = flagged.filter(F.col("quarantineReason").isNotNull())
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")


def ingest_counts(src: SourceTables, out_dir: str, tables=schemas.TABLES) -> DataFrame:
    """Per table, rows of the source, and rows written and quarantined as read
    back from the output: a row lost on the way shows as a difference."""
    spark = src.spark
    parts = []
    for t in tables:
        w = spark.read.parquet(f"{out_dir}/clean/{t}").select(F.lit(1).alias("__w"), F.lit(0).alias("__q"))
        q = spark.read.parquet(f"{out_dir}/quarantine/{t}").select(F.lit(0).alias("__w"), F.lit(1).alias("__q"))
        read = src.table(t).agg(F.count(F.lit(1))).scalar()
        counted = w.unionByName(q).agg(
            F.coalesce(F.sum("__w"), F.lit(0)).cast("bigint").alias("rowsWritten"),
            F.coalesce(F.sum("__q"), F.lit(0)).cast("bigint").alias("rowsQuarantined"),
        )
        parts.append(
            counted.select(
                F.lit(t).alias("tableName"),
                read.alias("rowsRead"),
                "rowsWritten",
                "rowsQuarantined",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_source_tables(src: SourceTables, out_dir: str, tables=schemas.TABLES) -> DataFrame:
    """Ingest every table, then report rows read, written and quarantined."""
    for t in tables:
        ingest_table(src, t, out_dir)
    return ingest_counts(src, out_dir, tables)
