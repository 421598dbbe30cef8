"""Which source tables exist, and which declared columns they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from carelens import schemas
from carelens.sources.tables import SourceTables, file_columns

CHECK_SCHEMA = StructType(
    [
        StructField("tableName", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("missingColumns", ArrayType(StringType()), True),
    ]
)


def stored_columns(src: SourceTables, name: str) -> tuple[str, ...] | None:
    """Columns stored in a source table, or None when it cannot be read."""
    try:
        if src.kind == "parquet" and name not in src.loaders:
            return file_columns(src.spark, src.path(name))
        return tuple(src._raw(name).columns)
    except Exception:
        return None


def table_exists(src: SourceTables, name: str) -> bool:
    """Whether a source table can be read."""
    if src.kind == "catalog" and name not in src.loaders:
        return src.spark.catalog.tableExists(f"{src.root}.{name}" if src.root else name)
    return stored_columns(src, name) is not None


def source_table_check(src: SourceTables, tables=schemas.TABLES) -> DataFrame:
    """One row per expected table: whether it is present and its missing
    declared columns (sorted; NULL when absent).  Only table metadata is read."""
    rows = []
    for t in tables:
        cols = stored_columns(src, t)
        if cols is None:
            rows.append((t, False, None))
        else:
            rows.append((t, True, sorted(set(schemas.SCHEMAS[t].fieldNames()) - set(cols))))
    return src.spark.createDataFrame(rows, CHECK_SCHEMA)
