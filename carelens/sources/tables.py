"""Resolve source table names to DataFrames.

A ``SourceTables`` hides where the extracts live: a folder of Parquet tables
(one ``<name>.parquet`` file or directory per table), catalog tables, or any
mapping of names to loader functions (for example JDBC readers).  Every table is
read with its declared schema, and a table that lacks a declared column fails
loudly instead of silently yielding NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas


class MissingColumnsError(ValueError):
    """A source table lacks declared columns."""


# Footer schemas already checked in this process, by (path, modification time).
_CHECKED: dict[tuple[str, int], tuple[str, ...]] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(p).getModificationTime())


def file_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names stored in a Parquet table (read from its footer once per
    version of the path)."""
    key = (path, _modified(spark, path))
    if key not in _CHECKED:
        _CHECKED[key] = tuple(spark.read.parquet(path).columns)
    return _CHECKED[key]


class SourceTables:
    """Name -> DataFrame resolver for the source extracts.

    ``kind`` is ``"parquet"`` (``root`` is a folder holding ``<name>.parquet``),
    ``"catalog"`` (``root`` is an optional database prefix) or ``"custom"``
    (``loaders`` maps names to zero-argument functions returning DataFrames).
    Loaded tables are remembered so that one plan reuses one scan node.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        kind: str = "parquet",
        loaders: Mapping[str, Callable[[], DataFrame]] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.kind = kind
        self.loaders = dict(loaders or {})
        self._cache: dict[str, DataFrame] = {}

    # -- locating -----------------------------------------------------------
    def path(self, name: str) -> str:
        if self.kind != "parquet":
            raise ValueError("only Parquet sources have paths")
        return f"{self.root}/{name}.parquet"

    def _raw(self, name: str) -> DataFrame:
        if name in self.loaders:
            return self.loaders[name]()
        if self.kind == "parquet":
            declared = schemas.SCHEMAS.get(name)
            path = self.path(name)
            if declared is None:
                return self.spark.read.parquet(path)
            missing = sorted(set(declared.fieldNames()) - set(file_columns(self.spark, path)))
            if missing:
                raise MissingColumnsError(f"table {name!r} lacks columns {missing}")
            # the declared schema spares a footer read per query
            return self.spark.read.schema(declared).parquet(path)
        if self.kind == "catalog":
            return self.spark.table(f"{self.root}.{name}" if self.root else name)
        raise KeyError(f"no loader for table {name!r}")

    # -- reading ------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The table with its declared columns, in declared order and types."""
        if name not in self._cache:
            raw = self._raw(name)
            declared = schemas.SCHEMAS.get(name)
            if declared is None:
                self._cache[name] = raw
            else:
                missing = sorted(set(declared.fieldNames()) - set(raw.columns))
                if missing:
                    raise MissingColumnsError(f"table {name!r} lacks columns {missing}")
                cols = []
                for f in declared.fields:
                    c = F.col(f.name)
                    if raw.schema[f.name].dataType != f.dataType:
                        c = c.cast(f.dataType)
                    cols.append(c.alias(f.name))
                self._cache[name] = raw.select(*cols)
        return self._cache[name]

    __getitem__ = table

    def register_views(self, names=None) -> list[str]:
        """Register temporary views named after the tables; returns the names."""
        names = list(names or schemas.TABLES)
        for n in names:
            self.table(n).createOrReplaceTempView(n)
        return names

    def codes(self, code_set: str) -> DataFrame:
        """One code list: objectId, description, categoryObjectId, one row per id.

        Rows equal in (codeSet, objectId) are copies, so keeping one of each is
        exact.
        """
        return (
            self.table("code_lists")
            .filter(F.col("codeSet") == code_set)
            .select("objectId", "description", "categoryObjectId")
            .dropDuplicates(["objectId"])
        )


def parquet_sources(spark: SparkSession, folder: str) -> SourceTables:
    """Sources read from a folder of ``<table>.parquet`` extracts."""
    return SourceTables(spark, folder, kind="parquet")
