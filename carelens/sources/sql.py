"""Ad hoc SQL over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens import schemas
from carelens.sources.tables import SourceTables


def sql_over_sources(src: SourceTables, query: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL with every source table available under its own name.

    The tables are registered as temporary views of this session; ``args``
    binds named parameters (``:name``) safely instead of formatting them into
    the text.  The result is a lazy DataFrame, to which client operators can be
    attached with ``DataFrame.transform``.
    """
    src.register_views(schemas.TABLES)
    return src.spark.sql(query, args=args or None)
