"""Data-quality profiles of the source extracts.

Each report is one aggregation pass per table (or per reference), unioned into
one small result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from carelens import schemas
from carelens.functions import usable_text
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _q(name: str) -> str:
    """A column name quoted as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _distinct_key_sql(name: str, dtype) -> str:
    """SQL for a text key equal for two values exactly when the values are equal."""
    if isinstance(dtype, StringType):
        return _q(name)
    if isinstance(dtype, ArrayType | StructType | MapType):
        return f"to_json({_q(name)})"
    return f"CAST({_q(name)} AS STRING)"


def column_profile(src: SourceTables, s: Settings = DEFAULT, tables=schemas.TABLES) -> DataFrame:
    """Per (table, column): rows, NULLs, distinct non-NULL values, and the
    smallest and largest value as text (numbers, dates, timestamps, strings).

    Per table, counts and ranges come from one global aggregation (no
    shuffle), and distinct counts from one unpivot of (column, value key)
    de-duplicated in a single shuffle, so the work is linear in the cells
    however many columns a table has.  Lists and structs are compared as
    whole values.  The per-column expressions are written as SQL text, which
    keeps plan building to a few calls per table even for wide tables.
    """
    parts = []
    for t in tables:
        df = src.table(t)
        fields = df.schema.fields
        aggs = ["count(1) AS __rows"]
        rows = []
        cells = []
        for i, f in enumerate(fields):
            aggs.append(f"count({_q(f.name)}) AS __nn{i}")
            if _ranged(f.dataType):
                aggs += [f"min({_q(f.name)}) AS __min{i}", f"max({_q(f.name)}) AS __max{i}"]
                lo, hi = f"CAST(__min{i} AS STRING)", f"CAST(__max{i} AS STRING)"
            else:
                lo = hi = "CAST(NULL AS STRING)"
            rows.append(
                f"named_struct('columnName', {_lit(f.name)}, 'nullCount', __rows - __nn{i}, "
                f"'minValue', {lo}, 'maxValue', {hi})"
            )
            cells.append(f"named_struct('c', {_lit(f.name)}, 'v', {_distinct_key_sql(f.name, f.dataType)})")
        counts = df.agg(*[F.expr(a) for a in aggs]).selectExpr(
            "__rows AS rowCount", f"inline(array({', '.join(rows)}))"
        )
        distinct = (
            df.selectExpr(f"inline(array({', '.join(cells)}))")
            .filter("v IS NOT NULL")
            .distinct()
            .groupBy("c")
            .agg(F.expr("count(1) AS distinctCount"))
        )
        parts.append(
            counts.join(distinct, F.col("columnName") == F.col("c"), "left").selectExpr(
                f"{_lit(t)} AS tableName",
                "columnName",
                "rowCount",
                "CAST(nullCount AS BIGINT) AS nullCount",
                "CAST(coalesce(distinctCount, 0) AS BIGINT) AS distinctCount",
                "minValue",
                "maxValue",
            )
        )
    return _union(parts)


def _ranged(dtype) -> bool:
    return isinstance(dtype, NumericType | DateType | TimestampType | TimestampNTZType | StringType)


# Referencing column -> (target table, target code set or None).
REFERENCES: tuple[tuple[str, str, str, str | None], ...] = (
    ("care_allocations", "clientObjectId", "care_recipients", None),
    ("location_assignments", "clientObjectId", "care_recipients", None),
    ("care_orders", "clientObjectId", "care_recipients", None),
    ("employee_relations", "clientObjectId", "care_recipients", None),
    ("contact_persons", "clientObjectId", "care_recipients", None),
    ("client_files", "clientObjectId", "care_recipients", None),
    ("client_notifications", "clientObjectId", "care_recipients", None),
    ("careplans", "clientObjectId", "care_recipients", None),
    ("employee_relations", "employeeObjectId", "staff_members", None),
    ("client_files", "employeeObjectId", "staff_members", None),
    ("careplans", "employeeObjectId", "staff_members", None),
    ("location_assignments", "locationObjectId", "care_locations", None),
    ("care_locations", "parentObjectId", "care_locations", None),
    ("care_orders", "financeTypeObjectId", "code_lists", "finance_type"),
    ("contact_persons", "clientContactRelationTypeId", "code_lists", "relation_type"),
    ("care_locations", "roomTypeObjectId", "code_lists", "room_type"),
)


def dangling_references(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per referencing column: non-NULL references, those pointing at no row,
    and distinct dangling values.

    The referencing columns that point at the same target are stacked into
    one (reference, value) table and counted per value, so a value that a large
    share of all rows refer to is one row from then on.  These counts are matched
    against the target's distinct keys in a single join, so each target is
    shuffled (or broadcast) once however many columns refer to it.  A column
    without any non-NULL value still gets its row of zeros.
    """
    by_target: dict[tuple[str, str | None], list[tuple[str, str]]] = {}
    for table, col, target, code_set in REFERENCES:
        by_target.setdefault((target, code_set), []).append((table, col))
    parts = []
    for (target, code_set), refs in by_target.items():
        keys = src.table(target) if code_set is None else src.codes(code_set)
        keys = keys.select(F.col("objectId").alias("__target")).distinct().withColumn("__hit", F.lit(True))
        stacked = None
        for table, col in refs:
            one = src.table(table).select(F.lit(f"{table}.{col}").alias("reference"), F.col(col).alias("__ref"))
            stacked = one if stacked is None else stacked.unionByName(one)
        values = stacked.filter(F.col("__ref").isNotNull()).groupBy("reference", "__ref").agg(
            F.count(F.lit(1)).alias("__rows")
        )
        j = values.join(keys, F.col("__ref") == F.col("__target"), "left")
        dangling = F.col("__hit").isNull()
        parts.append(
            j.groupBy("reference").agg(
                F.sum("__rows").alias("nonNullRefs"),
                F.sum(F.when(dangling, F.col("__rows"))).alias("dangling"),
                F.count(F.when(dangling, 1)).alias("distinctDangling"),
            )
        )
    names = src.spark.createDataFrame([(f"{t}.{c}",) for t, c, _, _ in REFERENCES], "reference string")
    counts = _union(parts)
    return names.join(counts, "reference", "left").select(
        "reference",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("nonNullRefs", "dangling", "distinctDangling")],
    )


DUPLICATE_TABLES = ("care_allocations", "location_assignments", "care_orders", "employee_relations", "client_notifications")


def duplicate_rows_report(src: SourceTables, s: Settings = DEFAULT, tables=DUPLICATE_TABLES) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal), surplus copies, and the
    number of distinct rows occurring more than once."""
    parts = []
    for t in tables:
        df = src.table(t)
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            g.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinctRows"),
                F.count(F.when(F.col("__n") > 1, 1)).alias("groups"),
            ).select(
                F.lit(t).alias("tableName"),
                "rows",
                "distinctRows",
                (F.col("rows") - F.col("distinctRows")).alias("surplus"),
                "groups",
            )
        )
    return _union(parts)


def normalised_bsn(col: str = "bsn") -> F.Column:
    """Citizen number without blanks, left-padded with zeros to 9 characters
    when it is all digits and shorter; '' becomes NULL."""
    c = F.regexp_replace(F.col(col), " ", "")
    padded = F.when(c.rlike("^[0-9]+$") & (F.length(c) < 9), F.lpad(c, 9, "0")).otherwise(c)
    return F.when(c != "", padded)


def duplicate_client_identities(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Citizen numbers and identification numbers shared by two or more clients.

    The client list of a shared value is part of the output; it is built with
    a set aggregation merged map-side.
    """
    c = src.table("care_recipients")
    ident = F.trim(F.col("identificationNo"))
    values = c.select(
        "objectId",
        F.explode(
            F.array(
                F.struct(F.lit("bsn").alias("kind"), normalised_bsn().alias("value")),
                F.struct(F.lit("identificationNo").alias("kind"), F.when(ident != "", ident).alias("value")),
            )
        ).alias("__v"),
    ).select("objectId", "__v.kind", "__v.value")
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.array_sort(F.collect_set("objectId")).alias("clientObjectIds"))
        .withColumn("clients", F.size("clientObjectIds").cast("bigint"))
        .filter(F.col("clients") >= 2)
    )


def contact_detail_completeness(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per stored gender code: clients, and how many lack a usable email,
    a usable mobile number, or both."""
    c = src.table("care_recipients")
    no_email = ~usable_text("emailAddress")
    no_mobile = ~usable_text("mobilePhone")
    return c.groupBy("gender").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(no_email, 1)).alias("noEmail"),
        F.count(F.when(no_mobile, 1)).alias("noMobile"),
        F.count(F.when(no_email & no_mobile, 1)).alias("neither"),
    )


PERIOD_COLUMNS = (
    ("care_allocations", "dateBegin", "dateEnd"),
    ("location_assignments", "beginDate", "endDate"),
    ("care_orders", "beginDate", "endDate"),
    ("employee_relations", "validFrom", "validTo"),
    ("careplans", "beginDate", "endDate"),
)


def period_anomalies(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Per table: rows, reversed periods, periods without begin, open periods."""
    parts = []
    for t, b, e in PERIOD_COLUMNS:
        df = src.table(t)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col(e).isNotNull() & (F.col(e) < F.col(b)), 1)).alias("reversed"),
                F.count(F.when(F.col(b).isNull(), 1)).alias("noBegin"),
                F.count(F.when(F.col(e).isNull(), 1)).alias("openEnded"),
            ).select(F.lit(t).alias("tableName"), "rows", "reversed", "noBegin", "openEnded")
        )
    return _union(parts)
