"""Client-keyed joins.

Client tables carry ``clientObjectId``; nothing guarantees it is present or
unique.  Joins here keep the left table's rows and column order, and never leak
helper key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLIENT_KEY = "clientObjectId"

# The six identity and contact attributes of a client, as (source column of
# the clients table, output column), in output order.
CLIENT_INFO: tuple[tuple[str, str], ...] = (
    ("identificationNo", "identificationNo"),
    ("bsn", "clientBsn"),
    ("name", "clientName"),
    ("gender", "clientGender"),
    ("emailAddress", "clientEmail"),
    ("mobilePhone", "clientMobile"),
)


def _suffixed(left_cols: Sequence[str], right_cols: Sequence[str], key: str, suffixes=("_x", "_y")):
    clash = (set(left_cols) - {key}) & (set(right_cols) - {key})
    lnames = [c + suffixes[0] if c in clash else c for c in left_cols]
    rnames = [c + suffixes[1] if c in clash else c for c in right_cols if c != key]
    return lnames, rnames


def add_client_columns(
    df: DataFrame,
    clients: DataFrame,
    columns: Sequence[tuple[str | Column, str]],
    key: str = CLIENT_KEY,
) -> DataFrame:
    """Left-join columns or expressions of the clients table onto a client-keyed table.

    ``columns`` are (expression over the clients table, output name); text is SQL.  Every
    input row appears exactly once (the clients table is keyed by objectId);
    a NULL client id never matches.  Names clashing with the input get
    ``_x`` (input) and ``_y`` (clients) suffixes.
    """
    out_names = [name for _, name in columns]
    lnames, rnames = _suffixed(df.columns, out_names, key)
    right = clients.select(
        F.col("objectId").alias("__client_key"),
        *[(F.expr(src) if isinstance(src, str) else src).alias(r) for (src, _), r in zip(columns, rnames)],
    )
    left = df.toDF(*lnames)
    lkey = lnames[df.columns.index(key)]
    return left.join(right, F.col(lkey) == F.col("__client_key"), "left").select(*lnames, *rnames)


def add_all_client_info(df: DataFrame, clients: DataFrame, key: str = CLIENT_KEY) -> DataFrame:
    """Append identificationNo, clientBsn, clientName, clientGender, clientEmail and
    clientMobile in one join (one scan of the clients table)."""
    return add_client_columns(df, clients, CLIENT_INFO, key)


def merge_on_client(left: DataFrame, right: DataFrame, key: str = CLIENT_KEY, suffixes=("_x", "_y")) -> DataFrame:
    """Left-merge two client tables on the client id, NULL matching NULL.

    Each left row pairs with every right row of the same id; unmatched left rows
    appear once with NULL right columns.  Output: left columns, then the right
    non-key columns; clashing names get ``suffixes``.
    """
    lnames, rnames = _suffixed(left.columns, right.columns, key, suffixes)
    l = left.toDF(*lnames)
    rsrc = [c for c in right.columns if c != key]
    r = right.select(F.col(key).alias("__merge_key"), *[F.col(c).alias(n) for c, n in zip(rsrc, rnames)])
    lkey = lnames[left.columns.index(key)]
    return l.join(r, F.col(lkey).eqNullSafe(F.col("__merge_key")), "left").select(*lnames, *rnames)


def exclude_members(df: DataFrame, column: str, members: DataFrame, member_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``members[member_column]``.

    A NULL value is never a member, so it is kept.
    """
    m = members.select(F.col(member_column).alias("__member")).distinct()
    return df.join(m, F.col(column) == F.col("__member"), "left_anti")


def inner_join_on(left: DataFrame, right: DataFrame, left_on: str, right_on: str, null_safe: bool = False) -> DataFrame:
    """Inner join on differently named keys, keeping both key columns.

    Other columns of the same name get the suffixes ``_x`` (left) and ``_y``
    (right).  Keys of the same name appear once.
    """
    shared = left_on if left_on == right_on else ""
    lnames, rnames = _suffixed(left.columns, right.columns, shared)
    l = left.toDF(*lnames)
    r = right.select(
        F.col(right_on).alias("__right_key"), *[F.col(c).alias(n) for c, n in zip([c for c in right.columns if c != shared], rnames)]
    )
    key = F.col(lnames[left.columns.index(left_on)])
    cond = key.eqNullSafe(F.col("__right_key")) if null_safe else key == F.col("__right_key")
    return l.join(r, cond, "inner").select(*lnames, *rnames)


def with_tag(df: DataFrame, tag_column: str, tag: int) -> DataFrame:
    """Rows whose tag list contains ``tag``; repeated tags do not repeat rows."""
    return df.filter(F.coalesce(F.array_contains(F.col(tag_column), F.lit(tag)), F.lit(False)))


def add_identification_number(df: DataFrame, clients: DataFrame) -> DataFrame:
    return add_client_columns(df, clients, [("identificationNo", "identificationNo")])


def add_client_bsn(df: DataFrame, clients: DataFrame) -> DataFrame:
    return add_client_columns(df, clients, [("bsn", "clientBsn")])


def add_client_name(df: DataFrame, clients: DataFrame) -> DataFrame:
    return add_client_columns(df, clients, [("name", "clientName")])


def add_client_gender(df: DataFrame, clients: DataFrame) -> DataFrame:
    return add_client_columns(df, clients, [("gender", "clientGender")])


def add_client_email(df: DataFrame, clients: DataFrame) -> DataFrame:
    return add_client_columns(df, clients, [("emailAddress", "clientEmail")])


def add_client_mobile(df: DataFrame, clients: DataFrame) -> DataFrame:
    return add_client_columns(df, clients, [("mobilePhone", "clientMobile")])


def lookup_chain(df: DataFrame, steps: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Successive left joins through lookup tables.

    Each step is (lookup table, column of the running result, key column of
    the lookup); the lookup's key column is dropped after the join, its other
    columns are appended.
    """
    out = df
    for i, (lookup, left_col, key_col) in enumerate(steps):
        k = f"__lookup_key_{i}"
        right = lookup.withColumnRenamed(key_col, k)
        out = out.join(right, F.col(left_col) == F.col(k), "left").drop(k)
    return out
