"""Funding entitlements (care orders) with short funding labels.

The finance code list is small and fixed, so exclusions and relabelling run on
it before the join; the large order table is only filtered and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import not_ended, relabel_containing
from carelens.operators.aggregates import sorted_list_agg
from carelens.operators.filters import exclude_values
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

KEY = "clientObjectId"


def finance_labels(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Billable finance types with their short label: __finance_type, indication.

    Descriptions equal (exactly) to an excluded kind are dropped; NULL stays.
    Then the relabelling rules run in order on the remaining descriptions.
    """
    ft = exclude_values(src.codes("finance_type"), "description", s.excluded_funding)
    return ft.select(
        F.col("objectId").alias("__finance_type"),
        relabel_containing("description", s.funding_labels).alias("indication"),
    )


def _labelled_orders(src: SourceTables, s: Settings) -> DataFrame:
    orders = src.table("care_orders")
    return orders.join(finance_labels(src, s), F.col("financeTypeObjectId") == F.col("__finance_type"), "inner")


def indications(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """Running care orders with their funding label, one row per order."""
    o = _labelled_orders(src, s).filter(not_ended("endDate", s.as_of_col()))
    return o.select(
        KEY, "indication",
        F.col("beginDate").alias("startIndicationDate"),
        F.col("endDate").alias("endIndicationDate"),
    )


def indication_history(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """All labelled care orders, ended or not, with an isCurrent flag."""
    o = _labelled_orders(src, s)
    return o.select(
        KEY, "indication",
        F.col("beginDate").alias("startIndicationDate"),
        F.col("endDate").alias("endIndicationDate"),
        not_ended("endDate", s.as_of_col()).alias("isCurrent"),
    )


def indications_per_client(src: SourceTables, s: Settings = DEFAULT) -> DataFrame:
    """One line per client with its distinct current funding labels."""
    return sorted_list_agg(indications(src, s), KEY, "indication")
