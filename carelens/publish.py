"""Save datasets as tables, one version per reference date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.plans import careplans, cohorts, contacts, documents, funding, locations
from carelens.settings import DEFAULT, Settings
from carelens.sources.tables import SourceTables

Dataset = Callable[[SourceTables, Settings], DataFrame]

#: The datasets of the nightly run, by name.
DATASETS: tuple[Dataset, ...] = (
    locations.residential_rooms,
    locations.residential_wards,
    locations.residential_sites,
    locations.home_care_locations,
    locations.rental_locations,
    locations.psychogeriatric_wards,
    locations.employees,
    cohorts.all_clients,
    cohorts.clients_in_care,
    cohorts.main_assignments,
    cohorts.clients_at_locations,
    cohorts.residential_clients,
    cohorts.home_care_clients,
    cohorts.psychogeriatric_clients,
    funding.indications,
    funding.indications_per_client,
    contacts.responsible_employees,
    contacts.legal_representatives,
    documents.care_agreements,
    documents.admission_notifications,
    documents.calculation_modules,
    careplans.active_careplans,
    careplans.careplan_documents,
    careplans.first_careplans,
)


def reference_date(src: SourceTables, s: Settings) -> dt.date:
    """The run's reference date; today's date in the session where none is set."""
    return s.as_of or src.spark.sql("SELECT current_date()").first()[0]


def save_dataset(src: SourceTables, s: Settings, dataset: Dataset, folder: str) -> DataFrame:
    """Build a dataset, save it below ``folder`` and return the saved table.

    A rerun for the same reference date replaces that date's table; tables of
    other dates stay.
    """
    day = reference_date(src, s)
    path = f"{folder}/{dataset.__name__}/asOf={day}"
    rows = dataset(src, s.with_(as_of=day))
    rows.write.mode("overwrite").parquet(path)
    return src.spark.read.schema(rows.schema).parquet(path)


def publish_datasets(
    src: SourceTables, folder: str, s: Settings = DEFAULT, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Save every dataset for one date; report the rows and clients of each saved table."""
    s = s.with_(as_of=reference_date(src, s))
    parts = []
    for dataset in datasets:
        saved = save_dataset(src, s, dataset, folder)
        has_clients = "clientObjectId" in saved.columns
        clients = F.count_distinct("clientObjectId") if has_clients else F.lit(None).cast("bigint")
        parts.append(
            saved.agg(F.count(F.lit(1)).alias("rowsWritten"), clients.alias("clients")).select(
                F.lit(dataset.__name__).alias("dataset"), s.as_of_col().alias("asOf"), "rowsWritten", "clients"
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
