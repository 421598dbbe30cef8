"""Runnable jobs: one function per dataset, taking (spark, source).

``source`` is a folder holding one ``<table>.parquet`` extract per source table,
or a ``SourceTables`` that reads them from a catalog, a database or elsewhere.
Keyword parameters (reference date, flags, code lists) have defaults, so every
job runs as ``job(spark, source)``.

Most jobs return a lazy DataFrame and run when the caller acts on it (write,
count, collect).  Jobs that save tables, walk the location tree, group clients or
train a model do that work when called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelens import merging, publish, retention
from carelens.plans import (
    anonymity,
    approx,
    careplans,
    changes,
    cohorts,
    contacts,
    documents,
    extract,
    features,
    followup,
    funding,
    groups,
    identity,
    locations,
    model,
    periods,
    quality,
    reports,
    states,
    wards,
)
from carelens.operators.joins import add_all_client_info, add_client_columns
from carelens.session import run_folder, stable_folder
from carelens.settings import Settings
from carelens.sources import checks, ingest, snapshot
from carelens.sources.sql import sql_over_sources
from carelens.sources.tables import SourceTables, parquet_sources


Source = str | SourceTables


def _tables(spark: SparkSession, source: Source) -> SourceTables:
    return source if isinstance(source, SourceTables) else parquet_sources(spark, source)


def _ctx(spark: SparkSession, source: Source, as_of: dt.date | None = None, **changes) -> tuple[SourceTables, Settings]:
    return _tables(spark, source), Settings(as_of=as_of, **changes)


def _folder(spark: SparkSession, source: Source, purpose: str, *parts: str) -> str:
    """Where a job's output goes by default: fixed for the source, so reruns replace it."""
    src = _tables(spark, source)
    return stable_folder(spark, purpose, src.kind, src.root or "", *parts)


def _saved(spark: SparkSession, source: Source, dataset: publish.Dataset, target: str | None, **kw) -> DataFrame:
    folder = target or _folder(spark, source, "datasets")
    return publish.save_dataset(*_ctx(spark, source, **kw), dataset, folder)


# -- locations ---------------------------------------------------------------

def rental_locations(spark: SparkSession, source: Source, target: str | None = None, **kw) -> DataFrame:
    """Saves the table for its reference date and returns it."""
    return _saved(spark, source, locations.rental_locations, target, **kw)


def residential_rooms(spark: SparkSession, source: Source, target: str | None = None, **kw) -> DataFrame:
    """Saves the table for its reference date and returns it."""
    return _saved(spark, source, locations.residential_rooms, target, **kw)


def residential_wards(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.residential_wards(*_ctx(spark, source, **kw))


def residential_sites(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.residential_sites(*_ctx(spark, source, **kw))


def home_care_locations(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.home_care_locations(*_ctx(spark, source, **kw))


def psychogeriatric_wards(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.psychogeriatric_wards(*_ctx(spark, source, **kw))


def employees(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.employees(*_ctx(spark, source, **kw))


def locations_by_name(spark: SparkSession, source: Source, patterns=("%Huur%",), **kw) -> DataFrame:
    return locations.locations_by_name(*_ctx(spark, source, **kw), patterns=patterns)


def location_ancestry(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.location_ancestry(*_ctx(spark, source, **kw))


def location_hierarchy_issues(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return locations.location_hierarchy_issues(*_ctx(spark, source, **kw))


def location_subtree_census(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.location_subtree_census(*_ctx(spark, source, **kw))


# -- cohorts -----------------------------------------------------------------

def all_clients(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.all_clients(*_ctx(spark, source, **kw))


def clients_in_care(spark: SparkSession, source: Source, target: str | None = None, **kw) -> DataFrame:
    """Saves the table for its reference date and returns it."""
    return _saved(spark, source, cohorts.clients_in_care, target, **kw)


def main_assignments(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.main_assignments(*_ctx(spark, source, **kw))


def clients_at_locations(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.clients_at_locations(*_ctx(spark, source, **kw))


def residential_clients(spark: SparkSession, source: Source, target: str | None = None, **kw) -> DataFrame:
    """Saves the table for its reference date and returns it."""
    return _saved(spark, source, cohorts.residential_clients, target, **kw)


def home_care_clients(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.home_care_clients(*_ctx(spark, source, **kw))


def psychogeriatric_clients(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.psychogeriatric_clients(*_ctx(spark, source, **kw))


def clients_per_ward(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.clients_per_ward(*_ctx(spark, source, **kw))


def clients_per_home_care_location(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.clients_per_home_care_location(*_ctx(spark, source, **kw))


def clients_per_psychogeriatric_ward(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.clients_per_psychogeriatric_ward(*_ctx(spark, source, **kw))


def cohort_totals(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return cohorts.cohort_totals(*_ctx(spark, source, **kw))


def monthly_ward_census(spark: SparkSession, source: Source, from_month=None, to_month=None, **kw) -> DataFrame:
    return cohorts.monthly_ward_census(*_ctx(spark, source, **kw), from_month=from_month, to_month=to_month)


def ward_occupancy(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.ward_occupancy(*_ctx(spark, source, **kw))


# -- funding -----------------------------------------------------------------

def indications(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return funding.indications(*_ctx(spark, source, **kw))


def indications_per_client(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return funding.indications_per_client(*_ctx(spark, source, **kw))


def indication_history(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return funding.indication_history(*_ctx(spark, source, **kw))


def funding_mix_per_ward(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.funding_mix_per_ward(*_ctx(spark, source, **kw))


# -- responsibility and representation -------------------------------------

def responsible_employees(spark: SparkSession, source: Source, strict: bool = False, **kw) -> DataFrame:
    return contacts.responsible_employees(*_ctx(spark, source, **kw), strict=strict)


def legal_representatives(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return contacts.legal_representatives(*_ctx(spark, source, **kw))


def representatives_per_client(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return contacts.representatives_per_client(*_ctx(spark, source, **kw))


def clients_without_legal_representative(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return contacts.clients_without_legal_representative(*_ctx(spark, source, **kw))


def clients_without_responsible_employee(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return contacts.clients_without_responsible_employee(*_ctx(spark, source, **kw))


def staff_caseload(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return contacts.staff_caseload(*_ctx(spark, source, **kw))


def shared_contact_groups(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return groups.shared_contact_groups(*_ctx(spark, source, **kw))


# -- documents, notifications, care plans ------------------------------------

def care_agreements(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return documents.care_agreements(*_ctx(spark, source, **kw))


def calculation_modules(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return documents.calculation_modules(*_ctx(spark, source, **kw))


def admission_notifications(spark: SparkSession, source: Source, strict: bool = False, **kw) -> DataFrame:
    return documents.admission_notifications(*_ctx(spark, source, **kw), strict=strict)


def admissions_per_month(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return documents.admissions_per_month(*_ctx(spark, source, **kw))


def client_timeline(spark: SparkSession, source: Source, client_id: int | None = None, **kw) -> DataFrame:
    return documents.client_timeline(*_ctx(spark, source, **kw), client_id=client_id)


def active_careplans(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return careplans.active_careplans(*_ctx(spark, source, **kw))


def careplan_documents(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return careplans.careplan_documents(*_ctx(spark, source, **kw))


def first_careplans(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return careplans.first_careplans(*_ctx(spark, source, **kw))


# -- combined reports --------------------------------------------------------

def paperwork_status_per_ward(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.paperwork_status_per_ward(*_ctx(spark, source, **kw))


def careplan_coverage(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.careplan_coverage(*_ctx(spark, source, **kw))


def client_overview(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.client_overview(*_ctx(spark, source, **kw))


def care_agreement_report(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.care_agreement_report(*_ctx(spark, source, **kw))


def enrich_with_client_info(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.enrich_with_client_info(*_ctx(spark, source, **kw))


def merge_on_client(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return reports.merged_care_and_funding(*_ctx(spark, source, **kw))


def replace_exact_value(
    spark: SparkSession, source: Source, column: str = "gender", from_value: str = "V", to_value: str = "F", **kw
) -> DataFrame:
    return reports.replace_exact_value(*_ctx(spark, source, **kw), column=column, from_value=from_value, to_value=to_value)


# -- periods -----------------------------------------------------------------

def care_episodes(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return periods.care_episodes(*_ctx(spark, source, **kw))


def length_of_stay(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return periods.length_of_stay(*_ctx(spark, source, **kw))


def assignments_outside_care(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return periods.assignments_outside_care(*_ctx(spark, source, **kw))


# -- data quality ------------------------------------------------------------

def column_profile(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return quality.column_profile(*_ctx(spark, source, **kw))


def dangling_references(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return quality.dangling_references(*_ctx(spark, source, **kw))


def duplicate_rows_report(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return quality.duplicate_rows_report(*_ctx(spark, source, **kw))


def duplicate_client_identities(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return quality.duplicate_client_identities(*_ctx(spark, source, **kw))


def contact_detail_completeness(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return quality.contact_detail_completeness(*_ctx(spark, source, **kw))


def period_anomalies(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return quality.period_anomalies(*_ctx(spark, source, **kw))


# -- approximate statistics --------------------------------------------------

def approx_clients_per_ward(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return approx.approx_clients_per_ward(*_ctx(spark, source, **kw))


def approx_clients_per_notification_type(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return approx.approx_clients_per_notification_type(*_ctx(spark, source, **kw))


def heavy_notification_clients(spark: SparkSession, source: Source, share: float = 0.01, **kw) -> DataFrame:
    return approx.heavy_notification_clients(*_ctx(spark, source, **kw), share=share)


def allocation_duration_quantiles(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return approx.allocation_duration_quantiles(*_ctx(spark, source, **kw))


# -- sources -------------------------------------------------------------------

def source_table_check(spark: SparkSession, source: Source) -> DataFrame:
    """Which expected tables exist in ``source`` and which columns they lack."""
    return checks.source_table_check(_tables(spark, source))


def ingest_source_tables(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Validate every extract, write clean and quarantined rows, report counts.

    Without ``out_dir`` the output goes to a folder below spark.checkpoint.dir
    that is fixed for this source folder, so reruns replace it.
    """
    out = out_dir or _folder(spark, source, "ingest")
    return ingest.ingest_source_tables(_tables(spark, source), out)


def snapshot_source_table(
    spark: SparkSession,
    source: Source,
    table: str = "client_notifications",
    split_column: str = "clientObjectId",
    partitions: int = 4,
    target: str | None = None,
) -> DataFrame:
    """Copy one source table into a Parquet snapshot and return the snapshot.

    Files are read as they are split already.  What a loader of the source
    returns, such as a database table, is read as ``partitions`` ranges of
    ``split_column`` at a time, each pushed down to the source.
    """
    out = target or _folder(spark, source, "snapshot", table)
    src = _tables(spark, source)
    rows = src.table(table)
    if table in src.loaders:
        rows = snapshot.read_split(rows, split_column, partitions)
    return snapshot.write_snapshot(rows, out)


def publish_datasets(spark: SparkSession, source: Source, target: str | None = None, **kw) -> DataFrame:
    """Nightly run: save all named datasets for one date and report their sizes."""
    src, s = _ctx(spark, source, **kw)
    return publish.publish_datasets(src, target or _folder(spark, source, "datasets"), s)


ORDERS_PER_CLIENT_SQL = """
SELECT clientObjectId, COUNT(*) AS orders, MIN(beginDate) AS firstOrder
FROM care_orders
WHERE clientObjectId IS NOT NULL
GROUP BY clientObjectId
"""


def ad_hoc_sql(spark: SparkSession, source: Source, query: str = ORDERS_PER_CLIENT_SQL, args: dict | None = None) -> DataFrame:
    """Run user SQL over the source tables and append the six client identity
    and contact columns to the client-keyed result."""
    src = _tables(spark, source)
    return sql_over_sources(src, query, args).transform(lambda df: add_all_client_info(df, src.table("care_recipients")))


# -- exploration and prediction -------------------------------------------------

def pseudonymised_extract(spark: SparkSession, source: Source, fraction: float = 0.01, salt: str | None = None, **kw) -> DataFrame:
    """A keyed-hash sample of clients without direct identifiers.  Pass the same
    secret ``salt`` to get the same clients and pseudonyms again."""
    return extract.pseudonymised_extract(*_ctx(spark, source, **kw), fraction=fraction, salt=salt)


def careplan_signature_model(spark: SparkSession, source: Source, **kw) -> DataFrame:
    """Probability that each active care plan stays unsigned."""
    return model.careplan_signature_model(*_ctx(spark, source, **kw))


def purge_expired_dossiers(
    spark: SparkSession, source: Source, keep_years: int = 5, target: str | None = None, **kw
) -> DataFrame:
    """Write all client tables without dossiers past their retention period to ``target``, or to a new folder."""
    src, s = _ctx(spark, source, **kw)
    return retention.purge_expired_dossiers(src, target or run_folder(spark, "retained"), s, keep_years)


# -- histories and work lists ----------------------------------------------------

def client_state_history(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return states.client_state_history(*_ctx(spark, source, **kw))


def care_days_per_month(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return states.care_days_per_month(*_ctx(spark, source, **kw))


def location_moves_per_month(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return states.location_moves_per_month(*_ctx(spark, source, **kw))


def signature_followup(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return followup.signature_followup(*_ctx(spark, source, **kw))


def readmissions_within_days(spark: SparkSession, source: Source, days: int = 30, **kw) -> DataFrame:
    return followup.readmissions_within_days(*_ctx(spark, source, **kw), days=days)


CLIENT_EXPRESSIONS = (
    ("identificationNo", "identificationNo"),
    ("name || ' (' || gender || ')'", "clientLabel"),
    ("emailAddress IS NULL OR emailAddress = ''", "lacksEmail"),
)


def enrich_with_client_expressions(
    spark: SparkSession, source: Source, table: str = "client_notifications", expressions=CLIENT_EXPRESSIONS
) -> DataFrame:
    """Append (SQL expression over the client record, name) columns to a client-keyed table."""
    src = _tables(spark, source)
    return add_client_columns(src.table(table), src.table("care_recipients"), expressions)


# -- people and wards --------------------------------------------------------------

def probable_duplicate_clients(spark: SparkSession, source: Source, max_edits: int = 2, **kw) -> DataFrame:
    return identity.probable_duplicate_clients(*_ctx(spark, source, **kw), max_edits=max_edits)


def notifications_with_ward(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return wards.notifications_with_ward(*_ctx(spark, source, **kw))


def care_duration_curves(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return wards.care_duration_curves(*_ctx(spark, source, **kw))


def dataset_changes(
    spark: SparkSession,
    source: Source,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Changes of clients in the published datasets between two dates, saved to ``target`` or a new folder."""
    src, s = _ctx(spark, source, as_of=to_date)
    return changes.dataset_changes(src, target or run_folder(spark, "changes"), s, from_date)


def merge_duplicate_clients(
    spark: SparkSession, source: Source, pairs: DataFrame | None = None, target: str | None = None, **kw
) -> DataFrame:
    """Write all client tables with one number per person to ``target``, or to a new folder."""
    src, s = _ctx(spark, source, **kw)
    return merging.merge_duplicate_clients(src, target or run_folder(spark, "merged"), s, pairs)


def ward_demand_forecast(spark: SparkSession, source: Source, months: int = 12, **kw) -> DataFrame:
    return wards.ward_demand_forecast(*_ctx(spark, source, **kw), months=months)


def k_anonymous_extract(spark: SparkSession, source: Source, k: int = 10, **kw) -> DataFrame:
    return anonymity.k_anonymous_extract(*_ctx(spark, source, **kw), k=k)


def client_month_features(spark: SparkSession, source: Source, **kw) -> DataFrame:
    return features.client_month_features(*_ctx(spark, source, **kw))
