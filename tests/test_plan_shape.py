"""Physical plans stay on the JVM and avoid cartesian products; scans are pruned."""

import pytest

from carelens import jobs
from tests import compare

LAZY_JOBS = [
    "clients_per_ward", "residential_clients", "cohort_totals", "client_overview", "care_agreement_report",
    "paperwork_status_per_ward", "funding_mix_per_ward", "admission_notifications", "responsible_employees",
    "care_agreements", "careplan_documents", "first_careplans", "legal_representatives",
    "indications_per_client", "care_episodes", "length_of_stay", "assignments_outside_care",
    "location_subtree_census", "dangling_references", "column_profile", "duplicate_client_identities",
    "residential_rooms", "residential_wards", "residential_sites", "ward_occupancy", "monthly_ward_census",
    "heavy_notification_clients", "clients_without_legal_representative", "clients_without_responsible_employee",
    "staff_caseload", "representatives_per_client", "careplan_coverage", "indication_history",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    text = plan_text(getattr(jobs, name)(spark, compare.data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_read_only_needed_columns(spark):
    df = jobs.clients_per_ward(spark, compare.data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "care_recipients" not in text
    assert "care_allocations" in text and "createdAt" not in text.split("care_allocations")[1].split("\n")[0]


def test_enrichment_scans_clients_once(spark):
    text = plan_text(jobs.enrich_with_client_info(spark, compare.data_dir("sf0.001")))
    assert text.count("care_recipients.parquet") == 1


def test_care_days_keep_nothing_per_client_and_month(spark):
    text = plan_text(jobs.care_days_per_month(spark, compare.data_dir("sf0.001")))
    keys = [line.split("keys=[")[1].split("]")[0] for line in text.splitlines() if "Aggregate(keys=[" in line]
    assert any("month#" in k for k in keys)
    assert not any("month#" in k and "clientObjectId#" in k for k in keys)


def test_monthly_features_are_shuffled_as_periods(spark):
    text = plan_text(jobs.client_month_features(spark, compare.data_dir("sf0.001")))
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("monthEnd#" in line for line in shuffles)
