"""carelens: care-provider client administration analytics on Spark.

The library turns raw extracts of a client-administration database (clients,
locations, staff, funding, contacts, documents, notifications and care plans)
into lazy Spark DataFrames that answer who is in care, where, how that care is
funded, who is responsible for or represents each client, and whether the
paperwork is in order.

Layout:

* ``carelens.settings``  -- business constants and the reference date.
* ``carelens.schemas``   -- declared schemas of the source tables.
* ``carelens.sources``   -- reading source tables (Parquet, catalog, JDBC),
  schema checks, ingest with quarantine and parallel snapshots.
* ``carelens.functions`` -- column expressions (validity, matching, recoding).
* ``carelens.operators`` -- reusable DataFrame operators (joins, hierarchy,
  newest-record selection, interval union, connected components).
* ``carelens.plans``     -- the named datasets and reports.
* ``carelens.streaming`` -- incremental ingest and upserts with Structured
  Streaming.
* ``carelens.jobs``      -- one ``(spark, source_dir)`` entry point per dataset.
"""

from carelens.settings import Settings
from carelens.sources.tables import SourceTables

__all__ = ["Settings", "SourceTables"]
