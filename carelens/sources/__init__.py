"""Reading, checking, ingesting and snapshotting source tables."""
