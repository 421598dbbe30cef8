"""Named datasets and reports, each a function of (sources, settings)."""
