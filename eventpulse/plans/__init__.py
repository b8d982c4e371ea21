"""The analytics jobs: reports, slot monitors, seasonal alerts, experiments, validation, ingest."""
