"""End-to-end jobs: ingest, loads, the warehouse build, checks and exports."""
