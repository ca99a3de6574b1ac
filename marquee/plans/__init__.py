"""End-to-end jobs: bootstrap, ingest, refresh, backfills, export, training, prediction."""
