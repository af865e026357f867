"""End-to-end pipelines that chain ingest, stats and reporting."""
