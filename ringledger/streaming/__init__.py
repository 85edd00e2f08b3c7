"""Structured Streaming jobs: insert-only ingestion of arriving bout and
profile rows, and running entity state kept current as bouts arrive."""
