"""Continuous ingest of report files as they land."""
