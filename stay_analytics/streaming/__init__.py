"""Structured Streaming jobs: bronze ingest, silver cleaning and live reports."""
