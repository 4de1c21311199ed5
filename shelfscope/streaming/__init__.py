"""Structured Streaming jobs: continuous capture ingest and a continuously maintained report."""
