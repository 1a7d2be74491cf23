"""Structured Streaming jobs: continuous landing, incremental load, running totals."""
