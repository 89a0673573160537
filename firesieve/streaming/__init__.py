"""Structured Streaming forms of the ingest, counter, detector and scoring jobs."""
