"""Structured Streaming jobs: the alert job, the alert feed, the reading replay and views."""
