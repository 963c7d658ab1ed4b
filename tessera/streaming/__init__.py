"""Structured Streaming jobs: continuous record ingest and continuous model updates."""
