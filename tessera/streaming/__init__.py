"""Structured Streaming jobs: per-batch, windowed and running results over file and message streams."""
