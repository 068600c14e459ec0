"""Structured Streaming jobs: landed readings and raw rows as streams."""
