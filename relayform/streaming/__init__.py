"""Structured Streaming jobs: continuous conversion and windowed counts."""
