"""Structured Streaming jobs: file streams into append-only lake tables."""
