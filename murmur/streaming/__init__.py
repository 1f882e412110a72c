"""Structured Streaming jobs: the producer, the responder, windowed counts."""
