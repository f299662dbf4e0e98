"""Structured Streaming jobs: landing, envelope stream, running aggregates."""
