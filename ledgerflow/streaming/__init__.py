"""Structured Streaming jobs: incremental versions of the batch aggregates."""
