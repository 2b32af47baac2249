"""Structured Streaming jobs: incrementally maintained counts and an idempotent upsert."""
