"""Structured Streaming versions of the scoring, landing and live aggregates."""
