"""Structured Streaming jobs: the same operators applied to data as it lands."""
