"""Structured Streaming jobs: landing bronze, merging silver, live counts."""
