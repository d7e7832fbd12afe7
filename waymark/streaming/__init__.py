"""Structured Streaming versions of the clean, geocode, extraction and harvest jobs."""
