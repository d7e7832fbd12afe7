"""Relational steps of the harvest, clean and geocode jobs."""
