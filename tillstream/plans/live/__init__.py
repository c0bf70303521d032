"""Queries that run a streaming job over a dataset until all available data is processed."""
