"""Queries that build and reconcile the curated history."""
