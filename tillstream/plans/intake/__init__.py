"""Queries on model replies and outgoing messages."""
