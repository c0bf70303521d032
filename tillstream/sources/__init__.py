"""Readers and writers for topics, the landing zone, the history and stored tables."""
