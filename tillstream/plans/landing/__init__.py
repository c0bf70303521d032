"""Queries on the topics and the landing zone."""
