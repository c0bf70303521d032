"""Queries on spending by user and merchant."""
