"""Queries on the identity graph and rings of linked accounts."""
