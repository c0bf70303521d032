"""Compliance audit queries."""
