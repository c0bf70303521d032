"""Ingest, curate and audit card payments from mixed-schema JSON with Apache Spark."""

__version__ = "0.1.0"
