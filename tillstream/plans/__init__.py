"""Predefined queries over a dataset directory, each with the signature ``(spark, data_dir)``.

Queries that run a job give it a new workspace under ``spark.checkpoint.dir`` and return its
output; the source dataset is never modified. The accompanying ``.sql`` files contain equivalent
DuckDB queries, which the tests use as the reference for each result.
"""
