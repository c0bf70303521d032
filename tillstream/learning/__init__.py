"""Machine learning models that are trained on Spark, saved, and used to score new data."""
