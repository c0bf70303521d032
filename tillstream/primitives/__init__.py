"""General-purpose DataFrame primitives that are robust to key skew."""
