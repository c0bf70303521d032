"""Queries on orders, sessions and carts."""
