"""Iterative algorithms on undirected graphs, represented as ``src``/``dst`` edge lists."""
