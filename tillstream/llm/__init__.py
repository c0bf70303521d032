"""Operators that prepare text for training language models; README.md in this folder lists them."""
