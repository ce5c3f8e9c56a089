"""Iterative numerical methods built on sparse matrix products."""
