"""Estimation and search for products that are too large to compute or store."""
