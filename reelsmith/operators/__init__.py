"""Transformations on DataFrames and catalogs."""
