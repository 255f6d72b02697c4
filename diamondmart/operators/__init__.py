"""Reusable relational pieces the datasets are built from."""
