"""Queries on product documents and the warehouse."""
