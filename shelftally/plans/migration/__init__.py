"""Queries that migrate the document export to flat tables."""
