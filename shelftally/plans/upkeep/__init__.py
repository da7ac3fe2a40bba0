"""Maintenance queries that validate, repair and copy tables."""
