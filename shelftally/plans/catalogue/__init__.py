"""Queries on the catalogue and its inventory."""
