"""Queries that load the product table and the daily snapshots."""
