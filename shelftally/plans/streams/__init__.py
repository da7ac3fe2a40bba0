"""Queries that replay a stored feed through a streaming job."""
