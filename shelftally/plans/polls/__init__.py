"""Queries over the polled observation feed."""
