"""Queries for the sales dashboard."""
