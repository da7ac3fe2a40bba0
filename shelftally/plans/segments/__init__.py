"""Queries that fit and apply price segmentation models."""
