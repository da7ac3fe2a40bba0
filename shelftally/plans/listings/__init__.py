"""Queries on the category list, captured pages and raw listing responses."""
