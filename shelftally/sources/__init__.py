"""Readers and writers for table folders, landing zone feeds and relational databases."""
