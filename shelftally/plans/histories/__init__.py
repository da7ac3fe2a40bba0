"""Queries on recorded prices, stock movements and stock levels."""
