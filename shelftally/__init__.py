"""Catalogue, sales and inventory analytics for an online shop, built on PySpark."""

__version__ = "0.1.0"
