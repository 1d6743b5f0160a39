"""Spark jobs for large recipe and food image datasets."""

__version__ = "0.1.0"
