"""Quayside turns CSV files that land in an object store into typed, queryable Spark tables."""

__version__ = "0.1.0"
