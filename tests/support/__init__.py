"""Shared test helpers and synthetic input data."""
