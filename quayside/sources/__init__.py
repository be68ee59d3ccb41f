"""Data sources: input tables, object stores and notification queues."""
