"""Structured Streaming consumers. Each has its own checkpoint and can be stopped and resumed."""
