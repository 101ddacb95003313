"""Incrementally maintained tables, updated in batches from a stream or a backlog."""
