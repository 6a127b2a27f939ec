"""Restartable Structured Streaming jobs that keep a store or a table up to date."""
