"""Batch jobs: entry points that read input, modify a store or publish a table."""
