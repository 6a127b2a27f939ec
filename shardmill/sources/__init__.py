"""Data sources and sinks: CSV files, dataset folders, the store and scratch space."""
