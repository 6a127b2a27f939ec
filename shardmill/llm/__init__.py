"""Operators that turn raw documents and web pages into training data for language models.

Documents are DataFrames with at least ``doc_id`` and ``text``. Operators that add columns preserve
the input columns, overwriting any that have the same name as an output column.
"""
