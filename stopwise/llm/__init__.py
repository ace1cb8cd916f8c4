"""Operators that prepare text corpora for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator preserves all input
rows and columns and appends its output columns. An input column with the same name as an output column is
overwritten; no other column names are reserved. Empty input produces empty output.
"""
