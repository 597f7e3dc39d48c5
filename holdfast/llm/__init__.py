"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a `text` column, plus an integer `doc_id` if they need to identify documents. Operators
that add columns preserve all rows and all other columns, and overwrite existing columns of the same name.
"""
