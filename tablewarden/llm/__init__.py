"""Operators that turn raw text into training data: filtering, deduplication, archiving and tokenization.

A *corpus* is a DataFrame with the columns `doc_id` (an integer) and `text`. Null text is treated as empty. Reports
ignore all other columns, and filters pass them through unchanged regardless of name. Empty input yields empty output.

Nothing else in the library depends on this package.
"""
