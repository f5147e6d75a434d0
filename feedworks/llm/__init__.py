"""Operators that turn crawled text into training data, and their queries.

Nothing outside this package imports it. Every operator takes DataFrames and returns one; a
document is a row with ``doc_id`` and ``text``, and may carry further columns.
"""
