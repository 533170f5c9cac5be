"""Operators that turn a raw corpus into training data: deduplication, scoring, filtering and mixing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Rows with the same id are treated as
duplicates of one document. Every operator returns an empty result for empty input.
"""
