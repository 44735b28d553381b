"""Operators that turn a documents table into training data for language models.

A documents table has an integer ``doc_id`` and a ``text`` column. Extra columns may have any name:
reporting operators omit them, while filtering and cleaning operators pass them through unchanged.
Empty input always produces an empty result with the usual schema.
"""
