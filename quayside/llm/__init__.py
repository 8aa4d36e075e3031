"""Operators that turn a text corpus into training data for a language model.

Documents have ``doc_id`` and ``text`` columns. Extra columns are ignored regardless of name, and functions
that filter or transform documents pass them through. Nothing else in Quayside imports this package.
"""
