"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that score or flag rows preserve the input columns
and add their own, replacing any with the same name. Nothing else in the library depends on this package.
"""
