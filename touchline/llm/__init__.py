"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; vectors have a ``vec_id`` and an ``embedding``.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
