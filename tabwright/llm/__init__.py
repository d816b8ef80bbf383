"""Operators that turn a raw text corpus into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators read only those two, so
other columns may have any name. Nothing else in the library imports this package.
"""
