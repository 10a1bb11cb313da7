"""Operators that turn a raw text corpus into training data for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They process
each text in full and treat null text as empty. ``jobs`` runs each one on a directory of tables.
Nothing else in the library depends on this package.
"""
