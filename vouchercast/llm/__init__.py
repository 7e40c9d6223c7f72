"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it.

Nothing else in the library imports this package. Its operators take a DataFrame with ``doc_id``
and ``text`` columns, and treat null text as an empty string.
"""
