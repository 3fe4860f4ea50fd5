"""Prepare text corpora for training language models.

The operators read documents from the ``doc_id`` and ``text`` columns and ignore all others.
NULL text is treated as empty. Nothing else in the library depends on this package.
"""
