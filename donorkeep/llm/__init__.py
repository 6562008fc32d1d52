"""Operators that prepare text corpora and embeddings for training language models.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``. The rest
of the library does not depend on this package.
"""
