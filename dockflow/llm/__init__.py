"""Operators that prepare text corpora for training language models.

Each module holds one operator on a ``documents`` table (doc_id, text, lang,
source, n_chars) or its siblings.  Nothing outside this package imports it.
"""
