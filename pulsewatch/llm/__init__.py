"""Preparing text corpora for language-model training: quality, duplicates, mixing, packing, storage.

Operators take and return DataFrames of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``).  Nothing outside this package imports it.
"""
