"""Prepare text corpora for language model training.

The operators take a DataFrame of documents with a ``text`` column and, where rows reference each
other, an integer ``doc_id``. Nothing else in the library depends on this package.
"""
