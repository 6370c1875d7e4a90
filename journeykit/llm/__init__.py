"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and storage.

Documents have a ``doc_id`` (long) and a ``text`` column. Both are nullable, and neither has to be unique.
Nothing else in the library imports this package.
"""
