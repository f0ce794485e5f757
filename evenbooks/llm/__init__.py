"""Training data preparation for text and embeddings: filtering, deduplication, scoring, search and tokenization.

Nothing else in the library depends on this package. Its operators read ``doc_id`` and ``text``
(or ``vec_id`` and ``embedding``) and ignore all other columns, regardless of name. The
filters preserve the input columns. Empty input produces an empty result.
"""
