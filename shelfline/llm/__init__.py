"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``; other columns
may have any name. A *word* is a run of characters other than ASCII whitespace.

- Filtering: ``quality``, ``toxicity`` and ``secret_scan``.
- Deduplication: ``minhash_dedup``, ``embedding_dedup``, ``substring_dedup``, ``suffix_dedup``.
- Training data assembly: ``mixing``, ``packing`` and ``sharding``.
- ``queries`` applies each operator to the tables in a data directory.
"""
