"""Operators that prepare text corpora for training language models.

Each module holds one operator and, beside it, the ready-made query that applies
it to a folder of Parquet tables (``documents``, ``labels``, ``embeddings``).
Nothing else in the library imports this package.
"""
