"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings) and a
``run_*`` job that applies it to the stored tables. Nothing else in the library
depends on this subpackage.
"""
