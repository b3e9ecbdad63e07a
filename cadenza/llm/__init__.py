"""Operators that prepare text corpora for training language models.

Each module holds one operator over a documents table (``doc_id``, ``text``, ...) or an
embeddings table, and the job that applies it to a folder of tables.
"""
