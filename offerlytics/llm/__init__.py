"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``jobs`` applies
them to the tables ``documents``, ``pages``, ``embeddings`` and ``labels`` of a
data folder.  All of them accept null and empty texts, repeated rows, empty
tables and further columns.
"""
