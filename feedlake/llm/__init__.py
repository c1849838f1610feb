"""Preparation of text and vectors for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables ``documents``, ``labels`` and
``embeddings``.  Nothing else in the library imports this subpackage.
"""
