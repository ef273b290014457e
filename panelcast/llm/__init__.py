"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and, beside it, the
query that applies the operator to the ``documents`` table of a data folder.
"""
