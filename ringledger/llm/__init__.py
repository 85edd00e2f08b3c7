"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface and, beside it,
the query that applies the operator to the ``documents`` table of a folder.
Nothing outside this subpackage imports it.
"""
