"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them to the ``documents`` table with production settings.
"""
