"""Operators that prepare large text corpora for training language models.

Each module holds one operator over DataFrames and the query that applies it to a data folder's
tables. Nothing outside this subpackage depends on it.
"""
