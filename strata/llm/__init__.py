"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame``; ``queries`` binds them to a folder of tables.
Nothing outside this package imports it.
"""
