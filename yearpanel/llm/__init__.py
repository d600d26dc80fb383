"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to whole tables. Nothing outside this package imports it.
"""
