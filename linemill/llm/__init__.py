"""Operators that prepare text for training language models.

Each operator takes a table of documents (an id column and a text column; any other columns
are ignored) and returns a table keyed by the document's id. ``linemill.llm.queries`` applies
them to the ``documents`` table of a folder.
"""
