"""Operators that prepare text for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``)
or web pages, and the query that applies it to a stored table.
"""
