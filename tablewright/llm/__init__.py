"""Operators that prepare training text for language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables ``documents``, ``pages`` and ``embeddings``.
"""
