"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` holds
the ready-made jobs over the ``documents``, ``pages`` and ``benchmark`` tables.
"""
