"""Preparation of text corpora for training language models.

Each module holds one operator over ordinary DataFrames; ``queries`` applies
them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""
