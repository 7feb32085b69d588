"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames; the jobs in ``jobs`` apply them
to the raw ``documents``, ``pages`` and ``benchmark`` tables.
"""
