"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``jobs`` reads
the tables and returns digests of what the operators produce.
"""
