"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a query
function of ``(spark, root)`` that applies it to a whole table below ``root``.
"""
