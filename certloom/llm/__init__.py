"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface and a
``(spark, root)`` job that applies it to the whole table below ``root``.
"""
