"""Operators that prepare text, page and embedding corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and one
job of ``(spark, root)`` that applies it to the tables under ``root``.
"""
